"""Check that multiline CSV parsing is independent of block and batch boundaries (synthetic data)."""

from __future__ import annotations

from random import Random

import pytest

from clickgauge.jobs import clicklog
from clickgauge.session import overridden
from clickgauge.sources.exports import Exports, read_text
from clickgauge.sources.records import join_numbered_lines, join_quoted_lines
from tests.builders import CSV_HEADER, make_df
from tests.comparing import records_read, records_shuffled, rows

LINES_SCHEMA = "source string, line_no bigint, line_text string"
BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
CSV_FIELD_CASES = [
    "plain",
    "",
    '5" screen',
    '"\n"',
    '"a\nb";"c\n""\nd"',
    '"' + "long\n" * 30 + '"',
]


def records(seed: str) -> list[str]:
    return [*Random(seed).choices(CSV_FIELD_CASES, k=60), '"never\nclosed']


def make_numbered_records(source_names: str) -> list[tuple]:
    return [
        (name, *record)
        for name in source_names
        for record in enumerate(records(name), 1)
    ]


@pytest.mark.parametrize("batch", [1, 7])
def test_reassembles_records_across_splits_and_batches(spark, tmp_path, batch):
    for name in "ab":
        (tmp_path / name).write_text("\n".join(records(name)))
    with overridden(
        spark,
        {"spark.sql.files.maxPartitionBytes": "130", BATCH_SIZE_CONFIG_KEY: str(batch)},
    ):
        records_df = join_quoted_lines(read_text(spark, str(tmp_path)))
    assert [
        (path[-1], *record) for path, *record in rows(records_df)
    ] == make_numbered_records("ab")


@pytest.mark.parametrize("lines_per_block", [1, 10, 10_000])
def test_joins_numbered_lines_regardless_of_input_order(spark, lines_per_block):
    source_lines = {name: "\n".join(records(name)).split("\n") for name in "ab"}
    lines = [
        (name, 3 * n - 50, line)
        for name in source_lines
        for n, line in enumerate(source_lines[name])
    ]
    Random(1).shuffle(lines)
    assert rows(
        join_numbered_lines(make_df(spark, LINES_SCHEMA, lines), lines_per_block)
    ) == make_numbered_records("ab")


def test_null_lines_become_empty_records_or_are_skipped_inside_quotes(spark):
    lines = [(None, *line) for line in enumerate([None, '"a', None, None, None, 'b"'])]
    records_df = join_numbered_lines(
        make_df(spark, LINES_SCHEMA, lines), lines_per_block=2
    )
    assert rows(records_df) == [(None, 1, ""), (None, 2, '"a\nb"')]


def test_multiline_parsing_shuffles_few_rows(spark, tmp_path):
    num_records = 30_000
    (tmp_path / "long.csv").write_text(
        CSV_HEADER + '\n1;2;click;;"a\nb";DE' * num_records
    )

    def load():
        assert (
            Exports.from_folder(spark, str(tmp_path), multi_line=True).events().count()
            == num_records
        )

    assert records_shuffled(spark, load) < num_records / 100


@pytest.mark.parametrize("files", [1, 30])
def test_load_reads_lines_twice_and_records_once(spark, store, tmp_path, files):
    num_records = 30_000
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for index in range(files):
        (exports_dir / f"{index}.csv").write_text(
            CSV_HEADER + '\n1;2;click;;"a\nb";DE' * (num_records // files)
        )

    def load():
        exports = Exports.from_folder(spark, str(exports_dir), multi_line=True)
        assert clicklog.load_events(store, exports) == (num_records, 0)

    num_lines = 2 * num_records
    assert records_read(spark, load) == pytest.approx(2 * num_lines + num_records, 0.01)


@pytest.mark.parametrize(
    ("texts", "loaded", "unusable"),
    [
        ([""], [], 1),
        (
            [
                CSV_HEADER,
                f"\n{CSV_HEADER}\n1;2;click;;tv;DE",
                f'"{CSV_HEADER}\n1;2;click;;tv;DE',
            ],
            [],
            2,
        ),
        (
            [
                f'"a\nb";{CSV_HEADER}' + '\nx;1;2;click;;"c\r\nd";DE' * 2,
                f"{CSV_HEADER}\n\n;\n{CSV_HEADER}",
            ],
            [(None, None), (None, "device_type"), (1, "c\r\nd"), (1, "c\r\nd")],
            0,
        ),
    ],
    ids=["empty file", "no usable record", "repeats and nulls"],
)
def test_load_reports_correct_counts_for_edge_case_files(
    spark, store, tmp_path, texts, loaded, unusable
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for index, text in enumerate(texts):
        (exports_dir / f"{index}.csv").write_bytes(text.encode())
    with overridden(spark, {BATCH_SIZE_CONFIG_KEY: "1"}):
        exports = Exports.from_folder(spark, str(exports_dir), multi_line=True)
    assert clicklog.load_events(store, exports) == (len(loaded), unusable)
    assert rows(store.read(clicklog.EVENTS), "user_id", "device_type") == loaded
