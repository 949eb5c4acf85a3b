"""Tests for loading CSV exports and publishing reports."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest
from datetime import date, datetime

from clickgauge import schemas
from clickgauge.jobs import clicklog
from clickgauge.operators.clicklog.quality import profile_export_quality
from clickgauge.operators.skew import BROADCAST_BYTES_SETTING
from clickgauge.plans import exports, exports_sql
from clickgauge.session import overridden
from clickgauge.sources.exports import COLUMNS, Exports
from tests.builders import CSV_HEADER, at, make_event, events, make_df, make_events
from tests.comparing import assert_matches_sql, rows

# Synthetic (clicks, impressions) per teaser and country.
MARKETS = {
    123: {"DE": (25, 147), "FR": (30, 150), "US": (15, 144)},
    456: {"DE": (26, 173), "FR": (18, 128), "US": (24, 141)},
    789: {"DE": (25, 151), "FR": (33, 174), "US": (26, 173)},
    900: {"DE": (3, 2)},
    901: {"FR": (1, 1000), "DE": (1, 0)},
}


def to_csv_text(records: list[tuple]) -> str:
    return "\n".join([CSV_HEADER, *(";".join(map(str, row)) for row in records)])


def read(spark, path) -> Exports:
    return Exports.from_folder(spark, str(path))


def test_publishes_teaser_and_country_reports_from_one_load(spark, store, tmp_path):
    event_rows = [make_event("click", datetime(2023, 1, 1), teaser=123)]
    for teaser, countries in MARKETS.items():
        for country, counts in countries.items():
            event_rows += make_events(*counts, teaser=teaser, country=country)
    (tmp_path / "events.csv").write_text(to_csv_text(event_rows[::-1]))

    summary = clicklog.publish_reports(store, read(spark, tmp_path / "events.csv"))
    assert summary == (len(event_rows), 0)
    assert [tuple(row) for row in store.read(clicklog.TEASER_REPORT).collect()] == [
        (123, 70, 441, 0.16),
        (456, 68, 442, 0.15),
        (789, 84, 498, 0.17),
        (900, 3, 2, 1.5),
        (901, 2, 1000, 0.0),
    ]
    assert rows(store.read(clicklog.COUNTRY_REPORT)) == [
        (123, "FR", 0.20, "DE", 0.17, 17.65),
        (456, "DE", 0.15, "US", 0.17, -11.76),
        (789, "FR", 0.19, "US", 0.15, 26.67),
        (901, "DE", None, "FR", 0.0, None),
    ]


def test_load_maps_columns_by_each_file_header(spark, store, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    reversed_header = ";".join(reversed(CSV_HEADER.split(";")))
    (input_dir / "a.csv").write_bytes(
        f'{reversed_header}\r\nNA;"a;""b""";2022-06-01;click;2;1\r\n'.encode()
    )
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n\n3;x;\n".encode())
    )
    (input_dir / "c.csv").write_text(
        CSV_HEADER.removesuffix(";country") + f"\n{CSV_HEADER}\n1;2;click"
    )

    for _ in range(2):
        assert clicklog.load_events(store, read(spark, input_dir)) == (2, 1)
    assert rows(store.read(clicklog.EVENTS).drop("file_name")) == [
        (1, 2, "click", at(), 'a;"b"', "NA"),
        (3, None, "", None, None, None),
    ]
    unusable_files_df = store.read(clicklog.FILES).filter("NOT usable")
    assert rows(unusable_files_df, "missing_columns") == [(["country"],)]


@pytest.mark.parametrize(
    ("multi_line", "devices"), [(False, ["a\rb", '"c', None]), (True, ["a\rb", "c\nd"])]
)
def test_load_and_profile_agree_on_bom_and_embedded_line_breaks(
    spark, tmp_path, multi_line, devices
):
    lines = [f"﻿{CSV_HEADER}", "1;1;click;;a\rb;DE", '1;2;click;;"c', 'd";3']
    (tmp_path / "odd.csv").write_bytes("\n".join(lines).encode())
    archive_df = make_df(
        spark, schemas.EXPORT_LINES, [("odd", *line) for line in enumerate(lines)]
    )
    file_source = Exports.from_folder(spark, str(tmp_path), multi_line)
    for source in (file_source, Exports.from_archive(archive_df, multi_line)):
        assert rows(source.events(), "teaser_id", "device_type") == list(
            enumerate(devices, 1)
        )
        assert rows(profile_export_quality(source), "usable", "data_lines") == [
            (True, len(devices))
        ]


def test_multi_line_records_across_splits_match_python_csv_reader(
    spark, tmp_path, exact_hot_keys
):
    rng = Random(1)
    fragments = ["a", ";", '""', "\n", "\r\n", "\r", "\n\n", CSV_HEADER]

    def generate_field() -> str:
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(5))) + '"'
        return rng.choice([quoted, quoted, '5" screen', "plain"])

    line_endings = ("\n", "\r\n", "\n\n")
    records = (
        f"{n};1;{generate_field()};;{generate_field()};{generate_field()}{rng.choice(line_endings)}"
        for n in range(1_500)
    )
    text = f"{CSV_HEADER}\r\n{''.join(records)}"
    (tmp_path / "long.csv").write_bytes(text.encode())
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        loaded_df = Exports.from_folder(spark, str(tmp_path), multi_line=True).events()
    columns = ("event_type", "device_type", "country")
    reader = csv.DictReader(io.StringIO(text, newline=""), delimiter=";")
    expected = [(int(row["user_id"]), *map(row.get, columns)) for row in reader]
    assert rows(loaded_df, "user_id", *columns) == expected


def test_reports_all_skipped_files(spark, store, tmp_path):
    input_dir = tmp_path / "in"
    valid_csv = f"{CSV_HEADER}\n1;2;click"
    (input_dir / "deep").mkdir(parents=True)
    files = {
        "a": valid_csv,
        "b": "x;y\n1;2",
        "c": "country;x",
        "deep/_d": valid_csv,
        "e": "",
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
    assert clicklog.load_events(store, read(spark, input_dir)) == (1, 4)
    assert [(name[-1], *rest) for name, *rest in rows(store.read(clicklog.FILES))] == [
        ("a", True, [], None),
        ("b", False, list(COLUMNS), None),
        ("c", False, list(COLUMNS[:-1]), None),
        ("d", False, None, "hidden name"),
        ("e", False, None, "empty file"),
    ]


def test_load_matches_sql_with_split_files_and_broadcast_disabled(
    spark, awkward_data, exact_hot_keys
):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "200000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_SETTING: "0",
    }
    with overridden(spark, conf_overrides):
        loaded_df = exports.csv_event_load(spark, awkward_data)
    assert_matches_sql(loaded_df, exports_sql.CSV_EVENT_LOAD, awkward_data)


def test_rebuild_year_leaves_other_partitions_unchanged(spark, store):
    event_rows = [make_event(time=datetime(year, 1, 1)) for year in (2021, 2022, 2023)]
    clicklog.backfill_years(store, events(spark, event_rows))
    before = store.latest().folders(clicklog.YEARLY_REPORT)
    clicklog.rebuild_year(store, events(spark, event_rows * 2), 2022)
    after = store.latest().folders(clicklog.YEARLY_REPORT)
    assert len(after) == 3 and set(before) & set(after) == {before[0], before[2]}
    report_df = store.read(clicklog.YEARLY_REPORT)
    assert rows(report_df, "report_year", "impressions") == [
        (2021, 1),
        (2022, 2),
        (2023, 1),
    ]


def test_merge_daily_counts_is_idempotent(spark, store, tmp_path):
    clicklog.rebuild_daily_counts(store, events(spark, make_events(1, 4)))
    (tmp_path / "new.csv").write_text(
        to_csv_text([make_event("click"), make_event(time=at(days=1))])
    )
    for _ in range(2):
        clicklog.merge_daily_counts(store, read(spark, tmp_path / "new.csv"))
        assert store.latest().number == 2
    assert rows(store.read(clicklog.DAILY_COUNTS)) == [
        (1, date(2022, 6, 1), 2, 4),
        (1, date(2022, 6, 2), 0, 1),
    ]
