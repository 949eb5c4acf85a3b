"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickgauge.llm.commands import main
from clickgauge.llm.queries import RANK_FILE
from tests.llm.corpus import generate_text

# The email address is fictitious.
STORY = generate_text("story", 120)
NOTE = "Write to nobody@mail.example"

TABLES = {
    "docs": {
        "doc_id": [1, 2, 3],
        "text": [STORY, STORY, NOTE],
        "lang": ["aa", "aa", "en"],
    },
    "labels": {"doc_id": [1, 3], "quality": [1, 0]},
    "items": {"item_id": [7], "text": [STORY[:200]]},
    "pages": {
        "page_id": [1],
        "url": ["http://a.example/"],
        "html": ["<nav>Home</nav><p>News"],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@name`` to a table path and returns the output rows."""
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)

    def run_command(line: str, *extra_args: str, output: str = "result"):
        args = f"{line} --output @{output}".split()
        main([*(arg.replace("@", f"{tmp_path}/") for arg in args), *extra_args])
        return spark.read.parquet(str(tmp_path / output)).orderBy(1).collect()

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("extract --source @pages", "text", ["News"]),
        ("identify --source @docs --examples @docs", "lang_pred", ["aa", "aa", "en"]),
        ("classify --source @docs --labels @labels", "predicted", [1, 1, 0]),
        ("vote --source @docs", "kept", [True, True, False]),
        ("drop-copies --source @docs --percent 90", "doc_id", [1, 3]),
        ("cut-bytes --source @docs", "kept", [b"", b"", NOTE.encode()]),
        ("cut-passages --source @docs --length 20", "removed", [[], [(0, 120)], []]),
        (
            "find-leaks --source @docs --benchmark @items",
            "contaminated",
            [True, True, False],
        ),
        ("redact --source @docs", "text", [STORY, STORY, "Write to [EMAIL]"]),
    ],
)
def test_command_writes_expected_output(run, line, column, expected):
    assert [row[column] for row in run(line)] == expected


def test_encode_decode_round_trip(run):
    rank_args = ("--ranks", str(Path(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    run("encode --source @docs", *rank_args, output="tokens")
    decoded = [
        row.decoded.decode() for row in run("decode --source @tokens", *rank_args)
    ]
    assert decoded == TABLES["docs"]["text"]
