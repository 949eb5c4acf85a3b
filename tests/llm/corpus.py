"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.plain import Rows

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti vu we ya zo".split(),
    "bb": "sch berg ung keit ach ver zu öl än pf ich str".split(),
    "cc": "жи ло ме на по ру са ты фе ха це чу".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "edition",
    "route",
    "digest",
    "start",
    "end",
    "size",
    "runs",
    "pieces",
    "kept",
    "node",
    "rows",
    "component_id",
    "n_shingles",
    "signature",
    "matches",
    "contaminated",
    "score",
    "lang_pred",
    "predicted",
    "quality",
    "features",
    "ids",
    "spans",
    "kind",
    "value",
    "words",
    "lines",
    "votes",
    "n_words",
    "host",
    "path",
    "cut",
    "example",
    "document",
    "result",
    "count",
    "a.b",
)


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` words in sentences and lines, deterministically for a given seed."""
    rng, words = random.Random(str(seed)), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        word = word.capitalize() if i % 9 == 0 else word
        words.append(word + (".\n" if i % 36 == 35 else ". " if i % 9 == 8 else " "))
    return "".join(words).strip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for i in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Build rows covering nulls, blanks, long text, duplicate rows and ids, and rare characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "one"),
        (9005, generate_text("long", 40_000)),
        (9006, generate_text("twice", 120)),
        (9006, generate_text("twice", 120)),
        (9007, generate_text("reused", 90)),
        (9007, generate_text("reused again", 90)),
        (None, generate_text("twice", 120)),
        (None, None),
        (9008, "naïve café 😀 日本語\x00nul   \x85 \x1c İSTANBUL ß"),
        (-(2**63), "la " * 700),
        (2**63 - 1, "la " * 650),
    ]


def make_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {c: lit("extra") for c in CONFLICTING_COLUMNS if c not in df.columns}
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
