"""Detect well-formed personal identifiers and candidate identifiers using Spark SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from clickgauge.llm.common.frames import DOCUMENT_KEY, select_keyed_texts

CANDIDATE_KIND = "identifier"

_CONTEXT_CHARS = 80


class _Detector(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), 2 * digit % 9).otherwise(digit)

    terms = transform(reverse(_extract_digits(value)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)
    return size(_extract_digits(value)).between(13, 19) & (checksum == 0)


# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# run time and stack overflows on long runs of letters or digits.
_DETECTORS = {
    "email": _Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": _Detector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: size(_extract_digits(v)).between(9, 15)
    ),
    # A code or handle of at least six characters that contains a digit or an at sign.
    CANDIDATE_KIND: _Detector(
        r"(?<![\w@./-])[A-Za-z_./-]*+[0-9@][\w@./-]*(?<![./-])",
        lambda v: length(v) >= 6,
    ),
}

KINDS = tuple(_DETECTORS)
SEED_KINDS = KINDS[:-1]


def context_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per valid match of each kind, dropping candidates that overlap another kind.

    The output has the document key, ``kind``, ``value``, ``start`` and ``end`` (code point
    offsets), and up to two context words in each of ``before`` and ``after``.
    """

    def extract_matches(kind: str) -> Column:
        values = regexp_extract_all("text", lit(_DETECTORS[kind].pattern), 0)
        gaps = split("text", _DETECTORS[kind].pattern)
        return struct(
            lit(kind).alias("kind"), values.alias("found"), gaps.alias("gaps")
        )

    gap = col("gaps")[col("n")]
    next_gap = col("gaps")[col("n") + 1]
    reversed_context = reverse(context_words(right(gap, lit(_CONTEXT_CHARS))))
    matches = (
        select_keyed_texts(documents)
        .filter(col("text").rlike("[0-9@]"))
        .select(*DOCUMENT_KEY, inline(array(*map(extract_matches, KINDS))))
        .select("*", posexplode("found").alias("n", "value"))
        .select(
            *(*DOCUMENT_KEY, "kind", "n", "value"),
            (length(gap) + length("value")).alias("advance"),
            reverse(F.slice(reversed_context, 1, 2)).alias("before"),
            F.slice(context_words(left(next_gap, lit(_CONTEXT_CHARS))), 1, 2).alias(
                "after"
            ),
        )
        .distinct()
    )
    # Spark doesn't return match offsets, so derive them from a running sum of gap and match lengths.
    document_window = Window.partitionBy(*DOCUMENT_KEY)
    match_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("n")
    checks = (
        (col("kind") == kind) & detector.is_valid(col("value"))
        for kind, detector in _DETECTORS.items()
    )
    valid_matches = (
        matches.repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .withColumn("start", col("end") - length("value"))
        .filter(reduce(or_, checks))
    )
    is_seed = col("kind") != CANDIDATE_KIND
    prev_seed_end = F.max(when(is_seed, col("end"))).over(
        document_window.orderBy("start")
    )
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        valid_matches.withColumn("overlaps", overlaps)
        .filter(is_seed | ~col("overlaps"))
        .select(*DOCUMENT_KEY, "kind", "value", "start", "end", "before", "after")
    )
