"""Validate column functions against exact Python arithmetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from clickgauge.functions import rates, statistics, text, times
from clickgauge.functions.json_values import parse_json_strict
from tests.builders import make_df
from tests.comparing import rows


def evaluate_column_function(spark, schema: str, inputs, column_fn) -> list:
    """Apply a column function to each input and return the results in input order."""
    input_rows = (value if isinstance(value, tuple) else (value,) for value in inputs)
    indexed_df = make_df(
        spark, f"n int, {schema}", ((n, *row) for n, row in enumerate(input_rows))
    )
    result = column_fn(*map(col, indexed_df.columns[1:]))
    return [value for _, value in rows(indexed_df.select("n", result.alias("value")))]


def test_report_ctr_rounds_the_exact_ratio_half_up(spark):
    pairs = [(c, n) for n in (1, 3, 40, 200, 1000) for c in range(2 * n)]
    expected = [
        float((Decimal(c) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for c, n in pairs
    ]
    actual = evaluate_column_function(
        spark, "a bigint, b bigint", [*pairs, (5, 0)], rates.report_ctr
    )
    assert actual == [*expected, None]


def test_percent_gap_rounds_half_away_from_zero(spark):
    cases = {
        (0.20, 0.17): 17.65,
        (0.15, 0.17): -11.76,
        (0.33, 0.32): 3.13,
        (0.31, 0.32): -3.13,
        (0.0, 0.5): -100.0,
        (0.5, 0.0): None,
        (None, 0.5): None,
    }
    assert evaluate_column_function(
        spark, "a double, b double", cases, rates.percent_gap
    ) == [*cases.values()]


def test_stored_ctr_rounds_the_binary_value(spark):
    near_ties = [(2 * k + 1, 2_000_000) for k in range(0, 1_000_000, 97)]
    pairs = [*near_ties, *((c, 640) for c in range(641)), (1, 2**62), (0, 0)]
    expected = [
        Decimal(c / n if n else 0).quantize(Decimal("0.000001"), ROUND_HALF_EVEN)
        for c, n in pairs
    ]
    unrounded = evaluate_column_function(
        spark, "a bigint, b bigint", pairs, rates.variant_ctr
    )
    assert (
        evaluate_column_function(spark, "a double", unrounded, rates.stored_ctr)
        == expected
    )


def test_read_time(spark):
    valid = {
        "2022-03-13": datetime(2022, 3, 13),
        "2022-03-13 02:30": datetime(2022, 3, 13, 2, 30),
        "2022-03-13T02:30Z": datetime(2022, 3, 13, 2, 30),
        "2022-03-13 02:30:01.1234567": datetime(2022, 3, 13, 2, 30, 1, 123456),
        "2022-12-31T23:30-02:00": datetime(2023, 1, 1, 1, 30),
        "2022-01-01 00:10:00-00:30": datetime(2022, 1, 1, 0, 40),
        "2024-02-29 00:00:00+05:45": datetime(2024, 2, 28, 18, 15),
    }
    invalid = [
        "",
        "2022",
        "2022-1-5",
        "05.01.2022",
        "2022-02-29",
        "2022-01-01 24:00",
        None,
    ]
    invalid += [
        " 2022-01-01",
        "2022-01-01\n",
        "2022-01-01Z",
        "2022-01-01 10:00:60",
        "now",
    ]
    invalid += ["2022-01-01 10:00+0100", "2022-01-01 10:00+ab:cd", "２０２２-01-01"]
    actual = evaluate_column_function(
        spark, "a string", [*valid, *invalid], text.read_time
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_read_id(spark):
    cases = {" +07 ": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None}
    cases |= dict.fromkeys(
        ["", " ", "1.0", "1e3", "\t1", "1\n", "1 2", "+", "٣", "0x1", None]
    )
    assert evaluate_column_function(spark, "a string", cases, text.read_id) == [
        *cases.values()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a; "\\é'), min_size=1, max_size=6), min_size=50, max_size=100
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = [*records, ['";' * 50_000, ""], ['"' * 50_000, ""]]
    fields = evaluate_column_function(
        spark,
        "a string",
        map(to_csv_line, records),
        lambda a: transform(text.split_fields(a), text.unquote),
    )
    assert fields == records


def test_strict_json_accepts_exactly_one_value(spark):
    valid = ["{}", " [1]\n", "null", '"x"', "1e3"]
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{}]",
        "{},1",
        "{},1]",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
        '"x',
        None,
    ]
    parsed = evaluate_column_function(
        spark, "a string", valid + invalid, lambda a: parse_json_strict(a).isNotNull()
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


def test_day_and_hour_use_utc_before_and_after_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(2022, 3, 1)]
    assert evaluate_column_function(
        spark, "a timestamp", timestamps, times.utc_day
    ) == [t.date() for t in timestamps]
    assert evaluate_column_function(
        spark, "a timestamp", timestamps, times.utc_hour_of_day
    ) == [23, 0]


def test_normal_p_value_and_cdf(spark):
    z_scores = [-7.0, -1.96, 0.0, 0.3, 5.0, 40.0]
    expected_p_values = [max(1e-12, math.erfc(abs(z) / math.sqrt(2))) for z in z_scores]
    expected_cdf = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    p_values = evaluate_column_function(
        spark, "a double", z_scores, statistics.two_sided_p_value
    )
    assert p_values == pytest.approx(expected_p_values, rel=1e-12, abs=0)
    cdf = evaluate_column_function(spark, "a double", z_scores, statistics.normal_cdf)
    assert cdf == pytest.approx(expected_cdf, abs=1e-7)


def test_chi_square_p_value(spark):
    values = [0.0, 1.0, 30.0, 1e9, 1e19]
    expected = [max(1e-12, math.exp(-x / 2) * (1 + x / 2)) for x in values]
    actual = evaluate_column_function(
        spark, "a double", values, lambda a: statistics.chi_square_p_value(a, lit(4))
    )
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)
