"""Validate every query that has an exact result against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from clickgauge.operators.skew import SAMPLE_FRACTION_SETTING
from clickgauge.plans.catalog import QUERIES
from clickgauge.sources import tables
from tests.comparing import assert_matches_sql, rows


def _get_reference_sql(query_name: str) -> str | None:
    sql_module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), query_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data):
    """Run the selected comparisons concurrently, since each small query uses only one core."""
    skew_session = spark.newSession()
    skew_session.conf.set(SAMPLE_FRACTION_SETTING, "1")
    inputs = {"sample": (spark, small_data), "awkward": (skew_session, awkward_data)}

    def compare(name: str, data: str) -> None:
        session, data_dir = inputs[data]
        assert_matches_sql(
            QUERIES[name](session, data_dir), _get_reference_sql(name), data_dir
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_result_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node].result()


def test_every_query_is_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
