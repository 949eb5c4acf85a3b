"""Check that the physical plans of the heaviest queries scale to large inputs."""

from __future__ import annotations

import re

import pytest

from clickgauge import schemas
from clickgauge.models.clicks import click_examples
from clickgauge.operators.clicklog.attribution import attribute_clicks
from clickgauge.operators.clicklog.reports import top_teasers_per_country
from clickgauge.operators.clicklog.sessions import sessions
from clickgauge.plans.catalog import QUERIES
from clickgauge.sources.tables import read_parquet
from tests.builders import at, make_event, events
from tests.comparing import records_read, rows


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("message_winners", 0),
        ("user_sessions", 1),
        ("variant_lift", 1),
        ("probability_best_variant", 1),
        ("sequential_significance", 1),
        # One shuffle per sketch merge level.
        ("approx_heavy_hitters", 2),
        ("teaser_ctr_report", 2),
        ("ctr_by_exposure", 2),
        ("threshold_sweep", 2),
        ("top_country_report", 3),
        ("click_attribution", 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, small_data, explain, name, shuffles
):
    plan = explain(QUERIES[name](spark, small_data))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_reports_prune_columns_and_push_down_year_filter(spark, small_data, explain):
    plan = explain(QUERIES["top_country_report"](spark, small_data))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert "user_id" not in plan and "device_type" not in plan
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_sessions_shuffle_only_required_columns(spark, explain):
    event_types = ["impression", "impression", "click", "Click", "scroll", None]
    events_df = events(
        spark,
        [
            make_event(event_type, at(minutes=n), teaser=n % 2)
            for n, event_type in enumerate(event_types)
        ],
    )
    sessions_df = sessions(events_df)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", explain(sessions_df)) == ["4"]
    assert rows(sessions_df) == [(1, at(), at(minutes=5), 6, 1, 2, 2)]


@pytest.mark.parametrize(
    ("operator", "scans"),
    [(attribute_clicks, 1), (top_teasers_per_country, 1), (click_examples, 4)],
)
def test_hot_key_causes_no_extra_scans(
    spark, tmp_path, exact_hot_keys, operator, scans
):
    num_rows, path = 30_000, str(tmp_path / "log")
    spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 1, id % 997) AS user_id",
        "if(id % 3 = 0, 1, id % 31) AS teaser_id",
        "if(id % 7 = 0, 'click', 'impression') AS event_type",
        "timestamp_seconds(id) AS event_time",
        "'tv' AS device_type",
        "'DE' AS country",
    ).write.parquet(path)
    events_df = read_parquet(spark, path, schemas.USER_EVENTS)
    assert records_read(
        spark, lambda: operator(events_df).toArrow()
    ) / num_rows == pytest.approx(scans, 0.02)
