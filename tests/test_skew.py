"""Check that skew-aware operators match their standard equivalents and balance work across tasks."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from clickgauge.operators import skew
from clickgauge.operators.clicklog import affinity, attribution, cleaning, sessions
from clickgauge.operators.components import connected_components
from clickgauge.plans import readers_sql
from clickgauge.session import overridden
from clickgauge.sources.tables import user_events
from tests.builders import make_df
from tests.comparing import assert_matches_sql, measure_shuffle_records_per_task, rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with 50% key 0 and 25% null keys, with partition coalescing disabled."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 1001 + 1 END AS key"
    )
    with overridden(spark, {**overrides, "spark.sql.shuffle.partitions": "32"}):
        yield spark.range(NUM_ROWS).selectExpr(
            "id", key_expr, "id div 20000 AS tied", "hash(id) AS value"
        )


def get_max_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(skewed, keys):
    aggregates = {
        f.__name__: skew.Running(f, col("value")) for f in (F.sum, F.min, F.max)
    }
    result_df = skew.with_running_aggregates(
        skewed, keys, [col("tied"), -col("id")], aggregates
    )
    window = Window.partitionBy(*keys).orderBy("tied", desc("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {name: agg.combine("value").over(preceding) for name, agg in aggregates.items()}
    )
    assert rows(result_df) == rows(expected_df)
    assert get_max_partition_fraction(result_df.filter("sum IS NOT NULL")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS doubled")
    result_df = skew.salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert rows(result_df) == rows(skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(result_df) < 0.2


def test_totals_per_key(skewed):
    non_null_df = skewed.dropna()
    totals = {"total": F.sum("value")}
    result_df = skew.with_key_totals(non_null_df, ["key"], totals)
    expected_df = non_null_df.withColumn(
        "total", totals["total"].over(Window.partitionBy("key"))
    )
    assert rows(result_df) == rows(expected_df)
    assert get_max_partition_fraction(result_df.filter("total IS NOT NULL")) < 0.2


def test_explode_range(spark):
    ranges_df = make_df(
        spark, "low bigint, high bigint", [(5, 4), (7, 7), (-3, 25_000)]
    )
    exploded_df = skew.explode_range(ranges_df, col("low"), col("high"), "n")
    assert rows(exploded_df, "low", "n") == [
        *((-3, n) for n in range(-3, 25_001)),
        (7, 7),
    ]


def test_co_clicked_pairs_are_independent_of_basket_size(spark, awkward_data):
    clicks_df = affinity.get_daily_clicks(user_events(spark, awkward_data))
    pairs_df = affinity.find_co_clicked_pairs(clicks_df, basket_size=3)
    assert_matches_sql(pairs_df, readers_sql.CO_CLICKED_TEASERS, awkward_data)


def test_co_clicked_pairs_avoid_quadratic_blowup_for_crawlers(spark):
    # Enumerating every pair in a basket this large would produce five billion rows.
    crawler_a_df, crawler_b_df = (
        spark.range(start, start + 100_000).selectExpr(
            f"{start}L AS user_id", "id AS teaser_id", "DATE '2022-06-01' AS day"
        )
        for start in (0, 99_998)
    )
    assert rows(affinity.find_co_clicked_pairs(crawler_a_df.union(crawler_b_df))) == [
        (99_998, 99_999, 2, 2, 2, 1.0)
    ]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = list(range(1_000))
    Random(1).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((9_000, leaf) for leaf in range(2_000, 7_000))]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert rows(components_df.groupBy("component", "size").count()) == [
        (0, 1_000, 1_000),
        (2_000, 5_001, 5_001),
    ]


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_transform_per_key_bounds_rows_per_task_as_input_grows(
    spark, exact_hot_keys, size
):
    # Key -1 holds only 5% of the rows but still reaches the per-task row limit.
    df = spark.range(size).selectExpr("if(id % 20 = 0, -1, id div 10) AS key")

    def select_partition_id(subset_df, hot):
        return subset_df.select(
            (lit(None) if hot else spark_partition_id()).alias("task")
        )

    with overridden(spark, {skew.ROWS_PER_TASK_SETTING: "1000"}):
        rows_per_task = dict(
            skew.transform_per_key(df, ["key"], select_partition_id)
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(rows_per_task.values()) == size
    assert (
        max(count for task, count in rows_per_task.items() if task is not None) < 2_500
    )


def assert_same_rows_without_skew(spark, capsys, operator):
    events_df = spark.range(20_000).selectExpr(
        "if(id % 20 = 0, -1, id % 997) AS user_id",
        "if(id % 20 = 0, -1, id % 3) AS teaser_id",
        "if(id % 7 = 0, 'click', 'impression') AS event_type",
        "timestamp_seconds(1650000000 + id) AS event_time",
        "'tv' AS device_type",
        "'DE' AS country",
    )
    with overridden(spark, {skew.ROWS_PER_TASK_SETTING: "475"}):
        result_df = operator(events_df)
    result_df.explain()
    num_partitions = max(19_000 // 475, spark.sparkContext.defaultParallelism)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert rows(result_df) == rows(operator(events_df))


def test_cleaning_partitions_scale_with_row_count(spark, capsys, exact_hot_keys):
    assert_same_rows_without_skew(spark, capsys, cleaning.filtered_teaser_ctr)


def test_exposure_partitions_scale_with_row_count(spark, capsys, exact_hot_keys):
    assert_same_rows_without_skew(spark, capsys, attribution.ctr_by_exposure)


def test_session_partitions_scale_with_row_count(spark, capsys, exact_hot_keys):
    assert_same_rows_without_skew(spark, capsys, sessions.sessions)


def collect_with_skew_check(spark, operator, events_df, *columns):
    """Collect the operator's result, asserting bounded task sizes and an unchanged Spark config."""
    original_conf, result = spark.conf.getAll, []
    with overridden(spark, {skew.ROWS_PER_TASK_SETTING: "500"}):
        max_task_records = measure_shuffle_records_per_task(
            spark, lambda: result.extend(rows(operator(events_df), *columns))
        )
    assert max_task_records < 750
    assert spark.conf.getAll == original_conf
    return result


def test_exposures_split_hot_user_across_tasks(spark, exact_hot_keys):
    events_df = spark.range(10_000).selectExpr(
        "1L AS user_id",
        "1L AS teaser_id",
        "if(id % 100 < 2, 'impression', 'click') AS event_type",
        "timestamp_seconds(1650000000 + id) AS event_time",
    )
    result = collect_with_skew_check(spark, attribution.ctr_by_exposure, events_df)
    assert result == [(n + 1, 1, n % 2, n % 2) for n in range(200)]


def test_sessions_split_hot_user_across_tasks(spark, exact_hot_keys):
    events_df = spark.range(10_000).selectExpr(
        "1L AS user_id",
        "id % 2000 AS teaser_id",
        "if(id % 10 = 0, 'click', 'impression') AS event_type",
        "timestamp_seconds(1650000000 + id + id div 2500 * 1800) AS event_time",
    )
    count_columns = ("event_count", "clicks", "impressions", "teasers")
    result = collect_with_skew_check(
        spark, sessions.sessions, events_df, *count_columns
    )
    assert result == [(2_500, 250, 2_250, 2_000)] * 4
