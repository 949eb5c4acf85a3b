"""Click-through rate (CTR) reports per teaser, country and device.

All reports aggregate first, benefiting from map-side partial aggregation, and rank only the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping_id,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from clickgauge.functions.rates import percent_gap, report_ctr
from clickgauge.functions.statistics import Z_95, two_proportion_z
from clickgauge.functions.times import utc_day, utc_month
from clickgauge.functions.verdicts import DEFAULT_THRESHOLD, is_clear_winner
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    build_count_aggregates,
    count_events,
    filter_by_year,
    with_exact_ctr,
    with_report_ctr,
)
from clickgauge.operators.frames import (
    build_sum_aggregates,
    get_top_k_per_group,
    filter_not_null,
)
from clickgauge.workspace import materialize

DEFAULT_YEAR = 2022


def compute_teaser_ctr(events: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute clicks, impressions and CTR per teaser for one year."""
    return with_report_ctr(count_events(filter_by_year(events, year), "teaser_id"))


def compute_teaser_ctr_by_year(events: DataFrame) -> DataFrame:
    """Return the :func:`compute_teaser_ctr` metrics for every year with events."""
    report_year = F.year(utc_day("event_time")).alias("report_year")
    return with_report_ctr(
        count_events(filter_not_null(events, "event_time"), report_year, "teaser_id")
    )


def country_counts(events: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count events per teaser and country for one year, as input to the country reports."""
    return count_events(filter_by_year(events, year), "teaser_id", "country")


def rank_countries(counts: DataFrame) -> DataFrame:
    """Add each country's CTR and click rank, and flag teasers with at least two countries."""
    teaser_window = Window.partitionBy("teaser_id")
    return (
        with_report_ctr(counts)
        .withColumn(
            "click_rank",
            row_number().over(teaser_window.orderBy(*_order_by_clicks("country"))),
        )
        .withColumn("country_count", count("*").over(teaser_window))
        .withColumn(
            "eligible", col("teaser_id").isNotNull() & (col("country_count") >= 2)
        )
    )


def compute_top_country_ctr(counts: DataFrame) -> DataFrame:
    """Return each teaser's top two countries by clicks, their CTRs and the percentage gap."""
    country_columns = (
        column
        for rank, country_stats in ((1, col("first")), (2, col("second")))
        for column in (
            country_stats["country"].alias(f"top_country_{rank}"),
            report_ctr(country_stats["clicks"], country_stats["impressions"]).alias(
                f"ctr_country_{rank}"
            ),
        )
    )
    ctr_gap = percent_gap(col("ctr_country_1"), col("ctr_country_2"))
    return (
        _pivot_top_two_countries(counts)
        .select("teaser_id", *country_columns)
        .withColumn("ctr_diff", ctr_gap)
    )


def compute_country_gap_significance(counts: DataFrame) -> DataFrame:
    """Run a two-proportion z-test on the CTRs of each teaser's top two countries by clicks."""
    count_columns = (
        "first.clicks",
        "first.impressions",
        "second.clicks",
        "second.impressions",
    )
    has_valid_proportions = expr(
        "first.clicks <= first.impressions AND second.clicks <= second.impressions"
    )
    return (
        _pivot_top_two_countries(counts)
        .select(
            "teaser_id",
            col("first.country").alias("top_country_1"),
            col("second.country").alias("top_country_2"),
            when(
                has_valid_proportions, two_proportion_z(*map(col, count_columns))
            ).alias("z_score"),
        )
        .withColumn("significant", coalesce(F.abs("z_score") >= Z_95, lit(False)))
    )


def top_teasers_per_country(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-clicked teasers per month and country, with their click share."""
    market_key = struct(utc_month("event_time").alias("event_month"), "country").alias(
        "market"
    )
    valid_events = filter_clicks_and_impressions(events, "teaser_id", "event_time")
    clicked_teasers = materialize(
        count_events(valid_events, market_key, "teaser_id").filter("clicks > 0")
    )
    top_teasers = get_top_k_per_group(
        clicked_teasers, ["market"], _order_by_clicks("teaser_id"), k, "click_rank"
    )
    market_totals = clicked_teasers.groupBy("market").agg(
        F.sum("clicks").alias("all_clicks")
    )
    return with_report_ctr(top_teasers.join(market_totals, "market")).select(
        "market.*",
        "click_rank",
        "teaser_id",
        "clicks",
        "impressions",
        "ctr",
        (col("clicks") / col("all_clicks")).alias("click_share"),
    )


def find_device_winners(
    events: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find each teaser's winning device by CTR, if any, using the A/B test winner rule."""
    device_events = filter_clicks_and_impressions(events, "teaser_id").filter(
        col("device_type") != ""
    )
    valid_counts = count_events(device_events, "teaser_id", "device_type").filter(
        "clicks <= impressions"
    )
    device_counts = valid_counts.groupBy("teaser_id").agg(
        count("*").alias("device_count")
    )
    top_two = get_top_k_per_group(
        with_exact_ctr(valid_counts), ["teaser_id"], [desc("ctr")], 2, "rank"
    )
    has_winner = is_clear_winner(F.max("ctr"), F.min("ctr"), threshold)
    results = top_two.groupBy("teaser_id").agg(
        F.max("ctr").alias("best_ctr"),
        F.min("ctr").alias("second_ctr"),
        when(has_winner, max_by("device_type", "ctr")).alias("winner_device"),
    )
    return device_counts.filter("device_count >= 2").join(results, "teaser_id")


def ctr_cube(events: DataFrame) -> DataFrame:
    """Compute counts and CTR by month, country and device, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month (4), country (2) and device (1).
    The cube expands its input eightfold, so events are pre-aggregated to the finest grain.
    """
    dimensions = ("event_month", "country", "device_type")
    measures = ("event_count", "clicks", "impressions")
    base_counts = (
        events.withColumn("event_month", utc_month("event_time"))
        .groupBy(*dimensions)
        .agg(count("*").alias("event_count"), *build_count_aggregates())
    )
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *build_sum_aggregates(*measures)
    )
    return with_exact_ctr(cube.select("rolled_up", *dimensions, *measures))


def _order_by_clicks(tie_breaker: str) -> list[Column]:
    return [desc("clicks"), asc_nulls_first(tie_breaker)]


def _pivot_top_two_countries(counts: DataFrame) -> DataFrame:
    """Pivot each teaser's top two countries into ``first`` and ``second`` columns.

    A non-null ``second`` implies at least two countries, so no join is needed to check the count.
    """
    valid_counts = filter_not_null(counts, "teaser_id")
    top_countries = get_top_k_per_group(
        valid_counts, ["teaser_id"], _order_by_clicks("country"), 2, "rank"
    )
    country_stats = struct("country", "clicks", "impressions")
    pivoted = top_countries.groupBy("teaser_id").agg(
        F.max(when(col("rank") == 1, country_stats)).alias("first"),
        F.max(when(col("rank") == 2, country_stats)).alias("second"),
    )
    return filter_not_null(pivoted, "second")
