"""Posterior probability that each variant is the best in its test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lag,
    lit,
    log,
    log1p,
    max_by,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from clickgauge.functions.statistics import beta_deviate, normal_cdf
from clickgauge.operators.experiments.comparisons import sound_snapshots
from clickgauge.operators.skew import HotKeys, transform_per_key, with_totals

# Posteriors are treated as negligible beyond this many standard deviations from the mean.
_GRID_HALF_WIDTH_SIGMAS = 5.0
_MIN_GRID_SCALE = 1e-13
# Beyond this many half-widths, even the heaviest tail has probability mass below 1e-9.
_FAR_TAIL_FACTOR = 4
# Relative increase in width from one grid cell to the next.
_GRID_STEP_GROWTH = 0.04
_MIN_PROBABILITY = 1e-30


def compute_probability_of_being_best(snapshots: DataFrame) -> DataFrame:
    """Compute each variant's posterior mean CTR and probability of having the highest true CTR.

    Assumes uniform priors. The CDF of a test's maximum CTR is the product of its variants' Beta
    CDFs. It is evaluated on a grid, and each cell's probability is allocated in proportion to each
    variant's log-CDF increase across the cell. The computation is deterministic and linear in the
    number of variants.
    """
    return transform_per_key(
        sound_snapshots(snapshots), ["test_id"], _integrate_posteriors
    )


def _integrate_posteriors(snapshots: DataFrame, hot: HotKeys) -> DataFrame:
    grid_window = Window.partitionBy("test_id", "variant_id").orderBy("cell")
    log_cdf_delta = col("log_cdf") - lag("log_cdf").over(grid_window)
    cells = _with_log_cdf(_build_integration_grid(snapshots, hot)).select(
        "test_id",
        "variant_id",
        "mean_ctr",
        "cell",
        "log_cdf",
        greatest(log_cdf_delta, lit(0.0)).alias("growth"),
    )
    cell_aggs = {"all_log_cdf": F.sum("log_cdf"), "all_growth": F.sum("growth")}
    cell_probability = -exp("all_log_cdf") * expm1(-col("all_growth"))
    variant_share = zeroifnull(try_divide("growth", "all_growth"))
    probabilities = (
        with_totals(cells, ["test_id", "cell"], cell_aggs, hot)
        .groupBy("test_id", "variant_id", "mean_ctr")
        .agg(F.sum(cell_probability * variant_share).alias("chance"))
    )
    return with_totals(
        probabilities, ["test_id"], {"covered": F.sum("chance")}, hot
    ).select(
        "test_id",
        "variant_id",
        "mean_ctr",
        try_divide("chance", "covered").alias("chance_best"),
    )


def _build_integration_grid(snapshots: DataFrame, hot: HotKeys) -> DataFrame:
    """Return one row per variant and point ``x`` on its test's integration grid.

    The maximum CTR is almost never below the largest posterior lower bound, so the grid starts
    there, scaled to that posterior's width. All other posteriors extend at least as low, so only
    wide ones matter far above the start. Cells can therefore widen geometrically, and fewer than
    1,000 resolve any mix of sample sizes. Variants far below the start get only the last point.
    """
    a = col("a")
    b = col("b")
    mean = col("mean_ctr")
    half_width = greatest(
        _GRID_HALF_WIDTH_SIGMAS * sqrt(mean * (1 - mean) / (a + b + 1)),
        lit(_MIN_GRID_SCALE),
    )
    posteriors = snapshots.selectExpr(
        "test_id", "variant_id", "clicks + 1D AS a", "impressions - clicks + 1D AS b"
    ).withColumn("mean_ctr", a / (a + b))
    grid_aggs = {
        "start": F.max(mean - half_width),
        "end": F.max(mean + half_width),
        "unit": max_by(2 * half_width, mean - half_width),
    }
    start, unit, cell, last_cell = map(col, ("start", "unit", "cell", "last_cell"))
    first_cell = when(
        mean + _FAR_TAIL_FACTOR * half_width < start, last_cell
    ).otherwise(0)
    x = when(
        cell < last_cell, start + unit * expm1(cell * _GRID_STEP_GROWTH)
    ).otherwise(1.0)
    return (
        with_totals(posteriors, ["test_id"], grid_aggs, hot)
        .withColumn(
            "last_cell",
            ceil(log1p((col("end") - start) / unit) / _GRID_STEP_GROWTH) + 1,
        )
        .withColumn("cell", explode(sequence(first_cell, last_cell)))
        .withColumn("x", x)
    )


def _with_log_cdf(grid: DataFrame) -> DataFrame:
    a, b, x = col("a"), col("b"), col("x")
    cdf = (
        when(x <= 0, 0.0)
        .when(x >= 1, 1.0)
        .when(a == 1, -expm1(b * log1p(-x)))
        .when(b == 1, F.pow(x, a))
        .otherwise(normal_cdf(col("deviate")))
    )
    deviates = grid.withColumn(
        "deviate", when((x > 0) & (x < 1), beta_deviate(x, a, b))
    )
    return deviates.withColumn("log_cdf", log(greatest(cdf, lit(_MIN_PROBABILITY))))
