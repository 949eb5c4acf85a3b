"""Skew-aware windows, joins and range expansion.

A permanent test, a front-page teaser or a crawler can account for a third of a table. Aggregations
handle this with map-side partial aggregation, but a window or a join would send all of those rows
to one task. These operators detect hot keys by sampling and split them across partitions. The
sample only affects partitioning: results are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickgauge.operators.frames import array_literal
from clickgauge.session import overridden
from clickgauge.workspace import write_through

SAMPLE_FRACTION_SETTING = "spark.clickgauge.skew.sampleFraction"
BROADCAST_BYTES_SETTING = "spark.clickgauge.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.clickgauge.rowsPerTask"

_DEFAULT_SAMPLE_FRACTION = 0.01
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
_DEFAULT_ROWS_PER_TASK = 400_000
_SEED = 7
_MIN_SAMPLED_ROWS = 40
_SAMPLES_PER_SLICE = 50
_RANGE_CHUNK_SIZE = 10_000


class Running(NamedTuple):
    """An aggregate that can be applied to its own partial results: sum, min or max."""

    combine: Callable[[Column | str], Column]
    value: Column


class HotKeys(NamedTuple):
    """Skewed keys that would each fill more than half of an average shuffle partition."""

    keys: Sequence[str]
    hashes: Sequence[int]
    estimated_rows: float

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _key_hash(self.keys).isin(*self.hashes) if self else lit(False)

    def under(self, *keys: str) -> HotKeys:
        """Return a copy with the same hot key values and different key column names."""
        return self._replace(keys=keys)


NO_HOT_KEYS = HotKeys((), (), 0)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions, with a minimum of 8."""
    return max(8, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def fits_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the configured broadcast threshold."""
    threshold = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return size_bytes <= int(threshold)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], fraction: float | None = None
) -> HotKeys:
    """Detect hot keys by sampling. The result is small: at most two keys per shuffle partition.

    ``fraction`` defaults to the session setting. For low-cardinality keys, 1 is no more expensive.
    """
    return _sample_keys(rows, keys, fraction)[0]


def make_global_hot_key(row_count: int) -> HotKeys:
    """Treat the whole table as a single hot key, for operations with no grouping keys."""
    return HotKeys((), [0], max(1, row_count))


def transform_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
) -> DataFrame:
    """Apply a per-key transform to regular and hot keys separately, then union the results.

    Regular rows are repartitioned by key up front, so aggregations and windows within a key need no
    further shuffle. Hot rows are materialized once and passed to ``transform`` with the hot keys
    so that it can distribute them.

    All steps of the transform then buffer rows in the same task, using many times the compressed
    size that Spark uses to size partitions. The task count is therefore based on row count for both
    hot and regular rows, and a key that would fill more than half a task is treated as hot
    regardless of its share of the table.
    """
    spark = rows.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    hot, estimated_total_rows = _sample_keys(rows, keys, hot_above=rows_per_task / 2)
    num_tasks = math.ceil((estimated_total_rows - hot.estimated_rows) / rows_per_task)
    regular_rows = rows.filter(~hot.match())
    if num_tasks > 1:
        repartitioned = regular_rows.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *keys
        )
    else:
        repartitioned = regular_rows.repartition(*keys)
    regular_result = transform(repartitioned, NO_HOT_KEYS)
    if not hot:
        return regular_result
    return regular_result.unionByName(
        _apply_to_hot_rows(rows.filter(hot.match()), hot, transform, rows_per_task)
    )


def with_totals(
    rows: DataFrame, keys: Sequence[str], totals: dict[str, Column], hot: HotKeys
) -> DataFrame:
    """Add group aggregates to each row, within :func:`transform_per_key`. Keys must not be null."""
    if not hot:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
    return _join_totals(write_through(rows), keys, totals)


def with_key_totals(
    rows: DataFrame, keys: Sequence[str], totals: dict[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row. Keys must not be null."""

    def add_totals(subset: DataFrame, hot: HotKeys) -> DataFrame:
        return (_join_totals if hot else with_totals)(subset, keys, totals, hot)

    return transform_per_key(rows, keys, add_totals)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: dict[str, Running],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows of the same key in ``order_by`` order.

    Measures are null for a key's first row. ``order_by`` columns must be non-null numbers or
    strings, sorted ascending. To emulate ``lag``, use the running max of
    ``struct(order_by, value)``.

    Hot keys are range-partitioned into slices. Each slice is a separate window partition, seeded
    with a carry-over row that aggregates the preceding slices. Pass ``hot`` if it is already known.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    sort_columns = {f"_order_{i}": column for i, column in enumerate(order_by)}
    input_columns = {f"_{name}": measure.value for name, measure in measures.items()}
    staged = rows.withColumns({**sort_columns, **input_columns})

    def aggregate_preceding(
        partition_keys: Sequence[str], sort_keys: Sequence[str], prefix: str = ""
    ):
        # Spark compares a prefix of the first sort column first, so a hash resolves most comparisons.
        window = Window.partitionBy(_key_hash(partition_keys), *partition_keys).orderBy(
            *sort_keys
        )
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            m.combine(f"_{name}").over(window).alias(prefix + name)
            for name, m in measures.items()
        ]

    if not hot:
        return staged.select(
            *rows.columns, *aggregate_preceding(keys, list(sort_columns))
        )

    sliced = staged.withColumn(
        "_slice", _build_slice_id(staged, hot, list(sort_columns))
    )
    carryover_rows = (
        sliced.filter(hot.match())
        .groupBy(*keys, "_slice")
        .agg(*(m.combine(f"_{name}").alias(f"_{name}") for name, m in measures.items()))
        .select(*keys, "_slice", *aggregate_preceding(keys, ["_slice"], prefix="_"))
    )
    # Carry-over rows have null sort columns, so they sort first.
    first_sort_column = next(iter(sort_columns))
    return (
        sliced.unionByName(carryover_rows, allowMissingColumns=True)
        .select(
            *rows.columns,
            first_sort_column,
            *aggregate_preceding([*keys, "_slice"], list(sort_columns)),
        )
        .filter(col(first_sort_column).isNotNull())
        .drop(first_sort_column)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting the hot keys only.

    ``salt_columns`` should distinguish rows with the same key. ``how`` must be an inner or left
    join type.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    num_salts = when(hot.match(), get_shuffle_partitions(rows)).otherwise(1)
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_column: str
) -> DataFrame:
    """Emit each row once per integer from ``start`` to ``end`` inclusive, in ``output_column``.

    Long ranges are chunked and repartitioned first, so no single task expands an entire range.
    """
    chunks = rows.filter(start <= end).withColumn(
        "_chunk", explode(sequence(start, end, lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_end = least(col("_chunk") + (_RANGE_CHUNK_SIZE - 1), end)
    return (
        chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
        .withColumn(output_column, explode(sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )


def _sample_keys(
    rows: DataFrame,
    keys: Sequence[str],
    fraction: float | None = None,
    hot_above: float = math.inf,
) -> tuple[HotKeys, float]:
    """Return the hot keys, including any over ``hot_above`` rows, and the estimated total rows."""
    fraction = fraction or float(
        rows.sparkSession.conf.get(
            SAMPLE_FRACTION_SETTING, str(_DEFAULT_SAMPLE_FRACTION)
        )
    )
    sample = rows.sample(fraction, _SEED).select(_key_hash(keys).alias("hash"))
    counts = sample.groupBy("hash").count()
    raw_threshold = least(
        F.sum("count") / (2 * get_shuffle_partitions(rows)), lit(hot_above * fraction)
    )
    threshold = counts.agg(greatest(raw_threshold, lit(_MIN_SAMPLED_ROWS))).scalar()
    # Group all regular keys under a null hash so they are counted together.
    masked_counts = counts.withColumn(
        "hash", when(col("count") > threshold, col("hash"))
    )
    counts_by_hash = dict(masked_counts.groupBy("hash").agg(F.sum("count")).collect())
    hot_counts = {
        key: count for key, count in counts_by_hash.items() if key is not None
    }
    return (
        HotKeys(keys, list(hot_counts), sum(hot_counts.values()) / fraction),
        sum(counts_by_hash.values()) / fraction,
    )


def _apply_to_hot_rows(
    rows: DataFrame,
    hot: HotKeys,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Apply ``transform``, sizing its scans, shuffles and slices to ``rows_per_task`` rows per task.

    Spark reads these settings from the session at execution time. If the rows need more than one
    wave of tasks, the transform is therefore materialized eagerly under temporary config overrides.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(hot.estimated_rows / rows_per_task)
    if num_tasks <= min(
        get_shuffle_partitions(rows), spark.sparkContext.defaultParallelism
    ):
        return transform(write_through(rows), hot)
    conf_overrides = {
        "spark.sql.files.maxRecordsPerFile": str(rows_per_task),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(rows))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf_overrides):
        return write_through(transform(write_through(rows), hot))


def _join_totals(
    rows: DataFrame,
    keys: Sequence[str],
    totals: dict[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    group_totals = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return salted_join(rows, group_totals, keys, rows.columns, hot=hot)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _build_slice_id(
    rows: DataFrame, hot: HotKeys, sort_columns: Sequence[str]
) -> Column:
    """Build a slice id that is non-decreasing in sort order for hot keys and 0 for regular keys.

    Slice boundaries are literals in the plan, so recomputed partitions get the same slice ids.
    """
    sort_key = struct(_key_hash(hot.keys).alias("hash"), *sort_columns)
    hot_sort_keys = (
        rows.filter(hot.match()).select(sort_key.alias("place")).select("place.*")
    )
    target_sample_size = get_shuffle_partitions(rows) * _SAMPLES_PER_SLICE
    sample = sorted(
        hot_sort_keys.sample(
            min(1.0, target_sample_size / hot.estimated_rows), _SEED
        ).collect()
    )
    stride = max(1, len(sample) // get_shuffle_partitions(rows))
    boundary_values = [row.asDict() for row in sample[stride::stride]]
    boundaries = array_literal(boundary_values, hot_sort_keys.schema.simpleString())
    binary_search_steps = array_literal(
        [2**n for n in reversed(range(len(boundary_values).bit_length()))], "int"
    )
    slice_id = aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
    return when(hot.match(), slice_id).otherwise(0)
