"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.range(0).select(inline(array(from_json(lit("{}"), schema)))).limit(0)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def build_sum_aggregates(*columns: str) -> list[Column]:
    """Build a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per
    reference. It does not do this for generator output.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    column_list = ", ".join(columns)
    generator_expr = f"inline(array(struct({column_list})))"
    if len(columns) == 1:
        generator_expr = f"explode(array({column_list})) AS {column_list}"
    return rows.withColumns(columns).selectExpr(*passthrough_columns, generator_expr)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would use at most half of the cores.

    Use before expensive per-row work. Large inputs have enough partitions and are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def get_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key has a match in ``other``, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key has no match in ``other``, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_anti")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(col(key).alias(f"_other_{key}") for key in keys)
    ).distinct()
    return rows.join(
        other_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
