"""DataFrame and Arrow helpers for the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickgauge.llm.common.texts import chunk_slices
from clickgauge.operators.frames import get_top_k_per_group
from clickgauge.session import overridden
from clickgauge.workspace import write_through

Columns = Sequence[np.ndarray | pa.Array | list]

# Composite key that identifies a document even if its id is null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "edition")

CHUNK_BYTES = 2**20
BATCH_BYTES = 2**23
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Largest rank for which Spark applies the window group limit before the shuffle.
_DRAWS_PER_SLOT = 1000


def add_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    source: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of the ``source`` column and add the resulting columns.

    Only ``source`` is sent to the Python worker. The results are expanded by a generator
    expression, so downstream filters reuse them instead of re-evaluating the UDF.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(column: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(column[chunk]), arrow_schema)
            for chunk in chunk_slices(column, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    results = arrow_udf(process_batch, spark_schema)(source)
    return df.drop(*spark_schema.names).select("*", inline(array(results)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def map_group_blocks(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Repartition and sort by an integer key, then apply ``func`` to blocks of complete groups.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must bound the group size.
    """

    def process_partition(batches):
        for block in _rebatch_by_group(batches, key, block_bytes):
            yield from func(block)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory, clean up its shuffle files and read it back."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(df.sparkSession, cleanup_conf):
        return write_through(df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys``, tolerating skewed join keys.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for the
    join. Passing the aggregate through a generator hides its partitioning from the optimizer.
    """
    return df.join(agg_df.select(inline(array(struct(*agg_df.columns)))), keys, how)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(doc_id, F.hash("text").alias("edition"), "text")


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join in the non-key columns of ``results``, which must have one row per ``DOCUMENT_KEY``."""
    result_cols = [name for name in results.columns if name not in DOCUMENT_KEY]
    documents = documents.drop(*result_cols)
    # Hash before the join so the text can be pruned from the shuffle if it is unused downstream.
    hash_col = "_" * (1 + max(map(len, documents.columns)))
    keyed = documents.withColumn(hash_col, F.hash("text")).alias("document")
    join_condition = expr(
        f"document.doc_id <=> result.doc_id AND document.{hash_col} = result.edition"
    )
    joined = keyed.join(results.alias("result"), join_condition, how)
    return joined.select(
        "document.*", *(f"result.{name}" for name in result_cols)
    ).drop(hash_col)


def bounded_sample(
    df: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows per ``group_cols`` group.

    ``df`` should be narrow. Rows are ranked by hash within buckets, so no task sorts a whole group.
    """
    num_buckets = math.ceil(limit / _DRAWS_PER_SLOT)
    row_hash = xxhash64(*df.columns)
    bucketed = df.withColumn("_slot", pmod(row_hash, lit(num_buckets)))
    return get_top_k_per_group(
        bucketed, [*group_cols, "_slot"], [row_hash], limit // num_buckets, "_n"
    ).select(df.columns)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since a task holds several copies.

    Spark reads the setting at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, arrow_schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        rows_per_block = max(1, len(combined) * block_bytes // combined.nbytes)
        start = 0
        while start + rows_per_block < len(combined):
            end = int(np.searchsorted(keys, keys[start + rows_per_block - 1], "right"))
            if end == len(combined):
                break
            yield combined[start:end]
            start = end
        pending = [combined[start:]]
    yield from pending
