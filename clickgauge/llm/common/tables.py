"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgauge.operators.frames import ensure_min_partitions
from clickgauge.sources.tables import read_parquet

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
PAGES = "page_id long, url string, html string"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return ensure_min_partitions(
        read_parquet(spark, f"{data_dir}/documents.parquet", DOCUMENTS)
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return read_parquet(spark, f"{data_dir}/labels.parquet", LABELS)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data."""
    return read_parquet(spark, f"{data_dir}/benchmark.parquet", BENCHMARK)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return ensure_min_partitions(
        read_parquet(spark, f"{data_dir}/pages.parquet", PAGES)
    )
