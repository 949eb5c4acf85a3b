"""Data quality checks for CSV export rows that the reports silently drop or misclassify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from clickgauge.sources.exports import Exports, parse_event_fields

_QUALITY_CHECKS = {
    "short_lines": "size(fields) < width",
    "bad_user_ids": "user_id IS NULL",
    "bad_teaser_ids": "teaser_id IS NULL",
    "bad_times": "event_time IS NULL",
    "other_types": "event_type IS NULL OR event_type NOT IN ('click', 'impression')",
    "no_country": "country IS NULL OR country = ''",
}


def profile_export_quality(exports: Exports) -> DataFrame:
    """Count data lines per file and, for usable files, the lines that fail each quality check."""
    lines = exports.lines()
    distinct_lines = lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    counts = (
        parse_event_fields(distinct_lines)
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("data_lines"),
            *(
                expr(f"sum(copies) FILTER (WHERE {predicate})").alias(name)
                for name, predicate in _QUALITY_CHECKS.items()
            ),
            F.sum(col("copies") - 1).alias("repeated_lines"),
        )
    )
    return (
        exports.files()
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            "usable",
            zeroifnull("data_lines").alias("data_lines"),
            *(
                when(col("usable"), zeroifnull(name)).alias(name)
                for name in (*_QUALITY_CHECKS, "repeated_lines")
            ),
        )
    )
