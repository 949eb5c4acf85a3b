"""Convert archived tables back into job input files for backfills and test runs.

No rows are added, modified or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    pmod,
    url_encode,
    when,
    xxhash64,
)

from clickgauge.sources.exports import (
    EXPORT_FOLDER_KEY,
    EXPORT_FOLDER_SUFFIX,
    find_headers,
)
from clickgauge.sources.files import Folder

DELIVERY_COLUMN = "delivery"
LINES_PER_PART = 250_000


def write_exports(
    lines: DataFrame, path: str, *partition_by: str, crlf: bool = False
) -> None:
    """Write a table of numbered lines as CSV files, one folder per export.

    Large exports are split into parts that each repeat the header, so the write is spread across
    tasks. Lines end in LF, or CRLF if ``crlf`` is set.
    """
    numbered = lines.selectExpr(
        *partition_by, "file_name AS source", "line_no", "line_text"
    )
    lines_with_part = numbered.withColumn(
        "part", floor(col("line_no") / LINES_PER_PART)
    )
    repeated_headers = (
        lines_with_part.groupBy(*partition_by, "source", "part")
        .agg(F.min("line_no").alias("starts_at"))
        .join(find_headers(numbered), "source")
        .filter("starts_at > header_no")
        .withColumns(
            {"line_no": col("header_no"), "line_text": coalesce("header", lit(""))}
        )
    )
    export_folder = concat(url_encode("source"), lit(EXPORT_FOLDER_SUFFIX))
    partition_cols = (*partition_by, EXPORT_FOLDER_KEY, "part")
    # A line that ends in CR needs a CRLF terminator to keep that CR when read back.
    needs_crlf = col("line_text").endswith("\r") | lit(crlf)
    line = concat("line_text", when(needs_crlf, "\r").otherwise(""))
    (
        lines_with_part.unionByName(repeated_headers.select(*lines_with_part.columns))
        .withColumn(EXPORT_FOLDER_KEY, export_folder)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, line.alias("line_text"))
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def assign_deliveries_by_position(
    df: DataFrame, position: Column, num_deliveries: int
) -> DataFrame:
    """Add a ``delivery`` number based on approximate quantiles of the numeric ``position``."""
    probabilities = [n / num_deliveries for n in range(1, num_deliveries)]
    boundaries = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    exceeded_flags = (
        when(position > boundary, 1).otherwise(0) for boundary in boundaries
    )
    return df.withColumn(DELIVERY_COLUMN, sum(exceeded_flags, lit(0)))


def assign_deliveries_by_group(
    df: DataFrame, group_col: str, num_deliveries: int
) -> DataFrame:
    """Add a ``delivery`` number by hashing ``group_col``, keeping each group together."""
    return df.withColumn(
        DELIVERY_COLUMN, pmod(xxhash64(group_col), lit(num_deliveries))
    )


class LandingFolder:
    """A landing folder that receives staged files one delivery at a time.

    Write all rows to ``waiting``, partitioned by ``delivery``, and point a stream at ``path``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self.waiting = self._folder.path("waiting")
        self.path = self._folder.make_subfolder("inbox")

    def waiting_bytes(self) -> int:
        """Return the total size of the pending deliveries in bytes."""
        return self._folder.size("waiting")

    def deliveries(self) -> Iterator[str]:
        """Move pending deliveries into the inbox in order, yielding each name after its move."""
        names = self._folder.names(f"waiting/{DELIVERY_COLUMN}=*")
        for name in sorted(names, key=lambda name: int(name.partition("=")[2])):
            self._folder.move(f"waiting/{name}", f"inbox/{name}")
            yield name
