"""Read semicolon-delimited click log exports, resolving columns from each file's header.

Spark's CSV source applies one column order to all files and cannot distinguish an empty field from
a missing one. Exports are therefore read as text lines, which keeps large files splittable, and
each line is joined to the column positions from its file's header.

Only LF and CRLF terminate a line, and a byte order mark is stripped from the header. Set
``multi_line`` to allow line breaks in quoted fields, at the cost of a second pass and a copy of
the records.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_repeat,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    try_url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clickgauge import schemas
from clickgauge.functions.text import (
    read_id,
    read_time,
    split_fields,
    unquote,
    strip_trailing_cr,
)
from clickgauge.operators.frames import (
    array_literal,
    with_pushdown_barrier,
    null_safe_anti_join,
)
from clickgauge.operators.skew import fits_broadcast, salted_join
from clickgauge.sources.files import Folder
from clickgauge.sources.records import join_numbered_lines, join_quoted_lines
from clickgauge.workspace import materialize

# Columns required in the header for a file to be usable.
COLUMNS = ("user_id", "teaser_id", "event_type", "timestamp", "device_type", "country")
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# The part files in a folder named export=<name>-parts form one export. Each has its own header.
EXPORT_FOLDER_KEY = "export"
EXPORT_FOLDER_SUFFIX = "-parts"

# Memory overhead per broadcast layout row, excluding its string data.
_LAYOUT_BYTES = 160


@dataclass(frozen=True)
class Exports:
    """A set of exports: raw lines (including headers) and one column layout per ``source`` file."""

    text: DataFrame
    layouts: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, multi_line: bool = False
    ) -> Exports:
        """Load all files under ``path``. Files that Spark skips are listed as unusable."""
        exports = cls.from_text(read_text(spark, path), multi_line)
        skipped = [
            (uri, uri, False, reason)
            for uri, reason in Folder(spark, path).passed_over()
        ]
        if not skipped:
            return exports
        schema = "source string, file_name string, usable boolean, skipped_as string"
        skipped_df = spark.createDataFrame(skipped, schema)
        return cls(
            exports.text, materialize(exports.layouts.unionByName(skipped_df, True))
        )

    @classmethod
    def from_text(cls, lines: DataFrame, multi_line: bool = False) -> Exports:
        """Load exports from :func:`read_text` output or a :func:`stream_text` micro-batch."""
        # A single task reads each block sequentially, so these IDs preserve line order within it.
        line_no = monotonically_increasing_id()
        file_name = _parse_export_name(col("source"))
        if multi_line:
            lines = join_quoted_lines(lines)
        lines = lines.withColumn("line_text", strip_trailing_cr(col("line_text")))
        if multi_line:
            header_candidates_df = lines.filter("line_no = 1")
        else:
            header_candidates_df = lines.filter("block_start = 0").withColumn(
                "line_no", line_no
            )
        return cls(lines, _infer_layouts(header_candidates_df, file_name))

    @classmethod
    def from_archive(cls, archive_df: DataFrame, multi_line: bool = False) -> Exports:
        """Load exports from a table of numbered lines."""
        lines = archive_df.withColumnRenamed("file_name", "source")
        if multi_line:
            lines = join_numbered_lines(lines)
        return cls(lines, _infer_layouts(lines, col("source")))

    @cached_property
    def tally(self) -> Row:
        """Counts of ``usable`` and ``unusable`` exports and the estimated size of their layouts."""
        file_name = col("file_name")
        is_usable = col("usable")
        text_bytes = octet_length(concat_ws("", "source", file_name, "header"))
        file_stats_df = self.layouts.groupBy(file_name).agg(
            bool_and(is_usable).alias("usable"),
            F.sum(text_bytes + _LAYOUT_BYTES).alias("bytes"),
        )
        return file_stats_df.agg(
            count_if(is_usable).alias("usable"),
            count_if(~is_usable).alias("unusable"),
            F.min(when(~is_usable, file_name)).alias("first_unusable"),
            zeroifnull(F.sum("bytes")).alias("layout_bytes"),
        ).first()

    def without(self, known_df: DataFrame) -> Exports:
        """Return a copy that excludes exports whose ``file_name`` is in ``known_df``."""
        return replace(
            self,
            layouts=materialize(
                null_safe_anti_join(self.layouts, known_df, ["file_name"])
            ),
        )

    def files(self) -> DataFrame:
        """Return ``usable``, ``missing_columns`` and ``skipped_as`` for each ``file_name``."""
        error_aggs = (
            F.max(name).alias(name) for name in ("missing_columns", "skipped_as")
        )
        return self.layouts.groupBy("file_name").agg(
            bool_and("usable").alias("usable"), *error_aggs
        )

    def lines(self) -> DataFrame:
        """Return the non-empty lines after each header, with their file's name and layout."""
        if fits_broadcast(self.text, self.tally.layout_bytes):
            joined_df = self.text.join(broadcast(self.layouts), "source")
        else:
            joined_df = salted_join(
                self.text, self.layouts, ["source"], self.text.columns
            )
        if "line_no" in self.text.columns:
            data_df = joined_df.filter("line_no > header_no")
        else:
            data_df = _drop_first_header(joined_df, self.layouts)
        non_empty_df = data_df.filter(col("line_text") != "")
        return non_empty_df.select(
            "file_name", "usable", "width", "positions", "line_text"
        )

    def events(self) -> DataFrame:
        """Parse the usable files into typed events, including their ``file_name``."""
        return parse_event_fields(self.lines().filter("usable")).select(
            "file_name", *StructType.fromDDL(schemas.USER_EVENTS).names
        )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all UTF-8 files under ``path``, one row per line."""
    return _with_file_metadata(spark.read.text(path, **_TEXT_OPTIONS))


def stream_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream the same rows as :func:`read_text`. Each micro-batch contains whole files."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(path, **_TEXT_OPTIONS)
    )


def parse_event_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and the six typed event columns to lines already joined to their layout."""
    split_df = with_pushdown_barrier(lines, fields=split_fields(col("line_text")))
    raw_fields = {
        name: get("fields", get("positions", i)) for i, name in enumerate(COLUMNS)
    }
    unquoted_df = split_df.withColumns(raw_fields).withColumns(
        {name: unquote(col(name)) for name in COLUMNS}
    )
    parsed_df = with_pushdown_barrier(
        unquoted_df, event_time=read_time(col("timestamp"))
    )
    return parsed_df.withColumns(
        {name: read_id(col(name)) for name in ("user_id", "teaser_id")}
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _parse_export_name(path: Column) -> Column:
    """Extract the export name from a file's export folder, falling back to the file path.

    The name is URL-encoded three times: as a value, as a partition folder and as part of a URI.
    """
    pattern = f"/{EXPORT_FOLDER_KEY}=([^/]*){EXPORT_FOLDER_SUFFIX}/"
    encoded_name = when(path.rlike(pattern), regexp_extract(path, pattern, 1))
    return coalesce(try_url_decode(try_url_decode(try_url_decode(encoded_name))), path)


def find_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header``, ``header_no`` (line number) and ``header_copies`` per ``source``.

    Lines that contain no column name are grouped under a null key, so each task shuffles only a
    few rows per file.
    """
    line = col("line_text")
    has_column_name = reduce(or_, map(line.contains, COLUMNS))
    return (
        lines.groupBy("source", when(has_column_name, line).alias("header"))
        .agg(F.min("line_no").alias("header_no"), count("*").alias("header_copies"))
        .groupBy("source")
        .agg(F.min(struct("header_no", "header", "header_copies")).alias("first"))
        .select("source", "first.*")
    )


def _infer_layouts(lines: DataFrame, file_name: Column) -> DataFrame:
    """Infer column positions from each file's header. Duplicate names use the last occurrence."""
    required_columns = array_literal(COLUMNS, "string")
    header = regexp_replace(coalesce("header", lit("")), "^\ufeff", "")
    header_names = transform(split_fields(header), unquote)
    num_columns = size("names")
    positions = transform(
        required_columns,
        lambda name: (num_columns - array_position(reverse("names"), name)).cast("int"),
    )
    missing_columns = array_except(required_columns, "names")
    layouts = find_headers(lines).withColumn("names", header_names)
    layouts = layouts.withColumns(
        {
            "file_name": file_name,
            "width": num_columns,
            "positions": positions,
            "missing_columns": missing_columns,
            "usable": size(missing_columns) == 0,
            "skipped_as": lit(None).cast("string"),
        }
    ).drop("names")
    return materialize(layouts)


def _drop_first_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Drop each file's header by matching its text, since the text source has no line numbers.

    Repeated headers count as data, so the extra copies filtered from the first block are restored.
    """
    is_header = (col("block_start") == 0) & equal_null("line_text", "header")
    repeated_headers = array_repeat("header", (col("header_copies") - 1).cast("int"))
    repeated_headers_df = layouts.withColumn("line_text", explode(repeated_headers))
    return lines.filter(~is_header).unionByName(
        repeated_headers_df, allowMissingColumns=True
    )
