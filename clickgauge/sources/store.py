"""Partitioned Parquet tables with atomic multi-table commits.

Spark can overwrite selected partitions of a table, but not atomically across tables, and not while
reading them. This store writes new partitions to a new folder, then publishes a small manifest that
lists the folders of each table::

    <root>/_commits/0000000002.json
    <root>/results/0000000001-5f0c.../part=3/*.parquet
    <root>/results/0000000002-91ab.../part=7/*.parquet

A read is a plain scan of those folders. Readers see either all of a commit or none of it. Files are
never overwritten or deleted, and a store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull
from pyspark.sql.types import StructType

from clickgauge.operators.frames import (
    cached,
    create_empty_dataframe,
    null_safe_semi_join,
    null_safe_anti_join,
)
from clickgauge.sources.files import Folder

BUCKETS_SETTING = "spark.clickgauge.store.buckets"

_MIN_BUCKETS = 16
_BUCKET_COUNT_PLACEHOLDER = "{buckets}"


def partition_by_bucket(column: str) -> str:
    """Return SQL that hash-partitions by a column. A store's first commit fixes the bucket count."""
    return f"pmod(xxhash64({column}), {_BUCKET_COUNT_PLACEHOLDER})"


def partition_by_day(column: str) -> str:
    """Return SQL that partitions by the UTC day of a timestamp column."""
    return f"floor(unix_seconds({column}) / 86400)"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, key columns and SQL partition expression.

    If there is a key, it must determine the partition.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None


class Version:
    """A snapshot of all tables as of one commit, unaffected by later commits."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: dict):
        self.spark = spark
        self._root = root
        self.manifest = manifest

    @property
    def number(self) -> int:
        """The version number, equal to the number of commits up to this snapshot."""
        return self.manifest["version"]

    @property
    def notes(self) -> dict:
        """Small metadata values that jobs commit with their tables, such as progress."""
        return self.manifest["notes"]

    @property
    def tables(self) -> dict[str, Table]:
        """The tables in this version, keyed by name."""
        return {
            name: Table(name, entry["schema"], tuple(entry["key"]), entry["partition"])
            for name, entry in self.manifest["tables"].items()
        }

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the folders of a table or the given partitions, relative to the store root."""
        folders = self.manifest["tables"].get(table.name, {}).get("folders", [])
        if partitions is None:
            return folders
        return [
            folder for folder in folders if int(folder.rpartition("=")[2]) in partitions
        ]

    def stored_partitions(self, table: Table) -> set[int]:
        """Return the non-empty partitions of a partitioned table without reading any data."""
        return {int(folder.rpartition("=")[2]) for folder in self.folders(table)}

    def partitions_of(self, table: Table, df: DataFrame) -> set[int] | None:
        """Return the partitions that ``df`` maps to, or None if the table is unpartitioned.

        The collected result is bounded by the number of buckets or calendar days.
        """
        if table.partition is None:
            return None
        return {
            row.part for row in df.select(self._partition(table)).distinct().collect()
        }

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. The result is empty if the table does not exist."""
        folders = self.folders(table, partitions)
        if not folders:
            return create_empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *map(self._root.path, folders)
        )

    def lookup(
        self, table: Table, lookup_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows that match ``lookup_df`` on ``keys``, which default to the table's key.

        Only the partitions that ``lookup_df`` maps to are read.
        """
        candidates = self.read(table, self.partitions_of(table, lookup_df))
        return null_safe_semi_join(candidates, lookup_df, keys or table.key)

    def _partition(self, table: Table) -> Column:
        partition_expr = table.partition.replace(
            _BUCKET_COUNT_PLACEHOLDER, str(self.manifest["buckets"])
        )
        return zeroifnull(expr(partition_expr)).alias("part")


class Commit(Version):
    """An open transaction that builds the next version.

    It reads its own writes, and different tables may be written concurrently.
    """

    def create(self, table: Table) -> None:
        """Create a table if it does not exist. An existing table keeps its rows."""
        self._point(table, self.folders(table))

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        self._point(table, [])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self._point(table, self.folders(table) + self._write(table, df))

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite a table, or only ``partitions``, which must cover every row of ``df``."""
        replaced = set(self.folders(table, partitions))
        retained = [folder for folder in self.folders(table) if folder not in replaced]
        self._point(table, retained + self._write(table, df))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert by rewriting the affected partitions. ``df`` must have at most one row per key."""
        with cached(df.selectExpr(*_build_cast_expressions(table))) as updates:
            affected_partitions = self.partitions_of(table, updates)
            unchanged = null_safe_anti_join(
                self.read(table, affected_partitions), updates, table.key
            )
            self.replace(table, unchanged.union(updates), affected_partitions)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"{table.name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        df = df.selectExpr(*_build_cast_expressions(table))
        if table.partition is None:
            df.write.parquet(self._root.path(folder))
            return [folder]
        df = df.select("*", self._partition(table))
        # Buckets are evenly sized and get one task each. Days can be skewed, so let Spark split them.
        if _BUCKET_COUNT_PLACEHOLDER in table.partition:
            df = df.repartitionById(self.manifest["buckets"], col("part").cast("int"))
        else:
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(self._root.path(folder))
        return [f"{folder}/{name}" for name in self._root.names(f"{folder}/part=*")]

    def _point(self, table: Table, folders: list[str]) -> None:
        definition = {
            "schema": table.schema,
            "key": list(table.key),
            "partition": table.partition,
        }
        existing = self.manifest["tables"].get(table.name, definition)
        if any(existing[field] != definition[field] for field in definition):
            raise ValueError(
                f"{self._root.path(table.name)} holds a table of another shape"
            )
        self.manifest["tables"][table.name] = {**definition, "folders": folders}


class Store:
    """A folder of tables that share a commit history."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)

    def latest(self) -> Version:
        """Return the latest version. Use a single version for consistent reads across tables."""
        return Version(self.spark, self._root, self._newest_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table."""
        return self.latest().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit all writes atomically when the block exits, or none of them if it raises."""
        base_manifest = self._newest_manifest()
        base_manifest["version"] += 1
        pending = Commit(self.spark, self._root, deepcopy(base_manifest))
        yield pending
        if pending.manifest != base_manifest:
            name = _manifest_name(pending.number)
            self._root.publish_text(name, json.dumps(pending.manifest, indent=1))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its rows as written."""
        with self.commit() as commit:
            commit.replace(table, df)
        return commit.read(table)

    def _newest_manifest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._root.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_version := bisect_left(range(1, upper_bound), True, key=is_missing):
            return json.loads(self._root.read_text(_manifest_name(latest_version)))
        default_buckets = max(
            _MIN_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        return {"version": 0, "buckets": num_buckets, "tables": {}, "notes": {}}


def _manifest_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _build_cast_expressions(table: Table) -> list[str]:
    return [
        f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in StructType.fromDDL(table.schema)
    ]
