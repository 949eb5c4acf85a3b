"""JDBC storage for the two state tables: results and snapshots.

Executors write to staging tables in parallel, so rows never pass through the driver. Each bucket
of tests is then merged into both target tables in one transaction, so a result and its snapshots
commit atomically. Each row tracks the record that last wrote it and is only updated by a later one.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, java_method, left, lit, pmod, sha2

from clickgauge.operators.experiments.state import before_any_arrival
from clickgauge.workspace import is_local_mode

SETTINGS_PREFIX = "spark.clickgauge.jdbc."

# Each test maps to one of these hash slots. A bucket is a contiguous range of slots.
_SLOTS = range(2**30)
# Feed position of a row's last update. Hex-encoded text sorts the same in all collations.
_ARRIVAL_COLUMNS = {
    "last_seq": f"BIGINT NOT NULL DEFAULT {-(2**63)}",
    "last_request": "VARCHAR(8192) NOT NULL DEFAULT ''",
    "last_record_pos": "INTEGER NOT NULL DEFAULT -1",
}
# SQLSTATE classes for data exceptions (22) and integrity constraint violations (23).
_DATA_ERROR_SQLSTATE_CLASSES = ("22", "23")


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types, test key column and merge behavior.

    Databases that ignore trailing spaces in comparisons would treat 'a' and 'a ' as the same test.
    These use ``test_key``, a SHA-256 digest of the ID, which also keeps long IDs out of indexes.
    """

    text: str
    instant: str
    json: str
    test_key: str
    # Whether an UPDATE can assign multiple columns from one subquery.
    assigns_rows: bool = True
    # In Derby, concurrent merges would only block on each other's locks.
    merges_in_parallel: bool = True
    stores_nul: bool = False


DIALECTS = {
    "derby": Dialect(
        text="CLOB",
        instant="TIMESTAMP",
        json="CLOB",
        test_key="test_key",
        assigns_rows=False,
        merges_in_parallel=False,
        stores_nul=True,
    ),
    "postgresql": Dialect(
        text="TEXT", instant="TIMESTAMPTZ", json="JSONB", test_key="test_id"
    ),
}


class RejectedRecord(NamedTuple):
    """An input record that produced a row the database rejected."""

    seq: int
    request_id: str
    record_pos: int
    reason: str


@dataclass(frozen=True)
class _TableSpec:
    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    kept_on_update: tuple[str, ...]
    constraints: tuple[str, ...]
    split_by: str


def _build_table_specs(dialect: Dialect) -> tuple[_TableSpec, _TableSpec]:
    key = dialect.test_key
    test_columns = {key: "CHAR(64) NOT NULL", "test_id": f"{dialect.text} NOT NULL"}
    timestamp_ddl = f"{dialect.instant} NOT NULL DEFAULT CURRENT_TIMESTAMP"
    results = _TableSpec(
        name="ab_test_results",
        columns={
            **test_columns,
            "test_name": f"{dialect.text} NOT NULL DEFAULT ''",
            "evaluated_at": dialect.instant,
            "winner_variant": "BIGINT",
            "raw_payload": dialect.json,
            "created_at": timestamp_ddl,
            "updated_at": timestamp_ddl,
            **_ARRIVAL_COLUMNS,
        },
        key=(key,),
        kept_on_update=("test_id", "created_at"),
        constraints=(f"PRIMARY KEY ({key})",),
        split_by="evaluated_at",
    )
    snapshots = _TableSpec(
        name="ab_test_variant_snapshots",
        columns={
            **test_columns,
            **dict.fromkeys(("id", "variant_id"), "BIGINT NOT NULL"),
            **dict.fromkeys(("impressions", "clicks"), "BIGINT NOT NULL DEFAULT 0"),
            "ctr": "DECIMAL(10, 6) NOT NULL DEFAULT 0",
            "recorded_at": timestamp_ddl,
            **_ARRIVAL_COLUMNS,
        },
        key=(key, "variant_id"),
        kept_on_update=("test_id", "id", "recorded_at"),
        constraints=(
            "PRIMARY KEY (id)",
            f"UNIQUE ({key}, variant_id)",
            f"FOREIGN KEY ({key}) REFERENCES {results.name} ON DELETE CASCADE",
        ),
        split_by="id",
    )
    return results, snapshots


class StateDatabase:
    """A database that stores test results and variant snapshots.

    ``properties`` holds JDBC properties such as user and password. ``connections`` sets the
    parallelism of reads, writes and merges. Each merge covers about ``tests_per_transaction`` tests.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        tests_per_transaction: int = 50_000,
    ):
        dialect_name = url.split(":")[1] if url.startswith("jdbc:") else None
        if dialect_name not in DIALECTS:
            raise ValueError(f"expected a JDBC URL for one of: {', '.join(DIALECTS)}")
        self._spark = spark
        self.url = url
        # Lets PostgreSQL accept strings for a JSONB column; other databases ignore it.
        self._properties = {"stringtype": "unspecified", **(properties or {})}
        self._connections = connections
        self._tests_per_transaction = tests_per_transaction
        self.dialect = DIALECTS[dialect_name]
        self._results, self._snapshots = _build_table_specs(self.dialect)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, settings: Mapping[str, str | int]
    ) -> StateDatabase:
        """Create an instance from ``url``, ``connections`` and ``tests_per_transaction`` settings.

        All other settings are passed through as JDBC properties.
        """
        properties = {name: str(value) for name, value in settings.items()}
        int_keys = {"connections", "tests_per_transaction"} & properties.keys()
        int_options = {name: int(properties.pop(name)) for name in int_keys}
        return cls(spark, properties.pop("url"), properties, **int_options)

    def create_tables(self) -> None:
        """Create both tables and their constraints if they do not exist."""
        with self.transaction() as transaction:
            if not transaction.has_table(self._results.name):
                transaction.execute(_create_table_sql(self._results))
                transaction.execute(
                    f"CREATE INDEX results_by_recency ON {self._results.name} (evaluated_at DESC)"
                )
            if not transaction.has_table(self._snapshots.name):
                transaction.execute(_create_table_sql(self._snapshots))

    def upsert(
        self,
        results: DataFrame,
        snapshots: DataFrame,
        on_reject: Callable[[RejectedRecord], None] | None = None,
    ) -> None:
        """Upsert into both tables, atomically per test. Inputs must have at most one row per key.

        Existing rows keep their ID and creation time, and are only updated by a later
        ``last_arrival``. Inputs without that column are insert-only. A row rejected by the database
        raises an error unless ``on_reject`` is provided. In that case the callback receives the
        record, and only that row's test and any others in the same hash slot are skipped.
        """
        with self._stage(self._results) as stg_results, self._stage(
            self._snapshots
        ) as stg_snapshots:
            self._fill(stg_results, self._results, results)
            self._fill(stg_snapshots, self._snapshots, snapshots)
            stg_tables = {stg_results: self._results, stg_snapshots: self._snapshots}
            with self.transaction() as transaction:
                for stg_table, spec in stg_tables.items():
                    transaction.execute(
                        f"CREATE INDEX {stg_table}_keys ON {stg_table} ({', '.join(spec.key)})",
                        f"CREATE INDEX {stg_table}_slots ON {stg_table} (slot)",
                    )
                    _deduplicate_staging_table(transaction, stg_table, spec.key)
                (num_tests,) = transaction.first_row(
                    f"SELECT COUNT(*) FROM {stg_results}"
                )
            width = math.ceil(
                len(_SLOTS) * self._tests_per_transaction / max(1, int(num_tests))
            )
            buckets = [_SLOTS[start : start + width] for start in _SLOTS[::width]]
            max_workers = self._connections if self.dialect.merges_in_parallel else 1
            with ThreadPoolExecutor(max_workers) as pool:
                list(pool.map(partial(self._merge, stg_tables, on_reject), buckets))

    def highest_snapshot_id(self) -> int:
        """Return the maximum snapshot ID, or 0 if the table is empty."""
        with self.transaction() as transaction:
            (max_id,) = transaction.first_row(
                f"SELECT MAX(id) FROM {self._snapshots.name}"
            )
        return int(max_id or 0)

    def results(self) -> DataFrame:
        """Read the results table."""
        return self._read(self._results)

    def snapshots(self) -> DataFrame:
        """Read the snapshots table."""
        return self._read(self._snapshots)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        connection = _connect(self._spark, self.url, self._properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _merge(
        self,
        stg_tables: Mapping[str, _TableSpec],
        on_reject: Callable[[RejectedRecord], None] | None,
        slots: range,
    ) -> None:
        """Merge one bucket. If ``on_reject`` is set, bisect on data errors to isolate bad slots."""
        predicate = f"s.slot BETWEEN {slots[0]} AND {slots[-1]}"
        try:
            with self.transaction() as transaction:
                for stg_table, spec in stg_tables.items():
                    transaction.execute(
                        *_upsert_sql(self.dialect, spec, stg_table, predicate)
                    )
        except Py4JJavaError as error:
            if on_reject is None or not _is_data_error(error):
                raise
            if len(slots) == 1:
                on_reject(self._refused_record(stg_tables, slots[0]))
            else:
                for half in (slots[: len(slots) // 2], slots[len(slots) // 2 :]):
                    self._merge(stg_tables, on_reject, half)

    def _refused_record(
        self, stg_tables: Mapping[str, _TableSpec], slot: int
    ) -> RejectedRecord:
        """Find the rejected record by retrying a failed slot row by row, then roll back."""
        columns = ", ".join(["row_tag", *_ARRIVAL_COLUMNS])
        try:
            with self.transaction() as transaction:
                for stg_table, spec in stg_tables.items():
                    query = f"SELECT {columns} FROM {stg_table} WHERE slot = {slot}"
                    for row_tag, seq, request_hex, record_pos in transaction.rows(
                        query
                    ):
                        record_key = (
                            int(seq),
                            bytes.fromhex(request_hex).decode(),
                            int(record_pos),
                        )
                        predicate = f"s.slot = {slot} AND s.row_tag = '{row_tag}'"
                        transaction.execute(
                            *_upsert_sql(self.dialect, spec, stg_table, predicate)
                        )
                raise RuntimeError(
                    "the database refuses a test's rows together but not singly"
                )
        except Py4JJavaError as error:
            if not _is_data_error(error):
                raise
            return RejectedRecord(*record_key, error.java_exception.getMessage())

    @contextmanager
    def _stage(self, spec: _TableSpec) -> Iterator[str]:
        """Create a staging table for ``spec``, yield its name and drop it on exit."""
        stg_table = f"stage_{uuid.uuid4().hex}"
        columns = [
            *_column_sql(spec),
            "slot INTEGER NOT NULL",
            "row_tag CHAR(36) NOT NULL",
        ]
        with self.transaction() as transaction:
            transaction.execute(f"CREATE TABLE {stg_table} ({', '.join(columns)})")
        try:
            yield stg_table
        finally:
            with self.transaction() as transaction:
                transaction.execute(f"DROP TABLE {stg_table}")

    def _fill(self, stg_table: str, spec: _TableSpec, df: DataFrame) -> None:
        if "last_arrival" not in df.columns:
            df = before_any_arrival(df)
        metadata_columns = {
            "test_key": sha2("test_id", 256),
            "slot": pmod(F.hash("test_id"), lit(len(_SLOTS))),
            "last_seq": coalesce("last_arrival.seq", lit(-(2**63))),
            "last_request": F.hex(truncate_request_id(col("last_arrival.request_id"))),
            "last_record_pos": coalesce("last_arrival.record_pos", lit(-1)),
        }
        keyed_df = df.withColumns(metadata_columns).select(*spec.columns, "slot")
        # The JDBC writer's numPartitions option would coalesce and reduce upstream parallelism.
        stg_df = keyed_df.repartition(self._connections, *spec.key)
        # Unlike Spark's seeded uuid(), this generates different values on each task attempt.
        row_tag = java_method(lit("java.util.UUID"), lit("randomUUID"))
        stg_df.withColumn("row_tag", row_tag).write.jdbc(
            self.url, stg_table, "append", self._properties
        )

    def _read(self, spec: _TableSpec) -> DataFrame:
        """Read a table in parallel, range-partitioned on an indexed column."""
        partition_column = spec.split_by
        with self.transaction() as transaction:
            lower_bound, upper_bound = transaction.first_row(
                f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {spec.name}"
            )
        reader = self._spark.read.option("fetchsize", 10_000)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self._connections,
            )
        # Disable predicate pushdown so filters use Spark's exact string comparison.
        df = reader.option("pushDownPredicate", False).jdbc(
            self.url, spec.name, properties=self._properties
        )
        return df.toDF(*map(str.lower, df.columns)).drop("test_key", *_ARRIVAL_COLUMNS)


class Transaction:
    """Executes SQL statements on a single open JDBC connection."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, *statements: str) -> int:
        """Execute statements in order and return the total number of affected rows."""
        return sum(
            self._connection.createStatement().executeUpdate(sql) for sql in statements
        )

    def rows(self, sql: str, limit: int = 0) -> list[list[str | None]]:
        """Fetch a small result set as strings, up to ``limit`` rows (0 for no limit)."""
        statement = self._connection.createStatement()
        try:
            statement.setMaxRows(limit)
            result_set, rows = statement.executeQuery(sql), []
            num_columns = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append([result_set.getString(i + 1) for i in range(num_columns)])
            return rows
        finally:
            statement.close()

    def first_row(self, sql: str) -> list[str | None] | None:
        """Fetch the first row of a query as strings, or None if the result is empty."""
        return next(iter(self.rows(sql, 1)), None)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the current schema."""
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        tables = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        try:
            return tables.next()
        finally:
            tables.close()


def truncate_request_id(request_id: Column) -> Column:
    """Truncate a request ID to the prefix the database stores as a tiebreaker for ``seq``."""
    return left(coalesce(request_id, lit("")), lit(1024))


def open_session_database(spark: SparkSession) -> AbstractContextManager[StateDatabase]:
    """Open the database configured in the session, or an embedded one if ``url`` is not set."""
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return embedded_database(spark)
    return nullcontext(StateDatabase.from_settings(spark, settings))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[StateDatabase]:
    """Create an in-memory Derby database and drop it on exit. Requires Spark local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:state_{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield StateDatabase(spark, url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _connect(spark, f"{url};drop=true", {})


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return java.sql.DriverManager.getConnection(url, java_properties)


def _column_sql(spec: _TableSpec) -> list[str]:
    return [f"{name} {definition}" for name, definition in spec.columns.items()]


def _create_table_sql(spec: _TableSpec) -> str:
    definitions = ", ".join([*_column_sql(spec), *spec.constraints])
    return f"CREATE TABLE {spec.name} ({definitions})"


def _upsert_sql(
    dialect: Dialect, spec: _TableSpec, stg_table: str, predicate: str
) -> list[str]:
    """Build the UPDATE and INSERT that upsert staged rows (alias ``s``) matching ``predicate``.

    MERGE is avoided because it fails in Derby on tables with a CURRENT_TIMESTAMP default.
    """
    join_condition = " AND ".join(f"t.{name} = s.{name}" for name in spec.key)
    is_later = "FALSE"
    for name in reversed(_ARRIVAL_COLUMNS):
        is_later = f"(s.{name} > t.{name} OR s.{name} = t.{name} AND {is_later})"
    immutable_columns = (*spec.key, *spec.kept_on_update)
    source_sql = f"FROM {stg_table} s WHERE {join_condition}"
    update_columns = [name for name in spec.columns if name not in immutable_columns]
    if dialect.assigns_rows:
        set_clause = "({0}) = (SELECT {0} {1})".format(
            ", ".join(update_columns), source_sql
        )
    else:
        set_clause = ", ".join(
            f"{name} = (SELECT s.{name} {source_sql})" for name in update_columns
        )
    columns = ", ".join(spec.columns)
    return [
        f"UPDATE {spec.name} t SET {set_clause} "
        f"WHERE EXISTS (SELECT 1 {source_sql} AND {predicate} AND {is_later})",
        f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {stg_table} s "
        f"WHERE {predicate} AND NOT EXISTS (SELECT 1 FROM {spec.name} t WHERE {join_condition})",
    ]


def _is_data_error(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    return "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith(
        _DATA_ERROR_SQLSTATE_CLASSES
    )


def _deduplicate_staging_table(
    transaction: Transaction, stg_table: str, keys: Sequence[str]
) -> None:
    """Remove duplicate rows written by tasks that were retried after committing."""
    columns = ", ".join(keys)
    if transaction.first_row(
        f"SELECT 1 FROM {stg_table} GROUP BY {columns} HAVING COUNT(*) > 1"
    ):
        join_condition = " AND ".join(
            f"other.{name} = {stg_table}.{name}" for name in keys
        )
        transaction.execute(
            f"DELETE FROM {stg_table} "
            f"WHERE row_tag > (SELECT MIN(row_tag) FROM {stg_table} other WHERE {join_condition})"
        )
