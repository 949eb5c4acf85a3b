"""Tests for atomic commits, upserts and partitioning in the table store."""

from __future__ import annotations

import pytest

from clickgauge.jobs.compaction import compact_tables
from clickgauge.sources.store import Table, partition_by_bucket
from tests.builders import make_df
from tests.comparing import rows

KEYED_TABLE = Table(
    "keyed", "key int, value string", ("key",), partition_by_bucket("key")
)
LOG_TABLE = Table("log", KEYED_TABLE.schema)
PARTITIONED_TABLE = Table("parted", KEYED_TABLE.schema, partition="key")


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, KEYED_TABLE.schema, records)


def test_missing_table_reads_as_empty_with_schema(store):
    assert store.read(KEYED_TABLE).dtypes == [("key", "int"), ("value", "string")]
    assert store.read(KEYED_TABLE).isEmpty()


def test_upserts_replace_by_key_across_rewrites(store, pairs):
    expected = {}
    for step in range(9):
        changes = {None: f"n{step}", step % 3: None if step == 7 else f"v{step}"}
        if step == 0:
            changes |= {100 + n: "untouched" * n for n in range(200)}
        folders_before = store.latest().folders(KEYED_TABLE)
        with store.commit() as commit:
            commit.upsert(KEYED_TABLE, pairs(*changes.items()))
        expected |= changes
        assert rows(store.read(KEYED_TABLE)) == rows(pairs(*expected.items()))
        assert rows(commit.lookup(KEYED_TABLE, pairs((None, "")))) == [
            (None, f"n{step}")
        ]
        assert len(set(folders_before) - set(commit.folders(KEYED_TABLE))) <= 2
        assert store.latest().number == step + 1


def test_compaction_preserves_rows_and_leaves_one_folder_per_partition(store, pairs):
    for step in range(3):
        with store.commit() as commit:
            commit.append(LOG_TABLE, pairs((1, "again")))
            commit.append(PARTITIONED_TABLE, pairs((1, "again"), (step, "own")))
    rows_before = [rows(store.read(table)) for table in (LOG_TABLE, PARTITIONED_TABLE)]
    compact_tables(store)
    assert [
        rows(store.read(table)) for table in (LOG_TABLE, PARTITIONED_TABLE)
    ] == rows_before
    assert [
        len(store.latest().folders(table)) for table in (LOG_TABLE, PARTITIONED_TABLE)
    ] == [1, 3]


def test_failed_commit_leaves_no_visible_changes(store, pairs):
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        commit.append(LOG_TABLE, pairs((1, "a")))
        commit.notes["progress"] = 1
        assert store.read(LOG_TABLE).isEmpty()
        raise ZeroDivisionError
    assert (store.latest().number, store.latest().notes) == (0, {})


def test_readers_have_snapshot_isolation(store, pairs):
    store.publish(LOG_TABLE, pairs((1, "old")))
    snapshot = store.latest()
    store.publish(LOG_TABLE, pairs((2, "new")))
    assert rows(snapshot.read(LOG_TABLE)) == [(1, "old")]
    assert rows(store.read(LOG_TABLE)) == [(2, "new")]


def test_commit_fails_on_concurrent_write_conflict(store, pairs):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.append(LOG_TABLE, pairs((1, "slower")))
        store.publish(LOG_TABLE, pairs((2, "faster")))
    assert rows(store.read(LOG_TABLE)) == [(2, "faster")]


def test_overwriting_partition_with_no_rows_clears_it(store, pairs):
    with store.commit() as commit:
        commit.replace(PARTITIONED_TABLE, pairs((1, "a"), (11, "b"), (2, "c")))
        commit.replace(PARTITIONED_TABLE, pairs((2, "d")), [1, 2])
    assert rows(store.read(PARTITIONED_TABLE)) == [(2, "d"), (11, "b")]


def test_create_rejects_existing_name_with_different_schema(store, pairs):
    store.publish(LOG_TABLE, pairs())
    with pytest.raises(ValueError, match="another shape"), store.commit() as commit:
        commit.create(Table(LOG_TABLE.name, "other int"))
