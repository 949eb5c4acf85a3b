"""Compaction jobs for the files that accumulate in a store. These run separately from loads."""

from __future__ import annotations

from clickgauge.jobs import state
from clickgauge.sources.files import Folder
from clickgauge.sources.store import Store


def export_state(store: Store, output: str) -> str:
    """Export the latest results and snapshots as two plain Parquet folders for external tools.

    Returns ``<output>/load-<number>``, which is published atomically with both ``results`` and
    ``snapshots``. An already exported version is skipped, and the store is not modified.
    """
    version = store.latest()
    folder = Folder(store.spark, output)
    export_name = f"load-{version.number:010d}"
    if not folder.has(export_name):
        readers = {"results": state.read_results, "snapshots": state.read_snapshots}
        with folder.temporary("_draft") as staging_path:
            for table_name, read_table in readers.items():
                read_table(version).hint("rebalance").write.parquet(
                    f"{staging_path}/{table_name}"
                )
            folder.move(staging_path.removeprefix(folder.path("")), export_name)
    return folder.path(export_name)


def compact_tables(store: Store) -> None:
    """Compact each table into one folder of well-sized files without changing its data.

    Append-only tables gain a folder per batch. This commit references no earlier commit's folders.
    """
    with store.commit() as commit:
        for table in commit.tables.values():
            df = commit.read(table)
            commit.replace(table, df if table.partition else df.hint("rebalance"))
