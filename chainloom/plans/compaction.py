"""Compact the small loads produced by incremental ingestion, without changing any rows.

Compaction is an atomic commit: readers see either the old files or the new ones, and an
interruption loses no data. Old files are retained for readers of earlier snapshots;
``find_unreferenced_folders`` lists their folders.
"""

from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from chainloom.store.files import glob_names
from chainloom.store.tables import FILE_BYTES, Load, Snapshot, TableStore

MAX_LOADS = 24


@dataclass(frozen=True)
class FileCounts:
    before: int
    after: int


def compact(
    store: TableStore, small_file_bytes: int = FILE_BYTES // 2
) -> dict[str, FileCounts]:
    """Merge each table's small-file loads into one, preserving its partitioning or bucketing.

    Loads with large files are not rewritten, regardless of how many small loads exist.
    """
    with store.transaction() as transaction:
        counts_before = _file_counts(transaction)
        small_loads = {
            name: _find_small_loads(transaction, name, small_file_bytes)
            for name in counts_before
        }
        transaction.merge(
            **{
                name: loads
                for name, loads in small_loads.items()
                if transaction.file_count(name, loads) > 1
            }
        )
    counts_after = _file_counts(transaction)
    return {
        name: FileCounts(counts_before[name], counts_after[name])
        for name in counts_before
    }


def merge_small_loads(store: TableStore, max_loads: int = MAX_LOADS) -> None:
    """Keep the number of loads per table bounded for jobs that commit continuously.

    An older load is included in a merge only if it is at most twice the combined size of the newer
    ones. Each row is thus rewritten a logarithmic number of times, and large historical loads are
    left untouched.
    """
    with store.transaction() as transaction:
        transaction.merge_newest(
            **{
                name: _count_loads_to_merge(table.loads)
                for name, table in transaction.tables.items()
                if len(table.loads) > max_loads
            }
        )


def find_unreferenced_folders(store: TableStore) -> list[str]:
    """Return load folders not referenced by the latest commit, for retention cleanup.

    They were superseded, were orphaned by a killed job, or belong to an in-progress commit.
    """
    snapshot = store.snapshot()
    unreferenced = []
    for name in glob_names(store.spark, f"{store.path}/[a-z]*"):
        loads = snapshot.tables[name].loads if name in snapshot.tables else ()
        referenced = {f"load={load.name}" for load in loads}
        load_folders = glob_names(store.spark, f"{snapshot.folder(name)}/load=*")
        unreferenced += [
            f"{snapshot.folder(name)}/{folder}"
            for folder in load_folders
            if folder not in referenced
        ]
    return unreferenced


def _file_counts(snapshot: Snapshot) -> dict[str, int]:
    return {
        name: snapshot.file_count(name, table.loads)
        for name, table in snapshot.tables.items()
    }


def _find_small_loads(
    snapshot: Snapshot, name: str, small_file_bytes: int
) -> list[Load]:
    table = snapshot.tables[name]
    is_small = partial(_is_small, snapshot, name, small_file_bytes)
    select_loads = takewhile if table.key else filter
    return list(select_loads(is_small, reversed(table.loads)))[::-1]


def _is_small(snapshot: Snapshot, name: str, small_file_bytes: int, load: Load) -> bool:
    size_bytes = snapshot.size_in_bytes(name, [load])
    return size_bytes < snapshot.file_count(name, [load]) * small_file_bytes


def _count_loads_to_merge(loads: tuple[Load, ...]) -> int:
    load_count, total_rows = 0, 0
    for load in reversed(loads):
        if load_count >= max(len(loads) // 3, 2) and (
            load.rows is None or load.rows > 2 * total_rows
        ):
            break
        load_count = load_count + 1
        total_rows = total_rows + (load.rows or 0)
    return load_count
