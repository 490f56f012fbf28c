"""Table store commits, upserts, layouts and scratch space."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.plans import compaction
from chainloom.store import files as store_files
from chainloom.store.files import CommitLog, ConcurrentCommitError
from chainloom.store.layouts import Banded, Bucketed, Plain
from chainloom.store.scratch import Scratch, get_shared_folder, stage
from chainloom.store.tables import ConstraintError, Table, TableStore
from tests.builders import digest, frame, write_landing_file
from tests.comparing import collect_sorted_rows

KEY_VALUE_SCHEMA = schemas.columns(k="long", v="string")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "store"))
    with store.transaction() as transaction:
        transaction.create(
            plain=Table(KEY_VALUE_SCHEMA, checks=("k >= 0",)),
            keyed=Table(KEY_VALUE_SCHEMA, key=("k",)),
        )
    return store


def add(store: TableStore, **tables: list) -> None:
    dfs = {
        name: frame(store.spark, rows, KEY_VALUE_SCHEMA)
        for name, rows in tables.items()
    }
    with store.transaction() as transaction:
        transaction.append(**dfs)


def test_writes_are_visible_to_readers_only_after_commit(spark, store):
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.append(plain=frame(spark, [(1, "a")], KEY_VALUE_SCHEMA))
        assert collect_sorted_rows(transaction.read("plain")) == [(1, "a")]
        assert store.read("plain").isEmpty()
    assert collect_sorted_rows(store.read("plain")) == [(1, "a")]
    assert old_snapshot.read("plain").isEmpty()


def test_failed_transaction_rolls_back_rows_and_files(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.append(plain=frame(spark, [(1, "a")], KEY_VALUE_SCHEMA))
        raise ZeroDivisionError
    with pytest.raises(ConstraintError, match="k >= 0"):
        add(store, plain=[(1, "a"), (-1, "b")], keyed=[(1, "a")])
    assert store.snapshot().version == 1
    assert compaction.find_unreferenced_folders(store) == []


def test_orphan_files_from_killed_job_are_ignored(spark, store):
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.append(plain=frame(spark, [(1, "left over")], KEY_VALUE_SCHEMA))
        raise KeyboardInterrupt
    add(store, plain=[(2, "b")])
    assert collect_sorted_rows(store.read("plain")) == [(2, "b")]
    assert len(compaction.find_unreferenced_folders(store)) == 1


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentCommitError), store.transaction() as stale_transaction:
        stale_transaction.append(plain=frame(spark, [(1, "slower")], KEY_VALUE_SCHEMA))
        add(store, plain=[(2, "faster")])
    assert collect_sorted_rows(store.read("plain")) == [(2, "faster")]
    assert compaction.find_unreferenced_folders(store) == []


def test_missing_table_error_identifies_store(store):
    with pytest.raises(LookupError, match="store has no table blocks"):
        store.read("blocks")


def test_merging_loads_preserves_upserts_and_deletes(spark, store):
    add(store, keyed=[(1, "old"), (2, "old"), (3, "old")])
    add(store, keyed=[(1, None), (4, "new")])
    with store.transaction() as transaction:
        transaction.append(
            keyed=frame(spark, [(2, None)], KEY_VALUE_SCHEMA).withColumn(
                "deleted", F.lit(True)
            )
        )
    for num_loads in (3, 2, 1):
        assert len(store.snapshot().tables["keyed"].loads) == num_loads
        assert collect_sorted_rows(store.read("keyed")) == [
            (1, None),
            (3, "old"),
            (4, "new"),
        ]
        with store.transaction() as transaction:
            transaction.merge_newest(keyed=min(num_loads, 2))


def test_delete_rewrites_only_affected_loads(spark, store):
    add(store, plain=[(1, "a"), (None, "b")])
    with store.transaction() as transaction:
        transaction.append(
            plain=frame(
                spark, [(2, "c"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA
            ).coalesce(1)
        )
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.delete(plain=frame(spark, [(2,), (None,)], "k long"))
    assert collect_sorted_rows(store.read("plain")) == [(None, "b"), (1, "a"), (3, "d")]
    assert [
        load.rows for load in store.snapshot().loads_since(old_snapshot, "plain")
    ] == [1]


def test_external_files_are_read_in_place_and_never_deleted(store, tmp_path):
    external_dir = write_landing_file(
        tmp_path / "outside", [(-1, "breaks the check")], KEY_VALUE_SCHEMA
    )
    with store.transaction() as transaction:
        transaction.adopt("plain", external_dir)
    add(store, plain=[(2, "b")])
    compaction.compact(store)
    assert collect_sorted_rows(store.read("plain")) == [
        (-1, "breaks the check"),
        (2, "b"),
    ]
    with store.transaction() as transaction:
        transaction.drop_all()
    assert list(Path(external_dir).glob("*.parquet"))


@pytest.mark.parametrize(
    ("layout", "files"), [(Plain(), 1), (Banded("k"), 3), (Bucketed("k", "v", 2), 2)]
)
def test_compaction_preserves_rows_and_layout(store, layout, files):
    with store.transaction() as transaction:
        transaction.create(parts=Table(KEY_VALUE_SCHEMA, layout))
    rows = [(None, "a"), (1, None), (1, None), (2, "b"), (3, "b"), (250_000, "c")]
    for _ in range(3):
        add(store, parts=rows)
    before_df = store.read("parts")
    file_counts = compaction.compact(store)["parts"]
    assert file_counts.before >= 3 * files and file_counts.after == files
    assert collect_sorted_rows(store.read("parts")) == collect_sorted_rows(before_df)
    assert store.snapshot().tables["parts"].layout == layout


def test_merge_small_loads_skips_large_load(store):
    add(store, plain=[(k, "history") for k in range(500)])
    large_load = store.snapshot().tables["plain"].loads[0]
    for k in range(7):
        add(store, plain=[(k, "new")])
        compaction.merge_small_loads(store, max_loads=3)
        loads = store.snapshot().tables["plain"].loads
        assert len(loads) <= 3 and loads[0] == large_load
    assert store.read("plain").count() == 507


def test_publish_overwrites_previous_result(spark, store):
    store.publish("report", frame(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(
        store.publish("report", frame(spark, [(2,)], "n int"))
    ) == [(2,)]
    assert collect_sorted_rows(store.read("report")) == [(2,)]


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    staged = stage(spark.range(5), total=F.sum("id"))
    assert (staged.rows, staged.measures) == (5, {"total": 10})
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(get_shared_folder(spark) in path for path in staged.frame.inputFiles())
    with Scratch(spark) as scratch:
        staging_dir = Path(scratch.stage(spark.range(5)).folder.path)
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_compaction_merges_small_files_and_skips_large_load(store):
    add(store, plain=[(0, "small")])
    add(store, plain=[(k, digest(k).hex()) for k in range(4000)])
    large_load = store.snapshot().tables["plain"].loads[-1]
    for k in range(3):
        add(store, plain=[(k, "small")])
    file_counts = compaction.compact(store, small_file_bytes=10_000)["plain"]
    skipped_load, merged_load = store.snapshot().tables["plain"].loads
    assert (skipped_load, merged_load.rows, file_counts.before - file_counts.after) == (
        large_load,
        4,
        3,
    )


def test_latest_commit_is_found_without_listing_commit_log(
    spark, tmp_path, monkeypatch
):
    for version in range(1, 38):
        CommitLog(spark, str(tmp_path)).publish(version, {})
    monkeypatch.delattr(store_files, "last_match")
    assert CommitLog(spark, str(tmp_path)).latest() == {"version": 37}


def test_local_mode_gets_shared_folder_without_modifying_session(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", None)
    assert get_shared_folder(spark) == get_shared_folder(spark)
