"""Parquet tables with atomic multi-table commits.

Every write creates a new folder, a *load*, and a commit record lists the loads of each table.
Readers see only committed loads, so partial writes are never visible. Committed files are
immutable: replacing or dropping a table only removes the references to them, and earlier snapshots
remain readable until ``expire`` is called. A store supports one writer at a time.
"""

import dataclasses
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom import schemas
from chainloom.store import layouts
from chainloom.store.files import (
    CommitLog,
    ConcurrentCommitError,
    ManagedFolder,
    size_in_bytes,
)
from chainloom.store.pruning import prune_by_keys

T = TypeVar("T")

FILE_BYTES = 128 * 2**20
# Columns returned by ``locate`` that identify where a row is stored.
LOCATION_COLUMNS = ["load", "file"]

# A row's file path, starting at the load name. Spark pushes filters on it down to file listing.
_FILE_EXPR = "substring_index(_metadata.file_path, '/load=', -1)"
# Load folders committed by this process, keyed by store path.
_managed_load_folders: dict[str, list[ManagedFolder]] = defaultdict(list)


class ConstraintError(ValueError):
    """Raised when a write is rejected because rows violate a table's constraints."""


@dataclass(frozen=True)
class Load:
    """The data produced by a single write. Load names sort in write order.

    An adopted load references external Parquet data; it has a ``path`` and no row count. The
    ``skipped`` files are ignored because a delete rewrote their remaining rows to a later load.
    """

    name: str
    rows: int | None
    path: str | None = None
    skipped: tuple[str, ...] = ()

    @property
    def revision(self) -> str:
        """An identifier that changes whenever the load's rows change."""
        return f"{self.name}~{len(self.skipped)}" if self.skipped else self.name


@dataclass(frozen=True)
class Table:
    """A table's definition and loads.

    Every new row must satisfy the schema's NOT NULL constraints and the SQL ``checks``.
    With a ``key``, a row supersedes rows with the same key in earlier loads, so an upsert writes
    only changed rows; a row whose extra ``deleted`` column is true is a tombstone for its key.
    The ``indexed`` columns get Bloom filters, so lookups on them can skip row groups.
    """

    schema: StructType
    layout: layouts.Plain = layouts.Plain()
    key: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    loads: tuple[Load, ...] = ()
    indexed: tuple[str, ...] = ()

    @property
    def file_schema(self) -> StructType:
        return (
            schemas.columns(self.schema, deleted="boolean") if self.key else self.schema
        )

    @property
    def constraints(self) -> list[str]:
        not_null = [
            f"`{field.name}` is not null" for field in self.schema if not field.nullable
        ]
        return [*not_null, *self.checks]

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "layout": layouts.to_json(self.layout),
            "key": self.key,
            "checks": self.checks,
            "loads": [dataclasses.asdict(load) for load in self.loads],
            "indexed": self.indexed,
        }

    @classmethod
    def from_json(cls, record: dict) -> Self:
        return cls(
            StructType.fromJson(record["schema"]),
            layouts.from_json(record["layout"]),
            tuple(record["key"]),
            tuple(record["checks"]),
            tuple(
                Load(
                    load["name"],
                    load["rows"],
                    load["path"],
                    tuple(load.get("skipped", ())),
                )
                for load in record["loads"]
            ),
            tuple(record.get("indexed", ())),
        )


def run_concurrently(
    spark: SparkSession, jobs: dict[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def row_count(loads: Sequence[Load]) -> int | None:
    """Return the total row count of the loads, or ``None`` if any count is unknown."""
    counts = [load.rows for load in loads]
    return None if None in counts else sum(counts)


def _not_skipped_predicate(loads: Sequence[Load]) -> str:
    files = ", ".join(layouts.sql_text(name) for load in loads for name in load.skipped)
    return f"{_FILE_EXPR} not in ({files})" if files else "true"


def _exclude_skipped_files(rows: DataFrame, loads: Sequence[Load]) -> DataFrame:
    return (
        rows.where(_not_skipped_predicate(loads))
        if any(load.skipped for load in loads)
        else rows
    )


def _filter_by_keys(rows: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
    for column in set(table.indexed).intersection(keys.columns):
        rows = prune_by_keys(rows, column, keys)
    return rows.join(keys, keys.columns, "left_semi")


def _latest_per_key(rows: DataFrame, table: Table) -> DataFrame:
    value_columns = [name for name in table.file_schema.names if name not in table.key]
    latest = F.max_by(F.struct(*value_columns), "load").alias("latest")
    return rows.groupBy(*table.key).agg(latest).select(*table.key, "latest.*")


@dataclass
class Snapshot:
    """The tables of a store as of one commit."""

    spark: SparkSession
    path: str
    version: int
    tables: dict[str, Table]
    properties: dict[str, Any]

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered by a semi join with ``among``."""
        df = self.scan(name)
        table = self.tables[name]
        if among is not None:
            df = _filter_by_keys(df, table, among)
        if table.key:
            if len(table.loads) > 1:
                df = _latest_per_key(df, table)
            df = df.where("not deleted")
        return df.select(*table.schema.names)

    def locate(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of an unkeyed table that match ``keys``, with their load and file."""
        return _filter_by_keys(self._placed_rows(name), self.tables[name], keys)

    def scan(self, name: str, loads: Sequence[Load] | None = None) -> DataFrame:
        """Return the raw rows of the given loads (default: all), including partition columns."""
        if name not in self.tables:
            raise LookupError(f"{self.path} has no table {name}")
        table = self.tables[name]
        loads = table.loads if loads is None else loads
        if not loads:
            return self._no_rows(table)
        return reduce(DataFrame.unionByName, self._file_scans(name, loads))

    def query(self, name: str, columns: Sequence[str]) -> str:
        """Build SQL that reads an unkeyed table from any session sharing the catalog."""
        table = self.tables[name]
        projection = ", ".join(f"`{column}`" for column in columns)
        managed = [load for load in table.loads if not load.path]
        load_names = [load.name for load in managed]
        source = table.layout.register(
            self.spark, self.folder(name), table.schema, load_names
        )
        in_list = ", ".join(map(layouts.sql_text, load_names or [""]))
        clauses = [
            f"{source} WHERE load IN ({in_list}) AND {_not_skipped_predicate(managed)}"
        ] + [
            f"parquet.`{load.path.replace('`', '``')}` WHERE {_not_skipped_predicate([load])}"
            for load in table.loads
            if load.path
        ]
        return " UNION ALL ".join(
            f"SELECT {projection} FROM {clause}" for clause in clauses
        )

    def loads_since(self, earlier: "Snapshot", name: str) -> list[Load]:
        """Return the loads added to a table since an earlier snapshot."""
        earlier_loads = earlier.tables[name].loads if name in earlier.tables else ()
        earlier_names = {load.name for load in earlier_loads}
        return [
            load for load in self.tables[name].loads if load.name not in earlier_names
        ]

    def only_grew_since(self, earlier: "Snapshot", name: str) -> bool:
        """Return whether a table's loads have been append-only since an earlier snapshot."""
        return set(earlier.tables[name].loads) <= set(self.tables[name].loads)

    def file_count(self, name: str, loads: Sequence[Load]) -> int:
        total_files = len(self.scan(name, loads)._jdf.inputFiles())
        return total_files - sum(len(load.skipped) for load in loads)

    def row_count(self, name: str) -> int | None:
        """Return the number of rows in a table's files, using only commit metadata."""
        return row_count(self.tables[name].loads)

    def size_in_bytes(self, name: str, loads: Sequence[Load]) -> int:
        paths = [load.path or f"{self.folder(name)}/load={load.name}" for load in loads]
        return sum(size_in_bytes(self.spark, path) for path in paths)

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _file_scans(self, name: str, loads: Sequence[Load]) -> list[DataFrame]:
        table = self.tables[name]
        reader = self.spark.read.schema(table.schema)
        scans = [
            _exclude_skipped_files(reader.parquet(load.path), [load]).withColumn(
                "load", F.lit(load.name)
            )
            for load in loads
            if load.path
        ]
        if managed := [load for load in loads if not load.path]:
            load_names = [load.name for load in managed]
            df = table.layout.scan(
                self.spark, self.folder(name), table.file_schema, load_names
            )
            scans.append(_exclude_skipped_files(df, managed))
        return scans

    def _placed_rows(self, name: str) -> DataFrame:
        table = self.tables[name]
        if not table.loads:
            return self._no_rows(table).withColumn("file", F.lit(""))
        scans = self._file_scans(name, table.loads)
        scans_with_file = [
            scan.withColumn("file", F.expr(_FILE_EXPR)) for scan in scans
        ]
        return reduce(DataFrame.unionByName, scans_with_file)

    def _no_rows(self, table: Table) -> DataFrame:
        fields = schemas.columns(table.file_schema, load="string")
        null_exprs = [
            f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in fields
        ]
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
        return table.layout.arrange(self.spark.range(0).selectExpr(*null_exprs)).limit(
            0
        )


class Transaction(Snapshot):
    """An uncommitted snapshot whose writes are visible only within the transaction."""

    def __init__(self, base: Snapshot):
        tables = dict(base.tables)
        properties = dict(base.properties)
        super().__init__(base.spark, base.path, base.version + 1, tables, properties)
        self.folders: list[ManagedFolder] = []

    def mark(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from subsequent writes."""
        tables = dict(self.tables)
        properties = dict(self.properties)
        return Snapshot(self.spark, self.path, self.version, tables, properties)

    def create(self, **tables: Table) -> None:
        """Create the given tables if they do not exist."""
        self.tables = tables | self.tables

    def drop_all(self) -> None:
        self.tables, self.properties = {}, {}

    def truncate(self, name: str) -> None:
        self._set_loads(name, [])

    def adopt(self, name: str, path: str) -> None:
        """Register external Parquet data in a plain-layout table without copying it."""
        self._add_load(name, Load(f"{self._next_number(name)}-adopted", None, path))

    def append(self, **dfs: DataFrame) -> None:
        """Append rows to multiple tables concurrently. For keyed tables this is an upsert.

        If any write fails or violates a constraint, all are rolled back and the transaction is
        left unchanged.
        """
        self._write_all(dfs, checked=True)

    def carry_over(self, **dfs: DataFrame) -> None:
        """Append rows previously stored here or elsewhere, skipping constraint validation."""
        self._write_all(dfs, checked=False)

    def replace(self, **dfs: DataFrame) -> None:
        """Overwrite each table with the given rows."""
        for name in dfs:
            self.truncate(name)
        self.append(**dfs)

    def publish(self, **results: DataFrame) -> None:
        """Create or replace a plain-layout table for each result, using the result's schema."""
        for name, df in results.items():
            self.tables[name] = Table(df.schema.toNullable())
        self.append(**results)

    def delete(
        self, locations: dict[str, DataFrame] | None = None, /, **keys: DataFrame
    ) -> None:
        """Delete the rows that match ``keys`` from unkeyed tables.

        Only files containing matching rows are rewritten. The file lookup is skipped for a table
        if ``locations`` has the ``locate`` result for its keys, computed since its last change.
        """
        release_jobs = {
            name: partial(
                self._release_files, name, keys[name], (locations or {}).get(name)
            )
            for name in keys
        }
        retained_dfs = {
            name: df.join(keys[name], keys[name].columns, "left_anti")
            for name, df in run_concurrently(self.spark, release_jobs).items()
            if df is not None
        }
        self.carry_over(**retained_dfs)

    def merge(self, **loads_by_table: Sequence[Load]) -> None:
        """Compact the given loads of each table into a single load of evenly sized files.

        The result becomes the newest load, so only a keyed table's newest loads can be compacted.
        """
        compacted_dfs = {}
        for name, loads in loads_by_table.items():
            table = self.tables[name]
            df = self.scan(name, loads)
            if table.key:
                if tuple(loads) != table.loads[-len(loads) :]:
                    raise ValueError(
                        f"merging older loads of {name} would undo its updates"
                    )
                df = _latest_per_key(df, table)
                df = df.where("not deleted") if len(loads) == len(table.loads) else df
            # Other layouts control file size through their own shuffle.
            if table.layout == layouts.Plain():
                target_file_count = math.ceil(
                    self.size_in_bytes(name, loads) / FILE_BYTES
                )
                df = df.coalesce(
                    max(1, min(target_file_count, self.file_count(name, loads)))
                )
            compacted_dfs[name] = df
            self._set_loads(name, [load for load in table.loads if load not in loads])
        self.carry_over(**compacted_dfs)

    def merge_newest(self, **counts: int) -> None:
        """Compact the given number of most recent loads for each table."""
        self.merge(
            **{name: self.tables[name].loads[-count:] for name, count in counts.items()}
        )

    def discard(self) -> None:
        """Remove the files that this transaction wrote."""
        for folder in self.folders:
            folder.remove()

    def _write_all(self, dfs: dict[str, DataFrame], checked: bool) -> None:
        folders = {
            name: ManagedFolder(
                self.spark, self.folder(name), f"load={self._next_number(name)}"
            )
            for name in dfs
        }
        write_jobs = {
            name: partial(self._write, name, df, folders[name], checked)
            for name, df in dfs.items()
        }
        try:
            loads = run_concurrently(self.spark, write_jobs)
        except Exception:
            for folder in folders.values():
                folder.remove()
            raise
        for name, load in loads.items():
            if load.rows:
                self._add_load(name, load)
                self.folders.append(folders[name])
            else:
                folders[name].remove()

    def _write(
        self, name: str, rows: DataFrame, folder: ManagedFolder, checked: bool
    ) -> Load:
        table = self.tables[name]
        if table.key and "deleted" not in rows.columns:
            rows = rows.withColumn("deleted", F.lit(False))
        cast_exprs = [
            f"cast(`{field.name}` as {field.dataType.simpleString()}) as `{field.name}`"
            for field in table.file_schema
        ]
        valid = (
            " and ".join(f"({rule})" for rule in table.constraints if checked) or "true"
        )
        observation = Observation()
        observed_df = table.layout.arrange(rows.selectExpr(*cast_exprs)).observe(
            observation,
            F.expr("count(*) as rows"),
            F.expr(f"count_if(not ({valid})) as invalid"),
        )
        load_name = folder.name.removeprefix("load=")
        table.layout.write(observed_df, self.folder(name), load_name, table.indexed)
        metrics = observation.get
        if metrics["invalid"]:
            raise ConstraintError(
                f"{metrics['invalid']} rows for {name} do not satisfy {valid}"
            )
        return Load(load_name, metrics["rows"])

    def _release_files(
        self, name: str, keys: DataFrame, locations: DataFrame | None
    ) -> DataFrame | None:
        """Mark the files containing any of the keys as skipped and return all of their rows."""
        loads = self.tables[name].loads
        if not loads:
            return None
        by_load = (self.locate(name, keys) if locations is None else locations).groupBy(
            "load"
        )
        files = dict(by_load.agg(F.sort_array(F.collect_set("file"))).collect())
        if not files:
            return None
        df = self._placed_rows(name)
        affected_df = df.where(
            F.col("file").isin([p for paths in files.values() for p in paths])
        )
        removed_counts = {}
        # Adopted loads have no row count to update.
        if counted_loads := [
            load.name for load in loads if load.rows and load.name in files
        ]:
            managed_df = affected_df.where(F.col("load").isin(counted_loads))
            removed_counts = dict(managed_df.groupBy("load").count().collect())
        updated_loads = [
            dataclasses.replace(
                load,
                rows=load.rows and load.rows - removed_counts.get(load.name, 0),
                skipped=(*load.skipped, *files.get(load.name, ())),
            )
            for load in loads
        ]
        self._set_loads(name, [load for load in updated_loads if load.rows != 0])
        return affected_df.drop("file")

    def _next_number(self, name: str) -> str:
        loads = self.tables[name].loads
        return f"{int(loads[-1].name.partition('-')[0]) + 1 if loads else 0:09d}"

    def _add_load(self, name: str, load: Load) -> None:
        self._set_loads(name, [*self.tables[name].loads, load])

    def _set_loads(self, name: str, loads: Sequence[Load]) -> None:
        self.tables[name] = dataclasses.replace(self.tables[name], loads=tuple(loads))


class TableStore:
    """A folder of tables with transactional writes and snapshot reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._log = CommitLog(spark, self.path)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if the store does not exist."""
        record = self._log.latest() or {"version": 0, "tables": {}, "properties": {}}
        tables = {
            name: Table.from_json(table) for name, table in record["tables"].items()
        }
        return Snapshot(
            self.spark, self.path, record["version"], tables, record["properties"]
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or rolls back if the ``with`` block raises."""
        base = self.snapshot()
        transaction = Transaction(base)
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        if (transaction.tables, transaction.properties) != (
            base.tables,
            base.properties,
        ):
            tables = {
                name: table.to_json() for name, table in transaction.tables.items()
            }
            record = {"tables": tables, "properties": transaction.properties}
            try:
                self._log.publish(transaction.version, record)
            except ConcurrentCommitError:
                transaction.discard()
                raise
            _managed_load_folders[self.path] += transaction.folders
            self._committed(base, transaction)

    def _committed(self, previous: Snapshot, current: Snapshot) -> None:
        """Post-commit hook for subclasses."""

    def expire(self) -> int:
        """Delete unreferenced loads written by this process and return the number deleted.

        Snapshots that reference them become unreadable. Loads from other runs are never deleted;
        ``compaction.find_unreferenced_folders`` lists them for a retention policy.
        """
        tables = self.snapshot().tables.values()
        active = {f"load={load.name}" for table in tables for load in table.loads}
        expired = [
            folder
            for folder in _managed_load_folders[self.path]
            if folder.name not in active
        ]
        for folder in expired:
            folder.remove()
            _managed_load_folders[self.path].remove(folder)
        return len(expired)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table from ``rows`` and return the stored result."""
        with self.transaction() as transaction:
            transaction.publish(**{name: rows})
        return transaction.read(name)
