"""Transactional ingestion steps shared by the batch and streaming loaders."""

from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.ledger import LOADED_TABLES, Ledger, get_snapshot_rules
from chainloom.operators import accounts, flatten, spends
from chainloom.operators.skew import (
    BROADCAST_ROWS,
    attach,
    broadcast_if_small,
    broadcast_staged_if_small,
)
from chainloom.operators.spends import NAMED_OUTPOINT, Increment
from chainloom.rules import Rules
from chainloom.session import changed_settings
from chainloom.sinks.jdbc import Database, TransferError
from chainloom.sources import feed
from chainloom.store.layouts import Bucketed, Plain, file_bucket
from chainloom.store.scratch import Scratch
from chainloom.store.tables import Snapshot, Table, TableStore, Transaction, row_count

QUARANTINE = Table(feed.REJECTED_SCHEMA)
TOTALS = Table(
    schemas.columns(
        address="string",
        received="long",
        spent="long",
        inserted_in="long",
        updated_in="long",
    ),
    key=("address",),
    indexed=("address",),
)

# Tables are bucketed by hash alone, which is a subset of the join key.
_SHUFFLE_ON_WHOLE_KEY = "spark.sql.requireAllClusterKeysForCoPartition"
_MAX_BUCKET_SKEW = 2


def import_tables(store: TableStore, paths: dict[str, str]) -> None:
    """Populate empty tables from external Parquet data.

    A plain table references the files in place; a partitioned or bucketed one copies the rows.
    """
    with store.transaction() as transaction:
        tables_to_copy = {}
        for name, path in paths.items():
            table = transaction.tables[name]
            if table.loads:
                continue
            if table.layout == Plain():
                transaction.adopt(name, path)
            else:
                tables_to_copy[name] = store.spark.read.schema(table.schema).parquet(
                    path
                )
        transaction.carry_over(**tables_to_copy)


def import_from_database(ledger: Ledger, database: Database) -> None:
    """Copy the loaded tables of a database into an empty ledger and recompute ``spent``.

    Nothing is committed unless every table's row count matches the source database. Importing
    the same database again is a no-op.
    """
    with ledger.transaction() as transaction:
        if transaction.properties.get("taken_over_from") == database.identity:
            return
        if populated_tables := [
            name for name in LOADED_TABLES if transaction.tables[name].loads
        ]:
            raise ValueError(f"{ledger.path} already has rows in {populated_tables}")
        transaction.carry_over(**{name: database.read(name) for name in LOADED_TABLES})
        for name in LOADED_TABLES:
            imported_count, source_count = (
                transaction.row_count(name),
                database.control_total(name)[0],
            )
            if imported_count != source_count:
                raise TransferError(
                    f"{name} gave {imported_count} of its {source_count} rows"
                )
        update_derived_tables(transaction, before=None)
        transaction.properties["taken_over_from"] = database.identity


def filter_new_rejects(snapshot: Snapshot, rejects: DataFrame) -> DataFrame:
    """Return the invalid deliveries that are not yet in the ``quarantine`` table."""
    return rejects.join(snapshot.read("quarantine"), "arrival_id", "left_anti")


def append_blocks(
    transaction: Transaction,
    nested_blocks: DataFrame,
    candidates: DataFrame | None = None,
) -> None:
    """Append nested blocks to all five tables under the ledger's rules.

    See ``update_derived_tables`` for the requirements on ``candidates``.
    """
    before = transaction.mark()
    transaction.append(**flatten.tables(nested_blocks, get_snapshot_rules(transaction)))
    update_derived_tables(transaction, before, candidates)


def update_derived_tables(
    transaction: Transaction,
    before: Snapshot | None,
    candidates: DataFrame | None = None,
) -> None:
    """Update the derived tables with the outputs and inputs added since ``before``.

    Under the follow rules, ``candidates`` are scanned instead of the existing outputs. They must
    include every complete existing row whose hash is referenced by a new input or shared with a
    new output.
    """
    outputs = get_increment(transaction, before, "outputs")
    inputs = get_increment(transaction, before, "inputs")
    if get_snapshot_rules(transaction) is Rules.FOLLOW:
        lookup_outputs = (
            outputs if candidates is None else replace(outputs, old=candidates)
        )
        resolve_inputs(transaction, lookup_outputs, inputs)
    else:
        with bucketed_join_context(transaction, outputs, inputs):
            transaction.append(spent=spends.join_incremental_pairs(outputs, inputs))
    if "totals" in transaction.tables:
        update_totals(transaction, before)


def rebuild_spent(ledger: Ledger) -> None:
    """Recompute ``spent`` from all outputs and inputs, overwriting its contents."""
    with ledger.transaction() as transaction:
        for name in {"spent", "pending"} & transaction.tables.keys():
            transaction.truncate(name)
        update_derived_tables(transaction, before=None)


def get_increment(current: Snapshot, before: Snapshot | None, name: str) -> Increment:
    """Split a table into old and new rows relative to ``before``; if it is None, all are new."""
    loads = current.tables[name].loads
    new_loads = current.loads_since(before, name) if before else loads
    old_loads = [load for load in loads if load not in new_loads]
    return Increment(
        current.scan(name, old_loads),
        current.scan(name, new_loads),
        row_count(new_loads),
    )


def resolve_inputs(
    transaction: Transaction, outputs: Increment, inputs: Increment
) -> None:
    """Resolve new and ``pending`` inputs into ``spent``, leaving unmatched inputs pending.

    Pending inputs never expire: each is resolved when its output arrives, however old either is.
    """
    columns = transaction.tables["pending"].schema.names
    unresolved_inputs = transaction.read("pending").union(inputs.new.select(*columns))
    matches = spends.with_input_join_keys(spends.get_affected_matches(outputs, inputs))
    with Scratch(transaction.spark) as scratch:
        # Stage the matches only if they may revise existing spends; otherwise they are used once.
        if transaction.tables["spent"].loads:
            staged = scratch.stage(matches, revised=F.expr("count_if(revised)"))
            matches = staged.frame
            if revised_count := staged.measures["revised"]:
                _revise_spent(
                    transaction,
                    broadcast_if_small(matches.where("revised"), revised_count),
                )
        joined = attach(
            unresolved_inputs, matches.drop("revised"), *NAMED_OUTPOINT, how="left"
        )
        transaction.truncate("pending")
        record_spends(transaction, joined, scratch)


def record_spends(
    transaction: Transaction, joined: DataFrame, scratch: Scratch
) -> None:
    """Materialize a left join of inputs to matches and split it into ``spent`` and ``pending``."""
    staged_df = scratch.stage(joined).frame
    transaction.append(
        spent=staged_df.where("address is not null"),
        pending=spends.filter_pending_inputs(staged_df),
    )


def _revise_spent(transaction: Transaction, revised: DataFrame) -> None:
    corrected = (
        transaction.read("spent").drop("address", "value").join(revised, NAMED_OUTPOINT)
    )
    transaction.delete(spent=revised.select(*NAMED_OUTPOINT))
    transaction.append(spent=corrected)


def update_totals(transaction: Transaction, before: Snapshot | None) -> None:
    """Upsert the addresses whose sums changed since ``before`` into the ``totals`` table.

    Each row records the commit versions that inserted and last updated it. The table is fully
    rebuilt if ``before`` is None or rows have since been deleted from ``outputs`` or ``spent``.
    """
    source_tables = ("outputs", "spent")
    if before is None or not all(
        transaction.only_grew_since(before, name) for name in source_tables
    ):
        transaction.truncate("totals")
        before = None
    incremental_dfs = [
        get_increment(transaction, before, name).new for name in source_tables
    ]
    with Scratch(transaction.spark) as scratch:
        changes = scratch.stage(
            accounts.totals(*incremental_dfs).selectExpr(
                "address", "received as credit", "spent as debit"
            )
        )
        addresses = broadcast_staged_if_small(changes.select("address"))
        merged = (
            changes.frame.join(
                transaction.read("totals", among=addresses), "address", "left"
            )
            .where("inserted_in is null or credit != 0 or debit != 0")
            .selectExpr(
                "address",
                "coalesce(received, 0) + credit as received",
                "coalesce(spent, 0) + debit as spent",
                f"coalesce(inserted_in, {transaction.version}) as inserted_in",
                f"{transaction.version} as updated_in",
            )
        )
        transaction.append(totals=merged)


def bucketed_join_context(
    snapshot: Snapshot, *sides: Increment
) -> AbstractContextManager:
    """Enable a shuffle-free bucketed join for large spend joins when it is safe.

    Each task joins one bucket, so there must be enough buckets and none may be much larger than the
    mean. Otherwise the join shuffles on the full outpoint, so Spark can split skewed partitions.
    """
    is_safe = has_even_buckets(snapshot, *sides)
    return changed_settings(
        snapshot.spark, {_SHUFFLE_ON_WHOLE_KEY: str(not is_safe).lower()}
    )


def has_even_buckets(snapshot: Snapshot, *sides: Increment) -> bool:
    """Return whether new outputs and inputs are evenly distributed across enough buckets."""
    layout = snapshot.tables["outputs"].layout
    return (
        isinstance(layout, Bucketed)
        and layout.buckets >= snapshot.spark.sparkContext.defaultParallelism
        and all(_is_evenly_distributed(side, layout.buckets) for side in sides)
    )


def _is_evenly_distributed(side: Increment, buckets: int) -> bool:
    if side.new_rows <= BROADCAST_ROWS:
        return True
    bucket_sizes = (
        side.new.select(file_bucket().alias("bucket")).groupBy("bucket").count()
    )
    return (
        bucket_sizes.agg(F.max("count")).first()[0]
        <= _MAX_BUCKET_SKEW * side.new_rows / buckets
    )
