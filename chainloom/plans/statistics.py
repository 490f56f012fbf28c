"""Column statistics stored in the ledger alongside the tables they describe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.operators import profiles
from chainloom.operators.frames import union_by_name
from chainloom.plans.workspace import create_imported_ledger
from chainloom.store.tables import Table, TableStore

PROFILED_TABLES = ("trxs", "outputs", "inputs", "spent")


def refresh_statistics(
    store: TableStore, table_names: Sequence[str] = PROFILED_TABLES
) -> None:
    """Incrementally profile loads that have no statistics yet, without rescanning older rows."""
    with store.transaction() as transaction:
        transaction.create(statistics=Table(profiles.PROFILE_SCHEMA))
        profiled = dict(transaction.properties.get("profiled_loads", {}))
        new_profiles = []
        for name in table_names:
            loads = transaction.tables[name].loads
            if new_loads := [
                load for load in loads if load.revision not in profiled.get(name, [])
            ]:
                revisions = {load.name: load.revision for load in new_loads}
                df = transaction.scan(name, new_loads).replace(revisions, subset="load")
                new_profiles.append(
                    profiles.profile_loads(name, df, schemas.LEDGER[name].names)
                )
            profiled[name] = [load.revision for load in loads]
        if new_profiles:
            transaction.append(statistics=union_by_name(*new_profiles))
        transaction.properties["profiled_loads"] = profiled


def read_statistics(store: TableStore) -> DataFrame:
    """Return row, null and distinct counts for each profiled column as of the last refresh."""
    snapshot = store.snapshot()
    profiled = snapshot.properties["profiled_loads"]
    current_revisions = [
        revision for revisions in profiled.values() for revision in revisions
    ]
    stored_profiles = snapshot.read("statistics").where(
        F.col("load_name").isin(current_revisions)
    )
    # Add a placeholder row per column so that empty tables are also reported.
    pairs = [
        f"'{name}', '{column}'"
        for name in profiled
        for column in schemas.LEDGER[name].names
    ]
    placeholders = store.spark.range(1).selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) as (table_name, column_name)"
    )
    return profiles.merge_profiles(union_by_name(stored_profiles, placeholders))


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trxs, outputs, inputs and spent: row, null and distinct counts per column."""
    ledger = create_imported_ledger(
        spark, data_dir, tables=("trxs", "outputs", "inputs")
    )
    refresh_statistics(ledger)
    return read_statistics(ledger)
