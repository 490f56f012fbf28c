"""Output locations for jobs that take only a data directory.

These jobs never write to their input. Each uses its own ledger or table in a new directory
under the session's shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainloom.ledger import DEFAULT_BUCKETS, LOADED_TABLES, Ledger
from chainloom.plans.ingest import import_tables, rebuild_spent
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import new_work_folder
from chainloom.store.tables import TableStore


def create_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_work_folder(spark, purpose))


def publish_result(name: str, df: DataFrame, target: str | None = None) -> DataFrame:
    """Overwrite table ``name`` in the store at ``target`` and return the published rows."""
    spark = df.sparkSession
    return TableStore(spark, target or new_work_folder(spark, name)).publish(name, df)


def create_empty_ledger(
    spark: SparkSession,
    rules: Rules = Rules.BULK,
    partition: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> Ledger:
    ledger = Ledger(spark, new_work_folder(spark, "ledger"))
    ledger.create(rules, partition, buckets)
    return ledger


def create_imported_ledger(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules.BULK,
    tables: Sequence[str] = LOADED_TABLES,
    with_spent: bool = True,
) -> Ledger:
    """Create a ledger from the tables stored in ``data_dir``, deriving ``spent`` by default."""
    ledger = create_empty_ledger(spark, rules)
    import_tables(ledger, Dataset(spark, data_dir).paths(*tables))
    if with_spent:
        rebuild_spent(ledger)
    return ledger
