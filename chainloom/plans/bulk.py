"""Bulk loads from a feed of decoded blocks: initial load, resume, full refresh and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ledger import DEFAULT_BUCKETS, Ledger, compute_control_totals
from chainloom.operators import gaps
from chainloom.operators.display import format_for_display
from chainloom.operators.skew import broadcast_staged_if_small
from chainloom.plans import ingest
from chainloom.plans.loader import load_chain
from chainloom.plans.statistics import refresh_statistics
from chainloom.plans.workspace import create_imported_ledger, create_store
from chainloom.rules import Rules
from chainloom.schemas import FEED, LEDGER
from chainloom.sources import feed
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import stage, new_work_folder
from chainloom.store.tables import Table, TableStore

_SPEND_TABLES = ("blocks", "outputs", "inputs")


def load_feed(
    spark: SparkSession,
    source: str,
    target: str,
    start: int | None = None,
    end: int | None = None,
    wipe: bool = False,
    partition: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    rules: Rules = Rules.BULK,
) -> Ledger:
    """Load the feed at ``source`` into the ledger at ``target`` and register its views.

    Each missing height in ``[start, end)`` is loaded from its first valid delivery. Invalid
    deliveries are written to the ``quarantine`` table with the rules they violate.
    """
    chain, rejects = feed.split_by_validity(feed.read_feed(spark, source))
    ledger = Ledger(spark, target)
    if wipe:
        ledger.wipe()
    ledger.create(rules, partition, buckets)
    with ledger.transaction() as transaction:
        transaction.create(quarantine=ingest.QUARANTINE)
        transaction.append(quarantine=ingest.filter_new_rejects(transaction, rejects))
    load_chain(ledger, chain.between(start, end))
    refresh_statistics(ledger)
    ledger.register_views()
    return ledger


def resume_feed(
    spark: SparkSession,
    source: str,
    target: str,
    start: int | None = None,
    end: int | None = None,
) -> Ledger:
    """Run ``load_feed``, by default resuming after the highest stored height without backfill."""
    if start is None:
        ledger = Ledger(spark, target)
        ledger.create()
        start = gaps.read_status(ledger.read("blocks"), tip=None).resume_height
    return load_feed(spark, source, target, start, end)


def enable_totals(ledger: Ledger) -> None:
    """Build the ``totals`` table. Each subsequent load upserts into it as part of its commit."""
    with ledger.transaction() as transaction:
        transaction.create(totals=ingest.TOTALS)
        ingest.update_totals(transaction, before=None)


def validate_feed(
    deliveries: DataFrame, stored_blocks: DataFrame, store: TableStore
) -> None:
    """Split deliveries into the ``accepted`` and ``quarantine`` tables, recording violations."""
    rejects = stage(
        feed.find_rule_violations(deliveries, stored_blocks).where("size(rules) > 0")
    )
    violations = broadcast_staged_if_small(
        rejects.select("arrival_id", "array_join(rules, ' ') as rules")
    )
    rules_array = F.split("rules", " ")
    with store.transaction() as transaction:
        transaction.create(quarantine=ingest.QUARANTINE, accepted=Table(FEED))
        transaction.replace(
            quarantine=deliveries.join(violations, "arrival_id").withColumn(
                "rules", rules_array
            ),
            accepted=deliveries.join(violations, "arrival_id", "left_anti"),
        )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed before loading and return one row per delivery and violated rule."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "screened-feed")
    validate_feed(dataset["feed"], dataset["blocks"], store)
    return store.read("quarantine").selectExpr(
        "arrival_id", "explode(rules) as rule", "height"
    )


def bulk_load_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty ledger and return the control totals of its tables."""
    source = Dataset(spark, data_dir).path("feed")
    return compute_control_totals(
        load_feed(spark, source, new_work_folder(spark, "ledger")).views()
    )


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty partitioned and bucketed ledger and return its accounts."""
    source = Dataset(spark, data_dir).path("feed")
    ledger = load_feed(spark, source, new_work_folder(spark, "ledger"), partition=True)
    return ledger.views()["accounts"]


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loading up to the feed's tip and return control totals and added row counts."""
    ledger = create_imported_ledger(spark, data_dir)
    counts_before = compute_control_totals(ledger.views()).selectExpr(
        "table_name", "row_count as rows_before"
    )
    resume_feed(spark, Dataset(spark, data_dir).path("feed"), ledger.path)
    return (
        compute_control_totals(ledger.views())
        .join(counts_before, "table_name")
        .selectExpr(
            "table_name", "row_count", "total", "row_count - rows_before as rows_added"
        )
    )


def wipe_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of a populated ledger from the feed and return the new accounts."""
    ledger = create_imported_ledger(spark, data_dir)
    ledger.register_views()
    load_feed(spark, Dataset(spark, data_dir).path("feed"), ledger.path, wipe=True)
    ledger.expire()
    return ledger.views()["accounts"]


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinitialize a populated ledger without, then with, a wipe; return totals for each step."""
    ledger = create_imported_ledger(spark, data_dir)
    step_totals = []
    for wipe in (False, True):
        if wipe:
            ledger.wipe()
        ledger.create()
        views = ledger.views()
        totals = compute_control_totals({name: views[name] for name in LEDGER})
        step_totals.append(totals.withColumn("wiped", F.lit(wipe)))
    return DataFrame.union(*step_totals)


def backfill_spent_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing blocks from the feed and return the rows added to ``spent``."""
    ledger = create_imported_ledger(spark, data_dir, tables=_SPEND_TABLES)
    before = ledger.snapshot()
    load_chain(
        ledger, feed.get_first_valid_deliveries(Dataset(spark, data_dir)["feed"])
    )
    return format_for_display(
        ingest.get_increment(ledger.snapshot(), before, "spent").new.drop("load")
    )


def merge_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert address totals from the feed's new blocks; return each row with its merge action."""
    ledger = create_imported_ledger(spark, data_dir, tables=_SPEND_TABLES)
    enable_totals(ledger)
    start_version = ledger.snapshot().version
    load_chain(
        ledger, feed.get_first_valid_deliveries(Dataset(spark, data_dir)["feed"])
    )
    return ledger.read("totals").selectExpr(
        "address",
        "received",
        "spent",
        "received - spent as balance",
        f"""case when inserted_in > {start_version} then 'inserted'
                 when updated_in > {start_version} then 'updated'
                 else 'unchanged' end as action""",
    )
