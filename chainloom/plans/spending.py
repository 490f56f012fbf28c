"""Compute spends and balances from the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.ledger import Ledger
from chainloom.operators import accounts, spends
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach, attach_in_place
from chainloom.operators.spends import OUTPOINT
from chainloom.plans.ingest import has_even_buckets, get_increment, rebuild_spent
from chainloom.plans.statistics import refresh_statistics
from chainloom.plans.workspace import create_imported_ledger
from chainloom.sources.dataset import Dataset


def build_spent(ledger: Ledger) -> DataFrame:
    """Rebuild, profile and return the ``spent`` table. This operation is idempotent.

    Matched output rows with a missing address or value are written to ``incomplete_spends``.
    """
    rebuild_spent(ledger)
    views = ledger.views()
    incomplete = spends.incomplete_matches(views["outputs"], views["inputs"])
    ledger.publish("incomplete_spends", incomplete)
    refresh_statistics(ledger, ["spent"])
    return views["spent"]


def spent_by_outpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``spent`` under bulk rules: each output row, once per input that references it."""
    ledger = create_imported_ledger(
        spark, data_dir, tables=("outputs", "inputs"), with_spent=False
    )
    return format_for_display(build_spent(ledger))


def spent_by_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``spent`` under follow rules: one address and value per matched input."""
    data = Dataset(spark, data_dir)
    spent = spends.derive_spent_by_input(
        data["outputs"], data["inputs"], _choose_outpoint_join(data)
    )
    return format_for_display(spent, *schemas.SPENT.names)


def account_balances(
    spark: SparkSession, data_dir: str, include_unspent: bool = False
) -> DataFrame:
    """Compute received minus spent per address and register it as the ``accounts`` temp view.

    By default, only addresses with both receipts and spends are included. Uses the ledger's
    ``spent`` table if there is one, regardless of its rules; otherwise applies bulk rules.
    """
    data = Dataset(spark, data_dir)
    if "spent" in data.ledger.tables:
        totals = accounts.totals(data["outputs"], data.ledger.read("spent"))
    else:
        totals = accounts.totals_from_inputs(data["outputs"], data["inputs"])
    balances = accounts.balances(totals, include_unspent)
    balances.createOrReplaceTempView("accounts")
    return balances


def address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts, spends and balance per address, including addresses with no spends."""
    return _compute_address_totals(spark, data_dir).selectExpr(
        "*", "received - spent as balance"
    )


def received_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total received per address."""
    return accounts.sum_by_address(Dataset(spark, data_dir)["outputs"])


def spent_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spent under bulk rules for each address with at least one spend."""
    return (
        _compute_address_totals(spark, data_dir)
        .where("spends > 0")
        .selectExpr("address", "spent as value")
    )


def spend_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose total spent differs between bulk and follow rules."""
    data = Dataset(spark, data_dir)
    outputs = data["outputs"].withColumn("value", F.expr("cast(value as bigint)"))
    debits = union_by_name(
        spends.complete(outputs).withColumnRenamed("value", "bulk"),
        spends.get_min_per_outpoint(outputs).withColumnRenamed("value", "follow"),
    )
    return (
        attach(debits, spends.spend_counts(data["inputs"]), *OUTPOINT)
        .groupBy("address")
        .agg(
            F.expr("sum(bulk * spends) as spent_bulk"),
            F.expr("coalesce(sum(follow * spends), 0) as spent_follow"),
        )
        .selectExpr("*", "spent_bulk - spent_follow as difference")
        .where("difference != 0")
    )


def _compute_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return accounts.totals_from_inputs(
        data["outputs"], data["inputs"], _choose_outpoint_join(data)
    )


def _choose_outpoint_join(data: Dataset) -> Callable:
    """Choose a bucketed join if the ledger's buckets are balanced, otherwise a skew-aware join."""
    table_names = {"outputs", "inputs"} & data.ledger.tables.keys()
    join_sides = [get_increment(data.ledger, None, name) for name in table_names]
    return (
        attach_in_place
        if len(join_sides) == 2 and has_even_buckets(data.ledger, *join_sides)
        else attach
    )
