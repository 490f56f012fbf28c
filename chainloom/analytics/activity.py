"""Activity and address reuse metrics per period (144 blocks, about one day)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.heights import height_to_period, weeks_covering
from chainloom.operators.coins import aggregate_coins, join_spending_inputs, tx_heights
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize


def get_tx_periods(trxs: DataFrame) -> DataFrame:
    """Return the ``period`` of each ``tx_hash`` with a known block height."""
    return tx_heights(trxs).select(
        "tx_hash", height_to_period("height").alias("period")
    )


def payments_by_period(outputs: DataFrame, trxs: DataFrame) -> DataFrame:
    """Return the ``address`` and ``period`` of every output row that has both."""
    addressed_outputs = outputs.where("address is not null")
    return attach(addressed_outputs, get_tx_periods(trxs), "tx_hash").select(
        "address", "period"
    )


def compute_period_activity(
    trxs: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Compute transaction count, volume, and active and new addresses per non-empty period."""
    coins = materialize(aggregate_coins(outputs))
    tx_periods = get_tx_periods(trxs)
    address_events = union_by_name(
        coins.select("tx_hash", "address", "value"),
        join_spending_inputs(coins, inputs).selectExpr("spender as tx_hash", "address"),
    )
    address_activity = materialize(
        attach(address_events, tx_periods, "tx_hash")
        .groupBy("address", "period")
        .agg(F.expr("sum(value) as value"))
    )
    first_seen = address_activity.groupBy("address").agg(
        F.expr("min(period) as period")
    )
    tx_counts = tx_periods.groupBy("period").agg(F.expr("count(*) as txs"))
    metric_rows = union_by_name(
        address_activity.selectExpr("period", "value", "true as is_active"),
        first_seen.selectExpr("period", "true as is_new"),
        tx_counts,
        tx_counts.select(F.explode(weeks_covering("period")), "txs").toDF(
            "period", "week_txs"
        ),
    )
    return (
        metric_rows.groupBy("period")
        .agg(
            F.expr("sum(txs) as tx_count"),
            F.expr("coalesce(sum(value), 0) as volume"),
            F.expr("count(is_active) as active_addresses"),
            F.expr("count(is_new) as new_addresses"),
            F.expr("sum(week_txs) as week_tx_count"),
        )
        .where("tx_count is not null")
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute address retention per period, with cohorts defined by first payment period."""
    address_periods = payments.distinct()
    cohorts = address_periods.groupBy("address").agg(F.expr("min(period) as cohort"))
    return (
        attach(address_periods, cohorts, "address")
        .groupBy("cohort", F.expr("period - cohort as periods_later"))
        .agg(F.expr("count(*) as addresses"))
        .selectExpr(
            "*", "addresses / max(addresses) over (partition by cohort) as retention"
        )
    )


def period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions (daily and trailing week), volume, and active and new addresses."""
    data = Dataset(spark, data_dir)
    return compute_period_activity(data["trxs"], data["outputs"], data["inputs"])


def address_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address reuse over time, grouped by the period of each address's first payment."""
    data = Dataset(spark, data_dir)
    return compute_cohort_retention(payments_by_period(data["outputs"], data["trxs"]))
