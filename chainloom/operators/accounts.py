"""Received and spent totals per address. All sums are partially aggregated before the shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach
from chainloom.operators.spends import OUTPOINT, spend_counts


def sum_by_address(df: DataFrame) -> DataFrame:
    """Sum ``value`` by address for ``outputs`` or ``spent``, ignoring null addresses and values."""
    total = F.expr("coalesce(sum(cast(value as bigint)), 0) as value")
    return df.where("address is not null").groupBy("address").agg(total)


def totals(outputs: DataFrame, spent: DataFrame) -> DataFrame:
    """Aggregate ``received``, ``spent`` and the number of ``spends`` per address in one shuffle."""
    credits = outputs.selectExpr("address", "cast(value as bigint) as credit")
    debits = spent.selectExpr("address", "cast(value as bigint) as debit")
    return (
        union_by_name(credits, debits)
        .where("address is not null")
        .groupBy("address")
        .agg(
            F.expr("coalesce(sum(credit), 0) as received"),
            F.expr("coalesce(sum(debit), 0) as spent"),
            F.expr("count(debit) as spends"),
        )
    )


def totals_from_inputs(
    outputs: DataFrame, inputs: DataFrame, join_fn: Callable = attach
) -> DataFrame:
    """Compute ``totals`` under the bulk rules, plus ``receipts``, without a ``spent`` table.

    Each output is weighted by the number of inputs that reference it, so duplicate rows never cause
    join fan-out.
    """
    addressed_outputs = outputs.where("address is not null").withColumn(
        "value", F.expr("cast(value as bigint)")
    )
    return (
        join_fn(addressed_outputs, spend_counts(inputs), *OUTPOINT, how="left")
        .groupBy("address")
        .agg(
            F.expr("count(*) as receipts"),
            F.expr("coalesce(sum(value), 0) as received"),
            F.expr(
                "coalesce(sum(spends) filter (where value is not null), 0) as spends"
            ),
            F.expr("coalesce(sum(value * spends), 0) as spent"),
        )
    )


def balances(address_totals: DataFrame, include_unspent: bool = False) -> DataFrame:
    """Build the ``accounts`` view: received minus spent per address.

    Addresses with no spends are excluded unless ``include_unspent`` is set.
    """
    filtered_totals = (
        address_totals if include_unspent else address_totals.where("spends > 0")
    )
    return filtered_totals.selectExpr("address", "received - spent as value")
