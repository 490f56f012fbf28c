"""Build the payment graph of value flows from senders to recipients."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainloom.operators.coins import aggregate_coins, spent_coins
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import broadcast_staged_if_small
from chainloom.plans.workspace import publish_result
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

TILE_SIDE = 256
_TILE_KEYS = ["tx_hash", "tile_row", "tile_column"]


def aggregate_tx_parties(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Sum the value ``sent`` and ``received`` per ``tx_hash`` and ``address``; null if no coins."""
    entries = union_by_name(
        spent_coins(coins, inputs).selectExpr(
            "spender as tx_hash", "address", "value as sent"
        ),
        coins.selectExpr("tx_hash", "address", "value as received"),
    )
    return entries.groupBy("tx_hash", "address").agg(
        F.expr("sum(sent) as sent"), F.expr("sum(received) as received")
    )


def build_payment_edges(tx_parties: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return one edge per transaction, ``sender`` and ``recipient``, with both sides' amounts.

    Wide transactions produce many edges, so the join is salted to avoid skew. Senders and
    recipients are hashed into buckets of about ``tile_side`` rows, and each pair of buckets (a
    tile) has its own join key. This spreads a wide transaction across tasks, while an ordinary
    one fits in a single tile.
    """
    tile_counts = tx_parties.groupBy("tx_hash").agg(
        F.expr("sum(sent) as wide_total"),
        F.expr(f"ceil(count(sent) / {tile_side}) as tile_rows"),
        F.expr(f"ceil(count(received) / {tile_side}) as tile_columns"),
    )
    wide_txs = broadcast_staged_if_small(
        stage(tile_counts.where("tile_rows * tile_columns > 1"))
    )
    parties = tx_parties.join(wide_txs, "tx_hash", "left").fillna(
        1, ["tile_rows", "tile_columns"]
    )
    senders = parties.where("sent is not null").selectExpr(
        "tx_hash",
        "pmod(xxhash64(address), tile_rows) as tile_row",
        "explode(sequence(0, tile_columns - 1)) as tile_column",
        "address as sender",
        "sent",
        "wide_total",
    )
    tile_total = F.sum("sent").over(Window.partitionBy(*_TILE_KEYS))
    senders = senders.withColumn("total_sent", F.coalesce("wide_total", tile_total))
    recipients = parties.where("received is not null").selectExpr(
        "tx_hash",
        "explode(sequence(0, tile_rows - 1)) as tile_row",
        "pmod(xxhash64(address), tile_columns) as tile_column",
        "address as recipient",
        "received",
    )
    # Use a sort-merge join: a broadcast would keep a transaction's tiles in the task that read it.
    edges = senders.hint("merge").join(recipients, _TILE_KEYS)
    return edges.select(
        "tx_hash", "sender", "recipient", "sent", "total_sent", "received"
    )


def aggregate_payment_flows(payment_edges: DataFrame) -> DataFrame:
    """Count transactions and sum value per sender and recipient, pro rata by sender input."""
    return (
        payment_edges.where("total_sent > 0")
        .groupBy("sender", "recipient")
        .agg(
            F.expr("count(*) as tx_count"),
            F.expr("sum(received * (sent / total_sent)) as flow"),
        )
    )


def address_flows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the address-to-address payment graph as a table of edges."""
    dataset = Dataset(spark, data_dir)
    tx_parties = materialize(
        aggregate_tx_parties(aggregate_coins(dataset["outputs"]), dataset["inputs"])
    )
    return publish_result(
        "address_flows",
        aggregate_payment_flows(build_payment_edges(tx_parties)),
        target,
    )
