"""Assemble blocks from a node's block summaries and separately fetched transaction replies.

``summaries`` has one row per height and ``replies`` one row per block hash and txid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_transaction_replies(summaries: DataFrame, replies: DataFrame) -> DataFrame:
    """Left-join each summary's txids to their replies; reply columns are null if unmatched."""
    expected_txs = summaries.selectExpr(
        "height",
        "hash as block_hash",
        "size as block_size",
        "fetched_at as listed_at",
        "posexplode(txids) as (tx_pos, txid)",
    )
    return expected_txs.join(replies, ["block_hash", "txid"], "left")


def progress(summaries: DataFrame, replies: DataFrame) -> DataFrame:
    """Count each block's transactions (``tx_count``) and pending replies (``missing_txs``)."""
    return (
        join_transaction_replies(summaries, replies)
        .groupBy("height", "block_hash")
        .agg(
            F.expr("count(*) as tx_count"),
            F.expr("count_if(size is null) as missing_txs"),
        )
    )


def missing_transactions(summaries: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the transactions that are listed in a summary but have no reply yet."""
    missing_txs = join_transaction_replies(summaries, replies).where("size is null")
    return missing_txs.select("height", "block_hash", "tx_pos", "txid")


def complete_blocks(summaries: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one nested row per complete block, with its ``completed_at`` timestamp.

    Each group is one block, so its size is bounded by the txid list of a single summary row.
    """
    ordered_txs_expr = """
        transform(
            sort_array(collect_list(struct(tx_pos, struct(txid, size, vin, vout) as tx))),
            entry -> entry.tx)"""
    return (
        join_transaction_replies(summaries, replies)
        .groupBy("height", "block_hash", "block_size")
        .agg(
            F.expr(f"{ordered_txs_expr} as txs"),
            F.expr("max(greatest(listed_at, fetched_at)) as completed_at"),
            F.expr("every(size is not null) as complete"),
        )
        .where("complete")
        .selectExpr(
            "height", "block_hash as hash", "block_size as size", "txs", "completed_at"
        )
    )
