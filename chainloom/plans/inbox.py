"""Staging tables for node replies, so each is parsed once and can be retained indefinitely."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom import schemas
from chainloom.operators import assembly, gaps
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import broadcast_if_small
from chainloom.sources import replies
from chainloom.store.scratch import Scratch, StagedTable
from chainloom.store.tables import Snapshot, Table, Transaction, run_concurrently

TABLES = {
    "summaries": Table(replies.SUMMARY_SCHEMA),
    "tx_replies": Table(replies.TRANSACTION_SCHEMA, indexed=("block_hash",)),
    "unreadable_replies": Table(schemas.columns(schemas.BLOCK_REPLIES, kind="string")),
}
# Additional follower state: processed files, incomplete blocks and complete blocks.
FOLLOWER_TABLES = {
    "taken_files": Table(schemas.columns(path="string")),
    "open_summaries": Table(replies.SUMMARY_SCHEMA),
    "ready_blocks": Table(schemas.NESTED_BLOCK, indexed=("height",)),
}
_TX_KEY = ["block_hash", "txid"]


def ingest_replies(
    transaction: Transaction, block_replies: DataFrame, tx_replies: DataFrame
) -> None:
    """Store the first parseable reply per height and per transaction; quarantine malformed ones.

    Replies stored by an earlier call are never overwritten.
    """
    transaction.create(**TABLES)
    with Scratch(transaction.spark) as scratch:
        stage_replies = partial(_stage_parsed_replies, scratch)
        tip = F.expr("max(if(readable, height, null))")
        staging_tasks = {
            "block": partial(
                stage_replies, "block", replies.parse_summaries(block_replies), tip=tip
            ),
            "tx": partial(stage_replies, "tx", replies.parse_transactions(tx_replies)),
        }
        blocks, txs = run_concurrently(transaction.spark, staging_tasks).values()
        if not (blocks.rows or txs.rows):
            return
        _advance_high_water_mark(transaction, "source_tip", blocks.measures["tip"])
        tx_keys = broadcast_if_small(txs.frame.select(*_TX_KEY), txs.rows)
        transaction.append(
            summaries=replies.deduplicate_summaries(blocks.frame).join(
                transaction.read("summaries"), "height", "left_anti"
            ),
            tx_replies=replies.deduplicate_transactions(txs.frame).join(
                transaction.read("tx_replies", among=tx_keys), _TX_KEY, "left_anti"
            ),
            unreadable_replies=union_by_name(blocks.frame, txs.frame).where(
                "not readable"
            ),
        )


def ingest_landed_files(
    transaction: Transaction, block_folder: str, tx_folder: str
) -> None:
    """Ingest new reply files and move newly completed blocks to ``ready_blocks``.

    Processed files are tracked by path, so fetchers may write replies out of id order.
    """
    transaction.create(**TABLES, **FOLLOWER_TABLES)
    spark = transaction.spark
    before = transaction.mark()
    listings = [
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", F.lit(kind).alias("kind"))
        for kind, folder in (("block", block_folder), ("tx", tx_folder))
    ]
    new_files = (
        union_by_name(*listings)
        .join(before.read("taken_files"), "path", "left_anti")
        .toArrow()
    )
    if not new_files.num_rows:
        return

    def read_new_replies(kind: str, schema: StructType) -> DataFrame:
        paths = [file["path"] for file in new_files.to_pylist() if file["kind"] == kind]
        return spark.read.schema(schema).parquet(*paths)

    ingest_replies(
        transaction,
        read_new_replies("block", schemas.BLOCK_REPLIES),
        read_new_replies("tx", schemas.TX_REPLIES),
    )
    new_summaries = transaction.scan(
        "summaries", transaction.loads_since(before, "summaries")
    )
    pending_summaries = gaps.absent(
        union_by_name(before.read("open_summaries"), new_summaries),
        before.read("blocks"),
    )
    with Scratch(spark) as scratch:
        split_tables = _split_by_completeness(transaction, pending_summaries, scratch)
        for name in ("open_summaries", "tx_replies"):
            transaction.truncate(name)
        transaction.append(taken_files=spark.createDataFrame(new_files), **split_tables)


def _split_by_completeness(
    snapshot: Snapshot, pending_summaries: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return the complete blocks, the incomplete block summaries and the replies still needed.

    A reply is dropped once its block has a summary and is no longer waiting for transactions.
    """
    tx_replies = snapshot.read("tx_replies")
    missing_txs = assembly.missing_transactions(pending_summaries, tx_replies)
    open_summaries = scratch.stage(
        pending_summaries.join(missing_txs, "height", "left_semi")
    ).frame
    closed_summaries = snapshot.read("summaries").join(
        open_summaries, "hash", "left_anti"
    )
    closed_hashes = closed_summaries.selectExpr("hash as block_hash")
    return {
        "ready_blocks": assembly.complete_blocks(pending_summaries, tx_replies),
        "open_summaries": open_summaries,
        "tx_replies": tx_replies.join(closed_hashes, "block_hash", "left_anti"),
    }


def source_tip(snapshot: Snapshot) -> int | None:
    """Return the maximum height of any ingested summary."""
    return snapshot.properties.get("source_tip")


def get_replies_for_summaries(
    snapshot: Snapshot, summaries: DataFrame, max_summary_count: int | None
) -> DataFrame:
    """Return the stored transaction replies for the block hashes in ``summaries``.

    ``max_summary_count`` is an upper bound on their count, used to decide whether to broadcast.
    """
    block_hashes = broadcast_if_small(
        summaries.selectExpr("hash as block_hash"), max_summary_count
    )
    return snapshot.read("tx_replies", among=block_hashes)


def _stage_parsed_replies(
    scratch: Scratch, kind: str, parsed: DataFrame, **measures: Column
) -> StagedTable:
    select_exprs = [
        "* except (body)",
        "if(readable, null, body) as body",
        f"'{kind}' as kind",
    ]
    return scratch.stage(parsed.selectExpr(*select_exprs), **measures)


def _advance_high_water_mark(
    transaction: Transaction, name: str, value: int | None
) -> None:
    if value is not None:
        transaction.properties[name] = max(
            value, transaction.properties.get(name, value)
        )
