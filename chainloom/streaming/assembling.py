"""Join a node's block summary and transaction reply streams into complete blocks."""

from pyspark.sql import DataFrame, SparkSession

from chainloom import schemas
from chainloom.operators import assembly
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.plans import inbox
from chainloom.plans.workspace import create_store
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch
from chainloom.store.tables import Snapshot, Table, Transaction
from chainloom.streaming.job import StreamJob
from chainloom.streaming.landing import (
    REPLAY_PARTS,
    split_by_range,
    read_landing_stream,
)


def read_reply_stream(
    spark: SparkSession, block_folder: str, tx_folder: str
) -> DataFrame:
    """Read both landing folders as a single stream for a ``BlockAssembler``."""
    blocks = read_landing_stream(spark, block_folder, schemas.BLOCK_REPLIES)
    txs = read_landing_stream(spark, tx_folder, schemas.TX_REPLIES)
    return union_by_name(
        blocks.selectExpr("*", "true as is_summary"),
        txs.selectExpr("*", "false as is_summary"),
    )


class BlockAssembler(StreamJob):
    """Appends each block to ``complete_blocks`` exactly once, when all its replies have arrived.

    There is no limit on how far either stream may lag behind the other.
    """

    tables = inbox.TABLES | {
        "complete_blocks": Table(
            schemas.columns(schemas.NESTED_BLOCK, completed_at="timestamp")
        )
    }

    def apply(
        self, transaction: Transaction, batch: DataFrame, scratch: Scratch
    ) -> None:
        inbox.ingest_replies(
            transaction, batch.where("is_summary"), batch.where("not is_summary")
        )
        transaction.append(
            complete_blocks=assembly.complete_blocks(*_read_pending_blocks(transaction))
        )

    def progress(self) -> DataFrame:
        """Return each block summary's total and missing transaction counts and completion time."""
        snapshot = self.store.snapshot()
        completed_df = snapshot.read("complete_blocks").selectExpr(
            "height",
            "hash as block_hash",
            "cast(size(txs.size) as bigint) as tx_count",
            "0L as missing_txs",
            "completed_at",
        )
        return union_by_name(
            completed_df, assembly.progress(*_read_pending_blocks(snapshot))
        )


def _read_pending_blocks(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the summaries and transaction replies of blocks not yet in ``complete_blocks``."""
    summaries = snapshot.read("summaries").join(
        snapshot.read("complete_blocks"), "height", "left_anti"
    )
    pending_count = snapshot.row_count("summaries") - snapshot.row_count(
        "complete_blocks"
    )
    return summaries, inbox.get_replies_for_summaries(
        snapshot, summaries, pending_count
    )


def stream_assemble_blocks(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Replay both reply streams, with restarts, and return each block's assembly progress."""
    dataset = Dataset(spark, data_dir)
    assembler = BlockAssembler(create_store(spark, "assembled-blocks"))
    block_chunks = split_by_range(dataset["block_replies"], "reply_id", num_chunks)
    tx_chunks = split_by_range(dataset["tx_replies"], "reply_id", num_chunks)
    with Scratch(spark) as scratch:
        block_folder = scratch.folder()
        tx_folder = scratch.folder()
        for block_chunk, tx_chunk in zip(block_chunks, tx_chunks):
            block_chunk.write.mode("append").parquet(block_folder)
            tx_chunk.write.mode("append").parquet(tx_folder)
            stream = read_reply_stream(spark, block_folder, tx_folder)
            assembler.start(stream, until_drained=True).awaitTermination()
    return format_for_display(assembler.progress())
