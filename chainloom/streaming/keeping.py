"""Incrementally maintain address balances and the UTXO set from a stream of blocks.

Each batch writes only the keys that it changes. For lookups in historical data, the batch's keys
are pushed down to the scans and broadcast if small enough. This skips row groups with no matching
keys and avoids shuffling or rewriting existing data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.operators import flatten, spends
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import broadcast_if_small, broadcast_staged_if_small
from chainloom.operators.spends import OUTPOINT, Increment
from chainloom.plans.workspace import create_store
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch, StagedTable
from chainloom.store.tables import Table, Transaction
from chainloom.streaming.job import BlockStreamJob
from chainloom.streaming.landing import REPLAY_PARTS, replay_feed

_OUTPOINTS_SCHEMA = schemas.columns(tx_hash="binary", index="integer")
_CREDITS_SCHEMA = schemas.columns(_OUTPOINTS_SCHEMA, address="string", value="long")
_DEBITS_SCHEMA = schemas.columns(
    in_hash="binary", in_index="integer", times="long", height="long"
)


class BalanceUpdater(BlockStreamJob):
    """Upserts into ``balances`` every address that a batch credits or debits.

    An input debits each address of the output it references, regardless of arrival order.
    """

    tables = BlockStreamJob.tables | {
        "credits": Table(_CREDITS_SCHEMA, indexed=("tx_hash",)),
        "debits": Table(_DEBITS_SCHEMA, indexed=("in_hash",)),
        "balances": Table(
            schemas.columns(
                address="string",
                received="long",
                spent="long",
                balance="long",
                last_height="long",
            ),
            key=("address",),
            indexed=("address",),
        ),
    }

    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        outputs = flatten.outputs(blocks.frame)
        credits = outputs.select(*_CREDITS_SCHEMA.names)
        debits = (
            flatten.inputs(blocks.frame, Rules.BULK)
            .groupBy(*spends.NAMED_OUTPOINT)
            .agg(F.expr("count(*) as times"), F.expr("max(height) as height"))
        )
        matched_df = spends.join_incremental_pairs(
            Increment(transaction.read("credits"), credits, blocks.measures["credits"]),
            Increment(transaction.read("debits"), debits, blocks.measures["inputs"]),
            "times",
            "height",
        )
        entries = union_by_name(
            outputs.selectExpr("address", "value as received", "height as last_height"),
            matched_df.selectExpr(
                "address", "value * times as spent", "height as last_height"
            ),
        )
        deltas = scratch.stage(_aggregate_balances(entries.fillna(0)))
        addresses = broadcast_staged_if_small(deltas.select("address"))
        balances = _aggregate_balances(
            union_by_name(transaction.read("balances", among=addresses), deltas.frame)
        )
        transaction.append(credits=credits, debits=debits, balances=balances)


def _aggregate_balances(entries: DataFrame) -> DataFrame:
    return entries.groupBy("address").agg(
        F.expr("sum(received) as received"),
        F.expr("sum(spent) as spent"),
        F.expr("sum(received) - sum(spent) as balance"),
        F.expr("max(last_height) as last_height"),
    )


class UtxoUpdater(BlockStreamJob):
    """Inserts new outputs into ``unspent`` and deletes the spent ones.

    ``named`` stores every outpoint referenced by an input, so an output stays spent even if it
    arrives after the input that spends it or arrives again under a duplicate txid.
    """

    tables = BlockStreamJob.tables | {
        "named": Table(_OUTPOINTS_SCHEMA, indexed=("tx_hash",)),
        "unspent": Table(
            schemas.columns(
                _OUTPOINTS_SCHEMA,
                height="long",
                tx_pos="integer",
                value="long",
                address="string",
            ),
            key=tuple(OUTPOINT),
            indexed=("tx_hash",),
        ),
    }

    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        outputs = flatten.explode_outputs(blocks.frame).withColumn(
            "address", F.array_min("addresses")
        )
        inputs = flatten.inputs(blocks.frame, Rules.FOLLOW)
        spent_outpoints = spends.select_referenced_outpoints(inputs).where("index >= 0")
        lookup_keys = broadcast_if_small(
            outputs.select(*OUTPOINT), blocks.measures["outputs"]
        )
        existing_dfs = [
            transaction.read(name, among=lookup_keys) for name in ("unspent", "named")
        ]
        combined_df = union_by_name(outputs, spent_outpoints, *existing_dfs)
        changes = combined_df.groupBy(*OUTPOINT).agg(
            F.expr("min(struct(height, tx_pos, value, address)) as first"),
            F.expr("any(height is null) as deleted"),
        )
        transaction.append(
            named=spent_outpoints, unspent=changes.select("*", "first.*")
        )


def stream_account_balances(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Stream the feed, with restarts, and return the balance of every address."""
    store = create_store(spark, "balances")
    replay_feed(BalanceUpdater(store), Dataset(spark, data_dir)["feed"], num_chunks)
    return store.read("balances")


def stream_utxo_set(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Stream the feed, with restarts, and return the unspent outputs."""
    store = create_store(spark, "unspent")
    replay_feed(UtxoUpdater(store), Dataset(spark, data_dir)["feed"], num_chunks)
    return format_for_display(store.read("unspent").drop("tx_pos"))
