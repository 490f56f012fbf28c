"""Load a ledger and resolve spends from a stream of decoded blocks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.ledger import Ledger, compute_control_totals
from chainloom.operators import flatten, gaps
from chainloom.operators.display import format_for_display
from chainloom.operators.spends import Increment
from chainloom.plans import ingest
from chainloom.plans.workspace import (
    create_empty_ledger,
    create_imported_ledger,
    create_store,
)
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch, StagedTable
from chainloom.store.tables import Table, Transaction
from chainloom.streaming.job import BlockStreamJob
from chainloom.streaming.landing import REPLAY_PARTS, replay_feed

log = logging.getLogger(__name__)

_POSITIONED_INPUTS_SCHEMA = schemas.columns(
    schemas.INPUTS, height="long", tx_pos="integer"
)


class LedgerLoader(BlockStreamJob):
    """Appends blocks at missing heights to all five ledger tables, using the ledger's rules.

    After every batch, the SQL views are refreshed to the new commit. The number of missing heights
    is logged and saved in the store's ``backlog`` property.
    """

    store: Ledger

    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        ingest.append_blocks(transaction, blocks.frame)

    def apply(
        self, transaction: Transaction, batch: DataFrame, scratch: Scratch
    ) -> None:
        super().apply(transaction, batch, scratch)
        transaction.properties["backlog"] = backlog = gaps.count_missing_heights(
            transaction.read("blocks")
        )
        log.info("%d heights below the highest stored one are missing", backlog)

    def after_commit(self) -> None:
        super().after_commit()
        self.store.register_views()


class SpendResolver(BlockStreamJob):
    """Appends each streamed input to ``spent`` as soon as the output it references is available.

    Unresolved inputs stay in ``pending``. The store may be seeded with ``blocks`` and ``outputs``.
    """

    tables = BlockStreamJob.tables | {
        "blocks": Table(schemas.BLOCKS),
        "outputs": Table(schemas.OUTPUTS, indexed=("tx_hash",)),
        "pending": Table(_POSITIONED_INPUTS_SCHEMA),
        "spent": Table(
            schemas.columns(_POSITIONED_INPUTS_SCHEMA, address="string", value="long")
        ),
    }

    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        new_outputs = flatten.outputs(blocks.frame)
        new_inputs = flatten.inputs(blocks.frame, Rules.FOLLOW)
        ingest.resolve_inputs(
            transaction,
            Increment(
                transaction.read("outputs"), new_outputs, blocks.measures["credits"]
            ),
            Increment(
                transaction.read("pending"), new_inputs, blocks.measures["inputs"]
            ),
        )
        transaction.append(outputs=new_outputs)


def stream_follow_chain(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Stream the feed into an empty ledger, with restarts, and return its control totals."""
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    replay_feed(LedgerLoader(ledger), Dataset(spark, data_dir)["feed"], num_chunks)
    return compute_control_totals(ledger.views())


def stream_backfill_gaps(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Backfill missing blocks from the streamed feed and return every block with its arrival ID."""
    ledger = create_imported_ledger(spark, data_dir, Rules.FOLLOW, with_spent=False)
    replay_feed(LedgerLoader(ledger), Dataset(spark, data_dir)["feed"], num_chunks)
    snapshot = ledger.snapshot()
    arrivals = snapshot.read("arrivals").withColumnRenamed("height", "id")
    tx_counts = snapshot.read("trxs").groupBy(F.expr("block_id as id")).count()
    return format_for_display(
        snapshot.read("blocks")
        .join(arrivals, "id", "left")
        .join(tx_counts, "id", "left"),
        *schemas.BLOCKS.names,
        "arrival_id",
        "coalesce(count, 0) as trxs_rows",
    )


def stream_resolve_spent(
    spark: SparkSession, data_dir: str, num_chunks: int = REPLAY_PARTS
) -> DataFrame:
    """Resolve the inputs of streamed blocks against all stored and streamed outputs."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "resolved-spends")
    with store.transaction() as transaction:
        transaction.create(**SpendResolver.tables)
    ingest.import_tables(store, dataset.paths("blocks", "outputs"))
    replay_feed(SpendResolver(store), dataset["feed"], num_chunks)
    return format_for_display(
        store.read("spent"), "height", "tx_pos", "index", "tx_hash", "address", "value"
    )
