"""Base classes for streaming jobs that commit each micro-batch exactly once across restarts.

Late data is never dropped, so there are no watermarks. Unbounded state, such as the full history
of outputs, is stored in tables rather than in executor memory.
"""

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainloom import schemas
from chainloom.operators import gaps
from chainloom.plans import ingest
from chainloom.plans.compaction import merge_small_loads
from chainloom.session import changed_settings
from chainloom.sources import feed
from chainloom.store.scratch import Scratch, StagedTable
from chainloom.store.tables import Table, TableStore, Transaction, run_concurrently

TRIGGER_SECONDS = 15
STATE_PARTITIONS_SETTING = "spark.chainloom.statePartitions"


class StreamJob(ABC):
    """Applies each micro-batch to a store and records the batch ID in the same commit."""

    tables: ClassVar[dict[str, Table]] = {}

    def __init__(self, store: TableStore):
        self.store = store

    def start(
        self,
        stream: DataFrame,
        every_seconds: float = TRIGGER_SECONDS,
        until_drained: bool = False,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. With ``until_drained``, stop after processing available data."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit_batch)
            .option("checkpointLocation", checkpoint or self._own_checkpoint())
        )
        if until_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        with changed_settings(stream.sparkSession, self.stream_settings()):
            return writer.start()

    def stream_settings(self) -> dict[str, str]:
        """Return SQL settings that override the session configuration for this stream."""
        return {}

    def transform(self, stream: DataFrame) -> DataFrame:
        """Add any streaming transformations that run before ``apply``."""
        return stream

    @abstractmethod
    def apply(
        self, transaction: Transaction, batch: DataFrame, scratch: Scratch
    ) -> None:
        """Process one micro-batch within the given transaction."""

    def after_commit(self) -> None:
        merge_small_loads(self.store)

    def _own_checkpoint(self) -> str:
        """Return a checkpoint path tracked in store properties, so wiping the store resets it."""
        job_name = type(self).__name__
        with self.store.transaction() as transaction:
            checkpoint_name = transaction.properties.setdefault(
                f"checkpoint of {job_name}", f"{job_name}-{transaction.version}"
            )
        return f"{self.store.path}/_checkpoints/{checkpoint_name}"

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.store.spark
        # Track progress per query ID: a new checkpoint resets batch IDs and gets a new query ID.
        batch_key = f"last batch of {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with self.store.transaction() as transaction, Scratch(spark) as scratch:
            if batch_id <= transaction.properties.get(batch_key, -1):
                # Already committed, but Spark's state store only advances if the batch is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                transaction.create(**self.tables)
                self.apply(transaction, batch, scratch)
                transaction.properties[batch_key] = batch_id
        self.after_commit()


class AggregatingStreamJob(StreamJob):
    """A job whose ``transform`` is a stateful aggregation; ``apply`` gets the updated groups."""

    def stream_settings(self) -> dict[str, str]:
        """Override the shuffle partition count with ``spark.chainloom.statePartitions``, if set.

        Each state partition writes a file per batch. The count is fixed once a checkpoint exists.
        """
        conf = self.store.spark.conf
        key = "spark.sql.shuffle.partitions"
        return {key: conf.get(STATE_PARTITIONS_SETTING, conf.get(key))}


class BlockStreamJob(StreamJob):
    """Deduplicates a block feed by height, keeping the first valid delivery even if it is late.

    Invalid deliveries go to ``quarantine``. ``arrivals`` records the accepted delivery for each
    height. Heights already in the store's ``blocks`` table, if it exists, are skipped.
    """

    tables = {
        "arrivals": Table(schemas.columns(height="long", arrival_id="long")),
        "quarantine": ingest.QUARANTINE,
    }

    @abstractmethod
    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        """Process new nested blocks, staged with ``inputs``, ``outputs`` and ``credits`` counts."""

    def apply(
        self, transaction: Transaction, batch: DataFrame, scratch: Scratch
    ) -> None:
        new_df = feed.sound(batch).join(
            transaction.read("arrivals"), "height", "left_anti"
        )
        if "blocks" in transaction.tables:
            new_df = gaps.absent(new_df, transaction.read("blocks"))
        first_delivery = F.expr(
            "min_by(struct(arrival_id, hash, size, txs), arrival_id) as first"
        )
        blocks = scratch.stage(
            new_df.groupBy("height").agg(first_delivery).select("height", "first.*"),
            inputs=F.expr("sum(size(flatten(txs.vin)))"),
            outputs=F.expr("sum(size(flatten(txs.vout)))"),
            credits=F.expr("sum(size(flatten(flatten(txs.vout).addresses)))"),
        )
        rejects = ingest.filter_new_rejects(transaction, feed.unsound(batch))
        jobs = {
            "record": partial(
                transaction.append, arrivals=blocks.frame, quarantine=rejects
            )
        }
        if blocks.rows:
            jobs["apply"] = partial(self.apply_blocks, transaction, blocks, scratch)
        run_concurrently(transaction.spark, jobs)
