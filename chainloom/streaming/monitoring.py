"""Streaming monitors for a block feed: watchlist payments, forks and hourly health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.functions.soundness import is_valid_delivery
from chainloom.operators import flatten, gaps
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach, broadcast_staged_if_small
from chainloom.plans.workspace import create_store
from chainloom.sources import feed
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch, StagedTable
from chainloom.store.tables import Table, TableStore, Transaction
from chainloom.streaming.job import AggregatingStreamJob, BlockStreamJob, StreamJob
from chainloom.streaming.landing import REPLAY_PARTS, replay_feed


class WatchlistMonitor(BlockStreamJob):
    """Appends one row to ``alerts`` per transaction and watchlisted recipient address."""

    tables = BlockStreamJob.tables | {
        "alerts": Table(
            schemas.columns(
                height="long",
                tx_pos="integer",
                address="string",
                tx_hash="binary",
                output_count="long",
                amount="long",
                flagged="boolean",
            )
        )
    }

    def __init__(self, store: TableStore, watchlist: DataFrame):
        super().__init__(store)
        flagged = F.expr("any(reason <=> 'flagged') as flagged")
        self._watched = watchlist.groupBy("address").agg(flagged)

    def apply_blocks(
        self, transaction: Transaction, blocks: StagedTable, scratch: Scratch
    ) -> None:
        alerts_df = (
            flatten.explode_outputs(blocks.frame)
            .withColumn("address", F.explode(F.array_distinct("addresses")))
            .transform(attach, self._watched, "address")
            .groupBy("height", "tx_pos", "tx_hash", "address", "flagged")
            .agg(F.expr("count(*) as output_count"), F.expr("sum(value) as amount"))
        )
        transaction.append(alerts=alerts_df)


class ForkMonitor(StreamJob):
    """Upserts into ``alerts`` each block that conflicts with the canonical block at its height.

    The canonical block is the stored one, falling back to the first delivered, which is recorded
    in ``first_seen``. Only conflicting blocks are counted, and the counts are persisted in
    ``alerts``, so the stream holds no in-memory state.
    """

    tables = {
        "first_seen": Table(schemas.columns(id="long", hash="binary")),
        "alerts": Table(
            schemas.columns(
                height="long",
                rival_hash="binary",
                kept_hash="binary",
                was_stored="boolean",
                first_arrival_id="long",
                deliveries="long",
            ),
            key=("height", "rival_hash"),
        ),
    }

    def __init__(self, store: TableStore, stored_blocks_df: DataFrame):
        super().__init__(store)
        self._stored = stored_blocks_df.selectExpr("id", "hash", "true as was_stored")

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        valid_df = feed.sound(batch_df).selectExpr(
            "height",
            "hash as rival_hash",
            "arrival_id as first_arrival_id",
            "1L as deliveries",
        )
        deliveries = scratch.stage(_count_deliveries(valid_df))
        known_df = self._stored.union(
            transaction.read("first_seen").selectExpr("*", "false")
        )
        known_df = semi_join(
            known_df, deliveries.frame.selectExpr("height as id"), deliveries.rows
        )
        first_seen_df = (
            gaps.absent(deliveries.frame, known_df)
            .groupBy(F.expr("height as id"))
            .agg(F.expr("min_by(rival_hash, first_arrival_id) as hash"))
        )
        canonical_df = known_df.union(first_seen_df.selectExpr("*", "false"))
        joined_df = attach(
            deliveries.frame,
            canonical_df.toDF("height", "kept_hash", "was_stored"),
            "height",
        )
        existing_df = transaction.read(
            "alerts",
            broadcast_staged_if_small(deliveries.select("height", "rival_hash")),
        )
        alerts_df = _count_deliveries(
            union_by_name(existing_df, joined_df.where("rival_hash != kept_hash"))
        )
        transaction.append(first_seen=first_seen_df, alerts=alerts_df)


def _count_deliveries(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop("first_arrival_id", "deliveries").columns).agg(
        F.expr("min(first_arrival_id) as first_arrival_id"),
        F.expr("sum(deliveries) as deliveries"),
    )


class HealthMonitor(AggregatingStreamJob):
    """Aggregates feed metrics per UTC hour of ``sent_at`` and updates them when late data arrives.

    Distinct heights are counted exactly with bitmaps. There is one Spark state row, and one row in
    ``hour_parts``, per hour and non-empty bucket of 32,768 heights.
    """

    tables = {
        "hour_parts": Table(
            schemas.columns(
                hour_start="timestamp",
                span="long",
                deliveries="long",
                unsound="long",
                heights="long",
                tx_count="long",
                bytes_total="long",
                max_height="long",
            ),
            key=("hour_start", "span"),
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        height_bitmap = (
            "bitmap_construct_agg(if(sound, bitmap_bit_position(height + 1), null))"
        )
        return (
            stream_df.withColumn("sound", is_valid_delivery())
            .withColumn("span", F.expr("bitmap_bucket_number(height + 1)"))
            .groupBy(F.window("sent_at", "1 hour"), "span")
            .agg(
                F.expr("count(*) as deliveries"),
                F.expr("count_if(not sound) as unsound"),
                F.expr(f"bitmap_count({height_bitmap}) as heights"),
                F.expr("sum(if(sound, size(txs), 0)) as tx_count"),
                F.expr("sum(if(sound, size, 0)) as bytes_total"),
                F.expr("max(if(sound, height, null)) as max_height"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def apply(
        self, transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        transaction.append(hour_parts=batch_df)

    def hours(self) -> DataFrame:
        """Return the current metrics, one row per hour."""
        sum_columns = ["deliveries", "unsound", "heights", "tx_count", "bytes_total"]
        aggregations = [*map(F.sum, sum_columns), F.max("max_height")]
        hourly_df = (
            self.store.read("hour_parts").groupBy("hour_start").agg(*aggregations)
        )
        return hourly_df.toDF("hour_start", *sum_columns, "max_height")


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, num_parts: int = REPLAY_PARTS
) -> DataFrame:
    """Replay the feed and return one alert per transaction and watchlisted recipient address."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "watchlist-alerts")
    replay_feed(
        WatchlistMonitor(store, dataset["watchlist"]), dataset["feed"], num_parts
    )
    return format_for_display(store.read("alerts"))


def stream_fork_alerts(
    spark: SparkSession, data_dir: str, num_parts: int = REPLAY_PARTS
) -> DataFrame:
    """Replay the feed and return one alert per conflicting block, which a loader would ignore."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "fork-alerts")
    replay_feed(ForkMonitor(store, dataset["blocks"]), dataset["feed"], num_parts)
    return format_for_display(store.read("alerts"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, num_parts: int = REPLAY_PARTS
) -> DataFrame:
    """Replay the feed and return hourly delivery, validity, height and transaction metrics."""
    monitor = HealthMonitor(create_store(spark, "feed-health"))
    replay_feed(monitor, Dataset(spark, data_dir)["feed"], num_parts)
    return monitor.hours()
