"""Report how far the stored tables lag behind their sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import gaps
from chainloom.plans.follow import BLOCKS_PER_CYCLE
from chainloom.sources import feed, replies
from chainloom.sources.dataset import Dataset


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the feed's tip, stored block count, resume height and backlog."""
    data = Dataset(spark, data_dir)
    return gaps.status(
        _register_blocks(data), gaps.get_tip_height(feed.sound(data["feed"]))
    )


def source_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum height among the feed's valid deliveries."""
    return feed.sound(Dataset(spark, data_dir)["feed"]).agg(
        F.expr("max(height) as source_tip")
    )


def block_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored blocks by querying the ``blocks`` temp view with Spark SQL."""
    _register_blocks(Dataset(spark, data_dir))
    return spark.sql("SELECT count(*) AS block_count FROM blocks")


def resume_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the height at which a bulk load resumes: the maximum stored height plus one."""
    return gaps.status(Dataset(spark, data_dir)["blocks"], tip=None).select(
        "resume_height"
    )


def missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing heights up to the node's tip."""
    data = Dataset(spark, data_dir)
    return gaps.status(data["blocks"], _get_node_tip(data)).select("missing_count")


def missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all missing heights up to the node's tip."""
    data = Dataset(spark, data_dir)
    return gaps.missing(data["blocks"], _get_node_tip(data))


def next_missing_heights(
    spark: SparkSession, data_dir: str, count: int = BLOCKS_PER_CYCLE
) -> DataFrame:
    """Return the next batch to fetch: the lowest missing heights up to the node's tip."""
    data = Dataset(spark, data_dir)
    status = gaps.read_status(data["blocks"], _get_node_tip(data))
    next_heights = gaps.get_lowest_missing_heights(data["blocks"], status, count)
    return next_heights.withColumn("backlog", F.lit(status.missing_count).cast("long"))


def missing_height_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing height ranges up to the feed's tip, with the feed's coverage of each."""
    data = Dataset(spark, data_dir)
    source_chain = feed.get_first_valid_deliveries(data["feed"])
    return gaps.missing_ranges(data["blocks"], source_chain.index, source_chain.tip)


def _register_blocks(data: Dataset) -> DataFrame:
    blocks = data["blocks"]
    blocks.createOrReplaceTempView("blocks")
    return blocks


def _get_node_tip(data: Dataset) -> int | None:
    return gaps.get_tip_height(
        replies.parse_summaries(data["block_replies"]).where("readable")
    )
