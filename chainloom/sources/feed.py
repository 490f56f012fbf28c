"""Read a feed of decoded blocks whose deliveries may be late, duplicate, conflicting or corrupt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from chainloom import schemas
from chainloom.functions.heights import in_range
from chainloom.functions.soundness import get_violated_rules, is_valid_delivery
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach
from chainloom.sources.chain import Chain
from chainloom.store.pruning import prune_by_keys
from chainloom.store.scratch import materialize, stage

REJECTED_SCHEMA = schemas.columns(schemas.FEED, rules=ArrayType(StringType()))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(path)


def sound(feed: DataFrame) -> DataFrame:
    return feed.where(is_valid_delivery())


def unsound(feed: DataFrame) -> DataFrame:
    """Return invalid deliveries, with the validation rules they violate in a ``rules`` column."""
    return feed.where(~is_valid_delivery()).withColumn("rules", get_violated_rules())


def get_first_valid_deliveries(
    feed: DataFrame, start: int | None = None, end: int | None = None
) -> Chain:
    """Return the first valid delivery for each height in ``[start, end)``."""
    return _deduplicate_by_height(feed.where(in_range("height", start, end)), "min")


def get_latest_valid_deliveries(feed: DataFrame) -> Chain:
    """Return the latest valid delivery for each height, i.e. the source's current chain."""
    return _deduplicate_by_height(feed, "max")


def split_by_validity(feed: DataFrame) -> tuple[Chain, DataFrame]:
    """Return the first valid delivery for each height, and all invalid deliveries.

    The full feed is validated only once. Invalid deliveries are then looked up by ID, so row groups
    that contain none are not read again.
    """
    validated_df = feed.select(
        "height", "arrival_id", is_valid_delivery().alias("sound")
    )
    staged = stage(
        validated_df.groupBy(
            "height", F.expr("if(sound, null, arrival_id) as rejected")
        ).agg(F.expr("min(arrival_id) as arrival_id")),
        tip=F.expr("max(if(rejected is null, height, null))"),
        rejects=F.count("rejected"),
    )
    num_rejected = staged.measures["rejects"]
    index_df = staged.frame.where("rejected is null").drop("rejected")
    rejected_ids = staged.frame.where("rejected is not null").select("arrival_id")
    pruned_df = (
        prune_by_keys(feed, "arrival_id", rejected_ids, num_rejected)
        if num_rejected
        else feed.limit(0)
    )
    chain = Chain(feed, index_df, staged.rows - num_rejected, staged.measures["tip"])
    return chain, semi_join(pruned_df, rejected_ids, num_rejected).withColumn(
        "rules", get_violated_rules()
    )


def _deduplicate_by_height(feed: DataFrame, agg_func: str) -> Chain:
    index_df = (
        sound(feed)
        .groupBy("height")
        .agg(F.expr(f"{agg_func}(arrival_id) as arrival_id"))
    )
    staged = stage(index_df, tip=F.max("height"))
    return Chain(feed, staged.frame, staged.rows, staged.measures["tip"])


def find_rule_violations(feed: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """Return the ``rules`` each delivery violates, given the blocks already in the ledger.

    In addition to the validation rules, ``repeated_height`` is reported if the height is already
    stored or has an earlier valid delivery.
    """
    validated_df = materialize(
        feed.select("arrival_id", "height", get_violated_rules().alias("rules"))
    )
    valid_df = validated_df.where("size(rules) = 0").select("height", "arrival_id")
    stored_df = stored_blocks.selectExpr("id as height", "true as stored")
    height_status_df = (
        union_by_name(valid_df, stored_df)
        .groupBy("height")
        .agg(F.expr("min(arrival_id) as taken_by"), F.expr("any(stored) as stored"))
    )
    return attach(validated_df, height_status_df, "height", how="left").selectExpr(
        "arrival_id",
        "height",
        "if(stored or taken_by < arrival_id, rules || array('repeated_height'), rules) as rules",
    )
