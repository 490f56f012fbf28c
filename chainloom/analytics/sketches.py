"""Sketch-based approximations: distinct counts, quantiles, heavy hitters and Bloom filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.analytics.activity import payments_by_period, get_tx_periods
from chainloom.functions.heights import weeks_covering
from chainloom.operators.coins import aggregate_coins
from chainloom.operators.skew import attach
from chainloom.plans.workspace import publish_result
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize

# 2^14 HyperLogLog registers: a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the coin count divided by this value.
QUANTILE_ACCURACY = 2000

HEAVY_HITTER_MIN_SHARE = 0.0025
# Keeps the estimation error below 0.025% of the total row count, regardless of row order.
HEAVY_HITTER_COUNTERS = 10_000

# Each Bloom filter has a power-of-two number of 64-bit words; an address sets bits in one word.
# These settings give a false positive rate of about 0.1%.
BLOOM_BITS_PER_ADDRESS = 24
BLOOM_NUM_HASHES = 7
_MAX_BLOOM_SCALE = 40


def address_sketches(payments: DataFrame) -> DataFrame:
    """Compute each period's exact ``row_count`` and mergeable HLL ``sketch`` of paid addresses."""
    sketch = F.hll_sketch_agg(F.xxhash64("address"), SKETCH_PRECISION).alias("sketch")
    return payments.groupBy("period").agg(F.expr("count(*) as row_count"), sketch)


def estimate_daily_and_weekly_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses per period and per trailing week using only the sketches."""
    return (
        sketches.withColumn("week_end", F.explode(weeks_covering("period")))
        .selectExpr("*", "period = week_end as last_day")
        .groupBy("week_end")
        .agg(
            F.expr("max(row_count) filter (where last_day) as row_count"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) filter (where last_day) as addresses"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as week_addresses"),
        )
        .where("row_count is not null")
        .withColumnRenamed("week_end", "period")
    )


def estimate_value_quantiles(coins: DataFrame, trxs: DataFrame) -> DataFrame:
    """Count the coins in each period and estimate the ``QUANTILES`` of their values."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        attach(coins, get_tx_periods(trxs), "tx_hash")
        .groupBy("period")
        .agg(F.expr("count(*) as coins"), estimates.alias("values"))
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("values")
    )


def find_heavy_hitters(
    outputs: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find addresses estimated to have at least ``min_share`` of the output rows, in one pass."""
    top_k = F.expr(
        f"approx_top_k(address, {int(2 / min_share)}, {HEAVY_HITTER_COUNTERS}) as top"
    )
    return (
        outputs.where("address is not null")
        .agg(top_k, F.expr("count(*) as total_rows"))
        .selectExpr("inline(top) as (address, estimated_rows)", "total_rows")
        .where(f"estimated_rows >= {min_share} * total_rows")
    )


def period_filters(payments: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of each period's addresses, with one row per non-zero word.

    Each filter has 2^``scale`` words, sized to its period's address cardinality. Words are built
    with a bitwise OR aggregation, so even a very large period is distributed across tasks.
    """
    hashed = materialize(
        payments.select("period", F.xxhash64("address").alias("digest"))
    )
    num_bits = f"hll_sketch_estimate(hll_sketch_agg(digest)) * {BLOOM_BITS_PER_ADDRESS}"
    num_words = f"greatest({num_bits} / 64, 1)"
    scales = hashed.groupBy("period").agg(
        F.expr(f"cast(ceil(log2({num_words})) as int) as scale")
    )
    return (
        attach(hashed, scales, "period")
        .groupBy("period", "scale", _bloom_word_index())
        .agg(F.bit_or(_bloom_bit_mask()).alias("bits"))
    )


def find_candidate_periods(bloom_filters: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find the periods in which each ``address`` may have been paid, with no false negatives.

    Each address probes one word per possible filter size, which makes this an equi-join.
    """
    probes = (
        addresses.where("address is not null")
        .select("address", F.xxhash64("address").alias("digest"))
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {_MAX_BLOOM_SCALE})) as scale")
        .select(
            "address", "scale", _bloom_word_index(), _bloom_bit_mask().alias("wanted")
        )
    )
    matches = bloom_filters.join(probes, ["scale", "word"]).where(
        "bits & wanted = wanted"
    )
    return matches.select("address", "period").distinct()


def _bloom_word_index() -> Column:
    return F.expr("pmod(digest, shiftleft(1L, scale)) as word")


def _bloom_bit_mask() -> Column:
    bit_offsets = [
        f"int(shiftright(xxhash64(digest), {6 * i}) & 63)"
        for i in range(BLOOM_NUM_HASHES)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))


def approx_active_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an HLL sketch per period and estimate the distinct addresses paid per day and week."""
    data = Dataset(spark, data_dir)
    sketches = address_sketches(payments_by_period(data["outputs"], data["trxs"]))
    return estimate_daily_and_weekly_addresses(
        publish_result("address_sketches", sketches, target)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment value quantiles for each period."""
    data = Dataset(spark, data_dir)
    return estimate_value_quantiles(aggregate_coins(data["outputs"]), data["trxs"])


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heavy-hitter addresses with their estimated output row counts."""
    return find_heavy_hitters(Dataset(spark, data_dir)["outputs"])


def address_period_filters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter per period and return candidate periods for each watchlist address."""
    data = Dataset(spark, data_dir)
    bloom_filters = period_filters(payments_by_period(data["outputs"], data["trxs"]))
    return find_candidate_periods(
        publish_result("period_filters", bloom_filters, target), data["watchlist"]
    )
