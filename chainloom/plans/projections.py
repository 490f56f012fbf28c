"""Preview the table rows derived from the feed's blocks without loading them.

Deliveries are deduplicated by height, keeping the first valid one.
"""

from pyspark.sql import DataFrame, SparkSession

from chainloom import schemas
from chainloom.functions.hashes import reverse_bytes
from chainloom.operators import flatten
from chainloom.operators.display import format_for_display
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.sources.feed import get_first_valid_deliveries


def scan_block_range(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the ``blocks`` rows with heights in ``[start, end)``.

    An omitted bound leaves that side unbounded. If both are omitted, the range defaults to the
    newer half of the chain, excluding the tip because it may still change.
    """
    chain = get_first_valid_deliveries(Dataset(spark, data_dir)["feed"], start, end)
    if start is None and end is None:
        end = chain.tip or 0
        start = end // 2
    return format_for_display(flatten.blocks(chain.between(start, end).blocks()))


def scan_transactions(
    spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return each transaction's height, position and size, optionally within a height range."""
    blocks = get_first_valid_deliveries(
        Dataset(spark, data_dir)["feed"], start, end
    ).blocks()
    return format_for_display(flatten.explode_transactions(blocks, "txid", "size"))


def project_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``blocks`` rows: height, hash, first txid and size."""
    return format_for_display(flatten.blocks(_read_feed_blocks(spark, data_dir)))


def project_trxs_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``trxs`` rows under bulk rules: a coinbase has no non-null inputs; all sizes are 1."""
    return format_for_display(
        flatten.trxs(_read_feed_blocks(spark, data_dir), Rules.BULK).drop("txdata")
    )


def project_trxs_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``trxs`` rows under follow rules: the coinbase is first; actual sizes are kept."""
    return format_for_display(
        flatten.trxs(_read_feed_blocks(spark, data_dir), Rules.FOLLOW).drop("txdata")
    )


def project_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``outputs`` rows, one per output and address."""
    return format_for_display(
        flatten.outputs(_read_feed_blocks(spark, data_dir)), *schemas.OUTPUTS.names
    )


def project_inputs_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``inputs`` rows under bulk rules, excluding null inputs."""
    return format_for_display(
        flatten.inputs(_read_feed_blocks(spark, data_dir), Rules.BULK),
        *schemas.INPUTS.names,
    )


def project_inputs_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``inputs`` rows under follow rules, including null inputs."""
    return format_for_display(
        flatten.inputs(_read_feed_blocks(spark, data_dir), Rules.FOLLOW),
        *schemas.INPUTS.names,
    )


def flag_coinbase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag coinbase transactions under each rule set; the flags agree for valid blocks."""
    transactions = flatten.explode_transactions(
        _read_feed_blocks(spark, data_dir), "txid", "vin"
    )
    flags = {f"coinbase_{rules}": flatten.is_coinbase(rules) for rules in Rules}
    return format_for_display(transactions.withColumns(flags).drop("vin"))


def display_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored txid in both block explorer and raw block file byte order."""
    trxs = Dataset(spark, data_dir)["trxs"].withColumn(
        "file_order", reverse_bytes("hash")
    )
    return format_for_display(trxs, "block_id", "hash as display_order", "file_order")


def _read_feed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_valid_deliveries(Dataset(spark, data_dir)["feed"]).blocks()
