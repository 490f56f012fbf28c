"""Batch lookup jobs for the requests in a data directory's ``lookups`` table."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.operators import lookups
from chainloom.operators.display import format_for_display
from chainloom.sources.dataset import Dataset


def lookup_outpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address and value of each requested output."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        lookups.lookup_outpoints(data["lookups"], data["outputs"])
    )


def lookup_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``trxs``, ``outputs`` and ``inputs`` rows for each requested txid."""
    data = Dataset(spark, data_dir)
    tables = data["trxs"], data["outputs"], data["inputs"]
    return format_for_display(lookups.lookup_transactions(data["lookups"], *tables))


def lookup_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs that spend each requested output or transaction."""
    data = Dataset(spark, data_dir)
    return format_for_display(lookups.spenders(data["lookups"], data["inputs"]))


def lookup_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipts and spends for the requested addresses."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        lookups.lookup_address_entries(data["lookups"], data["outputs"], data["inputs"])
    )
