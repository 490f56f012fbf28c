"""A directory of named tables, used as input by every job that takes ``(spark, data_dir)``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chainloom import schemas
from chainloom.store.tables import Snapshot, TableStore

# Maps each logical table name to its stored name and schema.
TABLES = {
    "blocks": ("stored_blocks", schemas.BLOCKS),
    "trxs": ("stored_trxs", schemas.TRXS),
    "outputs": ("stored_outputs", schemas.OUTPUTS),
    "inputs": ("stored_inputs", schemas.INPUTS),
    "feed": ("chain_feed", schemas.FEED),
    "block_replies": ("node_blocks", schemas.BLOCK_REPLIES),
    "tx_replies": ("node_txs", schemas.TX_REPLIES),
    "block_files": ("block_files", schemas.BLOCK_FILES),
    "lookups": ("lookups", schemas.LOOKUPS),
    "labels": ("address_labels", schemas.ADDRESS_LABELS),
    "watchlist": ("watchlist", schemas.WATCHLIST),
}


class Dataset:
    """Read tables by name, e.g. ``data["outputs"]``, from ``<data_dir>/<stored name>.parquet``.

    The directory may also be a ledger loaded by this library. Its tables are then all read from
    one snapshot, so reports stay consistent during a concurrent load.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        schema = TABLES[name][1]
        if name in self.ledger.tables:
            return self.ledger.read(name).select(*schema.names)
        return self._spark.read.schema(schema).parquet(self.path(name))

    def highest_block(self) -> int | None:
        """Return the maximum stored height, or ``None`` if there are no blocks."""
        return self["blocks"].selectExpr("max(id)").first()[0]

    def path(self, name: str) -> str:
        return f"{self._folder}/{TABLES[name][0]}.parquet"

    def paths(self, *names: str) -> dict[str, str]:
        return {name: self.path(name) for name in names}

    @cached_property
    def ledger(self) -> Snapshot:
        """The directory's ledger snapshot, which has no tables if the directory is not a ledger."""
        return TableStore(self._spark, self._folder).snapshot()
