"""Explicit schemas for the ledger tables and all sources. Schema inference is never used.

Hashes are 32 bytes in display order, positions are zero-based and amounts are integer units.
"""

from pyspark.sql.types import ArrayType, StringType, StructType

BLOCKS = (
    StructType()
    .add("id", "long", nullable=False)
    .add("hash", "binary", nullable=False)
    .add("coinbase", "binary", nullable=False)
    .add("blksize", "integer", nullable=False)
)
TRXS = (
    StructType()
    .add("hash", "binary", nullable=False)
    .add("ins", "integer", nullable=False)
    .add("outs", "integer", nullable=False)
    .add("txsize", "integer", nullable=False)
    .add("coinbase", "boolean")
    .add("txdata", "decimal(13,0)")
    .add("block_id", "long")
)
OUTPUTS = (
    StructType()
    .add("value", "decimal(16,0)")
    .add("index", "integer", nullable=False)
    .add("address", "string")
    .add("tx_hash", "binary")
)
INPUTS = (
    StructType()
    .add("tx_hash", "binary", nullable=False)
    .add("index", "integer", nullable=False)
    .add("in_hash", "binary", nullable=False)
    .add("in_index", "integer", nullable=False)
)
SPENT = (
    StructType()
    .add("tx_hash", "binary", nullable=False)
    .add("index", "integer", nullable=False)
    .add("address", "string", nullable=False)
    .add("value", "decimal(16,0)", nullable=False)
)
LEDGER = {
    "blocks": BLOCKS,
    "trxs": TRXS,
    "outputs": OUTPUTS,
    "inputs": INPUTS,
    "spent": SPENT,
}

TX_INPUT = StructType().add("prev_txid", "binary").add("prev_index", "long")
TX_OUTPUT = StructType().add("value", "long").add("addresses", ArrayType(StringType()))
TRANSACTION = (
    StructType()
    .add("txid", "binary")
    .add("size", "integer")
    .add("vin", ArrayType(TX_INPUT))
    .add("vout", ArrayType(TX_OUTPUT))
)
NESTED_BLOCK = (
    StructType()
    .add("height", "long")
    .add("hash", "binary")
    .add("size", "integer")
    .add("txs", ArrayType(TRANSACTION))
)

FEED = StructType(
    [*StructType().add("arrival_id", "long").add("sent_at", "timestamp"), *NESTED_BLOCK]
)
BLOCK_REPLIES = (
    StructType()
    .add("reply_id", "long")
    .add("fetched_at", "timestamp")
    .add("height", "long")
    .add("body", "string")
)
TX_REPLIES = (
    StructType()
    .add("reply_id", "long")
    .add("fetched_at", "timestamp")
    .add("body", "string")
)
BLOCK_FILES = StructType().add("file_no", "long").add("content", "binary")

LOOKUPS = (
    StructType()
    .add("request_id", "long")
    .add("txid", "string")
    .add("out_index", "integer")
    .add("address", "string")
    .add("at_height", "long")
)
ADDRESS_LABELS = StructType().add("address", "string").add("label", "string")
WATCHLIST = StructType().add("address", "string").add("reason", "string")


def columns(base: StructType | None = None, /, **types) -> StructType:
    """Build a schema from the fields of ``base``, if any, plus the given nullable columns."""
    schema = StructType(list(base or []))
    for name, data_type in types.items():
        schema.add(name, data_type)
    return schema
