"""Parse raw node replies containing JSON block summaries and JSON transactions.

A reply is *readable* if its body is exactly one complete JSON object in which every expected field
has the correct type and is within range. Other fields are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from chainloom import schemas
from chainloom.functions.hashes import HEX_HASH_PATTERN
from chainloom.functions.soundness import MAX_POSITION, MAX_VALUE

# Text fields are declared as variants: a string field would accept numbers and objects as well.
SUMMARY_BODY_SCHEMA = "hash: variant, size: int, tx: array<variant>"
TRANSACTION_BODY_SCHEMA = """
    block_hash: variant, txid: variant, size: int,
    vin: array<struct<prev_txid: variant, prev_index: bigint>>,
    vout: array<struct<value: bigint, addresses: array<variant>>>"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

SUMMARY_SCHEMA = schemas.columns(
    height="long",
    hash="binary",
    size="integer",
    txids=ArrayType(BinaryType()),
    fetched_at="timestamp",
)
TRANSACTION_SCHEMA = schemas.columns(
    schemas.TRANSACTION, block_hash="binary", fetched_at="timestamp"
)


def parse_summaries(block_replies: DataFrame) -> DataFrame:
    """Parse block replies, adding the ``SUMMARY_SCHEMA`` columns and a ``readable`` flag."""
    parsed_df = _with_parsed_reply(block_replies, SUMMARY_BODY_SCHEMA).selectExpr(
        *block_replies.columns,
        f"{_variant_to_hash('reply.hash')} as hash",
        "reply.size",
        f"transform(reply.tx, txid -> {_variant_to_hash('txid')}) as txids",
    )
    is_readable = """
        hash is not null and size > 0
        and array_size(txids) > 0 and forall(txids, txid -> txid is not null)"""
    return parsed_df.withColumn("readable", F.expr(f"coalesce({is_readable}, false)"))


def parse_transactions(tx_replies: DataFrame) -> DataFrame:
    """Parse transaction replies, adding ``TRANSACTION_SCHEMA`` columns and a ``readable`` flag."""
    addresses = f"transform(o.addresses, address -> {_variant_to_string('address')})"
    parsed_df = _with_parsed_reply(tx_replies, TRANSACTION_BODY_SCHEMA).selectExpr(
        *tx_replies.columns,
        f"{_variant_to_hash('reply.block_hash')} as block_hash",
        f"{_variant_to_hash('reply.txid')} as txid",
        "reply.size",
        f"""transform(reply.vin, i ->
            struct({_variant_to_hash("i.prev_txid")} as prev_txid, i.prev_index as prev_index)) as vin""",
        f"transform(reply.vout, o -> struct(o.value as value, {addresses} as addresses)) as vout",
    )
    is_readable = f"""
        block_hash is not null and txid is not null and size > 0
        and forall(vin, i -> i.prev_txid is not null and i.prev_index between 0 and {MAX_POSITION})
        and forall(vout, o ->
            o.value between 0 and {MAX_VALUE} and forall(o.addresses, a -> a is not null))"""
    return parsed_df.withColumn("readable", F.expr(f"coalesce({is_readable}, false)"))


def deduplicate_summaries(parsed_df: DataFrame) -> DataFrame:
    """Return the first readable summary for each height."""
    return _first_readable_per_key(parsed_df, ["height"], SUMMARY_SCHEMA.names)


def deduplicate_transactions(parsed_df: DataFrame) -> DataFrame:
    """Return the first readable reply for each ``(block_hash, txid)`` pair."""
    return _first_readable_per_key(
        parsed_df, ["block_hash", "txid"], TRANSACTION_SCHEMA.names
    )


def _first_readable_per_key(
    parsed_df: DataFrame, key: list[str], columns: list[str]
) -> DataFrame:
    payload = F.struct(*[name for name in columns if name not in key])
    first_payload = F.min_by(payload, "reply_id").alias("first")
    return (
        parsed_df.where("readable")
        .groupBy(*key)
        .agg(first_payload)
        .select(*key, "first.*")
    )


def _with_parsed_reply(replies: DataFrame, body_schema: str) -> DataFrame:
    """Add the parsed body as ``reply``, which is null unless the body is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the body is parsed as
    the first element of an array whose second element must be a sentinel holding the body's hash.
    Exploding the single result prevents downstream filters from reparsing the body for every field
    they reference.
    """
    wrapped_body = F.expr("""concat('[', body, ',{"_seal":', xxhash64(body), '}]')""")
    items = F.from_json(
        wrapped_body, f"array<struct<{body_schema}, _seal: bigint>>", _STRICT_JSON
    )
    is_single_object = "array_size(items) = 2 and get(items, 1)._seal = xxhash64(body)"
    parsed_df = replies.withColumn("items", F.explode_outer(F.array(items)))
    return parsed_df.withColumn(
        "reply", F.expr(f"if({is_single_object}, get(items, 0), null)")
    )


def _variant_to_string(variant: str) -> str:
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} as string), null)"
    )


def _variant_to_hash(variant: str) -> str:
    return f"if({_variant_to_string(variant)} rlike r'{HEX_HASH_PATTERN}', unhex(cast({variant} as string)), null)"
