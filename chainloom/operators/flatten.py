"""Flatten nested blocks into the ``blocks``, ``trxs``, ``outputs`` and ``inputs`` tables.

None of these transformations shuffle. Rows retain their source ``height`` and ``tx_pos`` alongside
the columns of the target table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hashes import NULL_HASH
from chainloom.functions.scripts import extract_script_addresses, script_kind
from chainloom.rules import Rules

_INPUTS_EXPR_BY_RULES = {
    Rules.BULK: f"filter(vin, i -> i.prev_txid != X'{NULL_HASH.hex()}')",
    Rules.FOLLOW: "vin",
}


def is_coinbase(rules: Rules) -> Column:
    """Return whether a row of ``explode_transactions`` is a coinbase under the given rules."""
    if rules is Rules.BULK:
        return F.expr(f"size({_INPUTS_EXPR_BY_RULES[rules]}) = 0")
    return F.expr("tx_pos = 0")


def explode_transactions(
    blocks_df: DataFrame, *fields: str, block: str = "height"
) -> DataFrame:
    """Return one row per transaction with the ``block`` column, ``tx_pos`` and ``fields``.

    The fields are selected before the explode so that the scan prunes unused nested columns.
    """
    projected_txs = F.arrays_zip(*[F.col(f"txs.{field}") for field in fields])
    exploded = blocks_df.select(
        block, F.posexplode(projected_txs).alias("tx_pos", "tx")
    )
    return exploded.select(block, "tx_pos", "tx.*")


def blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.selectExpr(
        "height as id", "hash", "txs.txid[0] as coinbase", "size as blksize"
    )


def trxs(blocks_df: DataFrame, rules: Rules) -> DataFrame:
    return explode_transactions(blocks_df, "txid", "size", "vin", "vout").select(
        F.expr("height as block_id"),
        "tx_pos",
        F.expr("txid as hash"),
        F.expr(f"size({_INPUTS_EXPR_BY_RULES[rules]}) as ins"),
        F.expr("size(vout) as outs"),
        F.expr("1 as txsize" if rules is Rules.BULK else "size as txsize"),
        is_coinbase(rules).alias("coinbase"),
        F.expr("cast(null as decimal(13, 0)) as txdata"),
    )


def explode_outputs(blocks_df: DataFrame, block: str = "height") -> DataFrame:
    """Return one row per output, with its ``addresses`` array.

    Blocks decoded from raw files contain scripts instead of addresses. For these, ``addresses``
    and ``script_kind`` are derived from the output script.
    """
    outputs_df = (
        explode_transactions(blocks_df, "txid", "vout", block=block)
        .selectExpr(
            block, "tx_pos", "txid as tx_hash", "posexplode(vout) as (index, output)"
        )
        .select(block, "tx_pos", "tx_hash", "index", "output.*")
    )
    if "addresses" in outputs_df.columns:
        return outputs_df
    classified = outputs_df.withColumn("script_kind", script_kind("script"))
    return classified.withColumn(
        "addresses", extract_script_addresses("script", "script_kind")
    )


def outputs(blocks_df: DataFrame) -> DataFrame:
    """Return one row per output and non-null address, each with the output's full value."""
    # A plain explode would check each array's size first, encoding every address twice.
    exploded = explode_outputs(blocks_df).selectExpr(
        "height",
        "tx_pos",
        "value",
        "index",
        "explode_outer(addresses) as address",
        "tx_hash",
    )
    return exploded.where("address is not null")


def inputs(blocks_df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per recorded input, wrapping ``in_index`` to a signed 32-bit integer."""
    explode_expr = f"posexplode({_INPUTS_EXPR_BY_RULES[rules]}) as (index, input)"
    return (
        explode_transactions(blocks_df, "txid", "vin")
        .selectExpr("height", "tx_pos", "txid", explode_expr)
        .selectExpr(
            "height",
            "tx_pos",
            "txid as tx_hash",
            "index",
            "input.prev_txid as in_hash",
            "cast(shiftright(shiftleft(input.prev_index, 32), 32) as int) as in_index",
        )
    )


def tables(blocks_df: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """Flatten nested blocks into rows for the four loaded tables, keyed by table name."""
    return {
        "blocks": blocks(blocks_df),
        "trxs": trxs(blocks_df, rules),
        "outputs": outputs(blocks_df),
        "inputs": inputs(blocks_df, rules),
    }
