"""Serve batches of ledger lookup requests using joins instead of indexes.

The distinct keys of a batch are pushed down to the scans to prune buckets and row groups. The
requests are then broadcast; only very large batches fall back to a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hashes import parse_hash
from chainloom.operators import spends
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import (
    semi_join,
    attach,
    broadcast_if_small,
    broadcast_staged_if_small,
)
from chainloom.operators.spends import OUTPOINT
from chainloom.store.pruning import prune_by_keys
from chainloom.store.scratch import stage


def lookup_outpoints(requests: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each outpoint request's ``status`` and, if found, its minimum (address, value)."""
    request_count = requests.count()
    parsed = _parse_txid_requests(requests, *OUTPOINT).where("index is not null")
    candidates = prune_by_keys(outputs, "tx_hash", parsed, request_count)
    matches = spends.get_min_per_outpoint(
        semi_join(candidates, parsed.select(*OUTPOINT), request_count)
    )
    return attach(parsed, matches, *OUTPOINT, how="left").selectExpr(
        "request_id",
        """case when tx_hash is null then 'malformed'
                when address is null then 'not_found'
                else 'found' end as status""",
        "address",
        "value",
    )


def lookup_transactions(
    requests: DataFrame, trxs: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return the ``trxs``, ``outputs`` and ``inputs`` rows matching each request's txid."""
    request_count = requests.count()
    parsed = _parse_txid_requests(requests, *OUTPOINT).drop("index")
    tx_rows = union_by_name(
        trxs.selectExpr(
            "hash as tx_hash", "'trxs' as table_name", "block_id", "ins", "outs"
        ),
        outputs.selectExpr(
            "tx_hash", "'outputs' as table_name", "index", "address", "value"
        ),
        inputs.selectExpr(
            "tx_hash", "'inputs' as table_name", "index", "in_hash", "in_index"
        ),
    )
    candidates = prune_by_keys(tx_rows, "tx_hash", parsed, request_count)
    return (
        broadcast_if_small(parsed, request_count)
        .join(candidates, "tx_hash")
        .drop("tx_hash")
    )


def spenders(requests: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return the distinct spending inputs per request; a null index matches any output of the txid.

    Each input is keyed by both its output index and null. One equi-join then serves both request
    types, and a request for one output of a large transaction does not fan out to all its spenders.
    """
    request_count = requests.count()
    parsed = _parse_txid_requests(requests, "in_hash", "asked_index")
    candidates = prune_by_keys(inputs, "in_hash", parsed, request_count).selectExpr(
        "* except (in_hash)",
        "in_hash as funder",
        "explode(array(in_index, null)) as offered_index",
    )
    join_condition = F.expr("funder = in_hash and offered_index <=> asked_index")
    matches = candidates.join(broadcast_if_small(parsed, request_count), join_condition)
    return matches.select("request_id", "tx_hash", "index", "in_index").distinct()


def lookup_address_entries(
    requests: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return the received and spent entries for each distinct requested address."""
    request_count = requests.count()
    candidate_outputs = prune_by_keys(outputs, "address", requests, request_count)
    received = stage(
        semi_join(candidate_outputs, requests.select("address"), request_count)
    )
    candidate_inputs = prune_by_keys(
        inputs, "in_hash", spends.with_input_join_keys(received.frame), received.rows
    )
    spent = spends.pairs(broadcast_staged_if_small(received), candidate_inputs)
    return union_by_name(
        received.frame.selectExpr(
            "address", "'received' as direction", *OUTPOINT, "value"
        ),
        spent.selectExpr("address", "'spent' as direction", *OUTPOINT, "value"),
    )


def _parse_txid_requests(
    requests: DataFrame, hash_col: str, index_col: str
) -> DataFrame:
    """Parse the requests with a non-null txid; a malformed txid yields a null hash."""
    return requests.where("txid is not null").select(
        "request_id",
        parse_hash(F.trim("txid")).alias(hash_col),
        F.col("out_index").alias(index_col),
    )
