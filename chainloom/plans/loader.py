"""Bulk load a chain idempotently, committing in batches to limit the work lost on failure."""

import logging
from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.heights import BLOCKS_PER_CHUNK, height_to_chunk
from chainloom.ledger import Ledger, get_snapshot_rules
from chainloom.operators import flatten
from chainloom.operators.skew import attach
from chainloom.plans.ingest import update_derived_tables
from chainloom.sources.chain import Chain
from chainloom.store.tables import ConstraintError, Snapshot, Transaction, row_count

log = logging.getLogger(__name__)

CHUNKS_PER_COMMIT = 2000
# SQLSTATE classes for data exceptions, constraint violations and errors raised by expressions.
_DATA_ERROR_STATES = ("22", "23", "P0")


class LoadError(RuntimeError):
    """Some chunks failed to load. Successful writes are committed; rerun the load to retry."""

    def __init__(self, failures: dict[int, Exception]):
        start_heights = [chunk * BLOCKS_PER_CHUNK for chunk in failures]
        super().__init__(f"the chunks that start at heights {start_heights} failed")
        self.failures = failures


def load_chain(
    ledger: Ledger, chain: Chain, chunks_per_commit: int = CHUNKS_PER_COMMIT
) -> None:
    """Append the chain's blocks at heights missing from the ledger, along with their spends.

    Pending work is derived solely from the ledger and the chain, so the same call handles initial
    loads, backfills and retries. Each batch of chunks shares its Spark jobs and is committed
    atomically; a block is in all five tables or in none. Valid chunks are committed regardless of
    how many are invalid. A cluster failure stops the load after committing what was written.
    """
    pending_chain = chain.absent_from(ledger.read("blocks"))
    failures: dict[int, Exception] = {}
    for block_counts in _iter_commit_batches(pending_chain, chunks_per_commit):
        with ledger.transaction() as transaction:
            before = transaction.mark()
            batch_failures = _write_chunks(transaction, pending_chain, block_counts)
            expected_count = sum(
                count
                for chunk, count in block_counts.items()
                if chunk not in batch_failures
            )
            written_count = row_count(transaction.loads_since(before, "blocks"))
            if written_count != expected_count:
                raise ConstraintError(
                    f"the source gave {written_count} blocks for {expected_count} heights"
                )
            if written_count:
                update_derived_tables(transaction, before)
        log.info("committed %d blocks to %s", written_count, ledger.path)
        failures |= batch_failures
        if not all(map(_is_data_error, batch_failures.values())):
            break
    if failures:
        raise LoadError(failures) from next(iter(failures.values()))


def rows_per_block(snapshot: Snapshot) -> DataFrame:
    """Return each block with the ``load`` that stored it and its transactions' row counts."""
    output_rows = snapshot.read("outputs").selectExpr(
        "tx_hash", "1 as output_rows", "0 as spent_rows"
    )
    counts_by_hash = (
        output_rows.union(snapshot.read("spent").selectExpr("tx_hash", "0", "1"))
        .groupBy("tx_hash")
        .agg(
            F.expr("sum(output_rows) as output_rows"),
            F.expr("sum(spent_rows) as spent_rows"),
        )
    )
    block_txs = (
        snapshot.read("trxs")
        .groupBy(F.expr("block_id as id"), F.expr("hash as tx_hash"))
        .agg(F.expr("count(*) as trxs_rows"))
    )
    count_columns = ["trxs_rows", "output_rows", "spent_rows"]
    counts_by_block = (
        attach(block_txs, counts_by_hash, "tx_hash", how="left")
        .groupBy("id")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return (
        snapshot.scan("blocks")
        .join(counts_by_block, "id", "left")
        .fillna(0, count_columns)
    )


def _iter_commit_batches(
    pending_chain: Chain, batch_size: int
) -> Iterator[dict[int, int]]:
    """Yield block counts by chunk in height order, at most ``batch_size`` chunks at a time."""
    while True:
        chunks = pending_chain.index.groupBy(
            height_to_chunk("height").alias("chunk")
        ).count()
        batch = dict(chunks.orderBy("chunk").take(batch_size))
        if batch:
            yield batch
        if len(batch) < batch_size:
            return
        pending_chain = pending_chain.between(start=(max(batch) + 1) * BLOCKS_PER_CHUNK)


def _write_chunks(
    transaction: Transaction, pending_chain: Chain, block_counts: dict[int, int]
) -> dict[int, Exception]:
    """Write all chunks in one batch, bisecting on data errors to isolate the invalid chunks."""
    failures: dict[int, Exception] = {}
    pending_batches = [list(block_counts)]
    while pending_batches:
        batch = pending_batches.pop()
        subchain = pending_chain.between(
            batch[0] * BLOCKS_PER_CHUNK, (batch[-1] + 1) * BLOCKS_PER_CHUNK
        )
        subchain = replace(subchain, length=sum(block_counts[chunk] for chunk in batch))
        try:
            transaction.append(
                **flatten.tables(subchain.blocks(), get_snapshot_rules(transaction))
            )
        except Exception as error:
            log.warning(
                "writing chunks %d to %d failed: %s", batch[0], batch[-1], error
            )
            if not _is_data_error(error):
                return failures | {
                    chunk: error for chunk in block_counts if chunk >= batch[0]
                }
            if midpoint := len(batch) // 2:
                pending_batches += [batch[midpoint:], batch[:midpoint]]
            else:
                failures[batch[0]] = error
    return failures


def _is_data_error(error: Exception) -> bool:
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(_DATA_ERROR_STATES)
    return isinstance(error, ConstraintError)
