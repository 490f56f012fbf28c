"""Prefetch the stored outputs for a whole backlog of blocks to avoid a scan on every cycle."""

from typing import Self

from pyspark.sql import DataFrame

from chainloom.operators import flatten, spends
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join
from chainloom.plans.ingest import get_increment
from chainloom.store.pruning import prune_by_keys
from chainloom.store.scratch import Scratch, StagedTable, stage
from chainloom.store.tables import Snapshot


class BacklogOutputs:
    """Cache of stored outputs for the transactions that ``ready_blocks`` spend from or duplicate.

    The cache is populated and retained only within a ``with`` block, which should span many cycles.
    """

    def __init__(self):
        self._is_open = False
        self._source: Snapshot | None = None
        self._found: StagedTable | None = None

    def search_once(self, snapshot: Snapshot) -> None:
        """Prefetch the outputs for all ready blocks, unless a result is already cached."""
        if not self._is_open or self._found:
            return
        txs = flatten.explode_transactions(snapshot.read("ready_blocks"), "txid", "vin")
        txids = txs.selectExpr("explode(array_append(vin.prev_txid, txid)) as tx_hash")
        with Scratch(snapshot.spark) as scratch:
            hashes = scratch.stage(txids.distinct())
            outputs = prune_by_keys(
                snapshot.read("outputs"), "tx_hash", hashes.frame, hashes.rows
            )
            self._found = stage(
                semi_join(spends.complete(outputs), hashes.frame, hashes.rows)
            )
        self._source = snapshot

    def candidates(self, snapshot: Snapshot, latest_load: str) -> DataFrame | None:
        """Return all stored outputs that may be relevant to ``ready_blocks`` up to ``latest_load``.

        Return ``None`` if the cache does not cover those blocks or outputs were since rewritten.
        """
        if not self._found or not snapshot.only_grew_since(self._source, "outputs"):
            return None
        if latest_load not in [
            load.name for load in self._source.tables["ready_blocks"].loads
        ]:
            return None
        return union_by_name(
            self._found.frame, get_increment(snapshot, self._source, "outputs").new
        )

    def discard(self) -> None:
        """Clear the cache so that the next backlog triggers a new prefetch."""
        if self._found:
            self._found.discard()
        self._source = self._found = None

    def __enter__(self) -> Self:
        self._is_open = True
        return self

    def __exit__(self, *error) -> None:
        self._is_open = False
        self.discard()
