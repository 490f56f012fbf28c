"""Find occurrences of duplicate fingerprints in a corpus.

With a fingerprint every few words, one Spark row per occurrence would be too expensive. Instead,
tasks pack records into one binary value per bucket for the shuffle, and each bucket is sorted with
NumPy. The bucket count scales with the corpus to keep each bucket at a few megabytes.

Each task first runs a map-side combine. Matches resolved locally send only one representative to
the fingerprint's bucket. This limits skew: even a passage found in a third of all documents
reaches that bucket only about once per task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.frames import iter_blocks, prepare_workers, stage
from chainloom.llm.hashing import mix, argsort_hashes
from chainloom.llm.ragged import (
    Ragged,
    mark_group_starts,
    group_consecutive,
    to_utf8_bytes,
)
from chainloom.store.scratch import StagedTable

RECORDS_PER_BUCKET = 1 << 19
PACKED_SCHEMA = "bucket int, records binary"

# An occurrence's fingerprint consists of its ``tag`` and its bucket ID.
OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<u4"), ("position", "<i4"), ("marked", "?"), ("key", "<i8")]
)

RoutedRecords = tuple[np.ndarray, np.ndarray]


def compute_num_buckets(
    df: DataFrame, n_records: float, bucket_size: int = RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count that fits the records, uses all cores and splits evenly over tasks."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(math.ceil(n_records / bucket_size), n_cores)
    n_tasks = min(min_buckets, _get_shuffle_partitions(df))
    return math.ceil(min_buckets / n_tasks) * n_tasks


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def make_occurrence_records(
    hashes: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> RoutedRecords:
    """Build routing keys and ``OCCURRENCE_DTYPE`` records.

    The 32-bit tags give a false positive rate of about 1 in 10,000.
    """
    routing_keys = mix(hashes)
    return routing_keys, make_records(
        OCCURRENCE_DTYPE, tag=routing_keys >> 32, position=positions, key=keys
    )


def pack_records(
    routing_keys: np.ndarray, records: np.ndarray, n_buckets: int
) -> pa.Table:
    """Partition records by routing key into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    bucket_ids = (routing_keys % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    groups = group_consecutive(order, bucket_ids)
    packed = Ragged(
        records.take(order).view(np.uint8), groups.offsets * records.itemsize
    )
    nonempty_buckets = bucket_ids[groups.firsts].astype(np.int32)
    return pa.table({"bucket": nonempty_buckets, "records": packed.to_binary()})


def unpack_records(bucket: pa.Table, layout: np.dtype) -> np.ndarray:
    return np.concatenate(
        [to_utf8_bytes(chunk).values for chunk in bucket["records"].chunks]
    ).view(layout)


def buffer_records(blocks: Iterable[RoutedRecords]) -> Iterator[RoutedRecords]:
    """Concatenate small blocks of routed records into batches large enough to pack efficiently."""
    buffer, size = [], 0
    for routing_keys, records in blocks:
        buffer.append((routing_keys, records))
        size += len(routing_keys)
        if size >= RECORDS_PER_BUCKET:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer)))


def apply_per_bucket(
    packed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group rows by ``bucket`` and apply ``func`` to each group.

    Buckets are assigned to partitions round-robin, as hash partitioning so few keys causes skew.
    """
    partitioned = packed.repartitionById(
        _get_shuffle_partitions(packed), F.col("bucket")
    )
    return partitioned.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )


def occurs_twice(equals: Ragged) -> np.ndarray:
    """Mark all occurrences of repeated fingerprints, including those from duplicate rows."""
    return equals.spread(equals.lengths > 1)


def occurs_under_two_keys(equals: Ragged) -> np.ndarray:
    """Mark all occurrences of fingerprints that appear under at least two distinct keys."""
    keys = equals.values["key"]
    return equals.spread(equals.sums(keys != equals.spread(keys[equals.firsts])) > 0)


@dataclass(frozen=True)
class FingerprintMatcher:
    """Groups occurrences by fingerprint and marks those that match a predicate.

    ``find`` takes a block's columns and returns a 64-bit routing key and a ``layout`` record per
    occurrence. ``judge`` takes records grouped by fingerprint and returns a boolean mask. It also
    runs on partial groups, so its marks must be final, and any one marked record together with the
    unmarked records must be enough to represent the partial group.
    """

    find: Callable[..., RoutedRecords]
    judge: Callable[[Ragged], np.ndarray]
    layout: np.dtype = OCCURRENCE_DTYPE

    def marked_positions(
        self, df: DataFrame, expected_occurrences: float
    ) -> StagedTable:
        """Stage the sorted marked ``positions`` per owner, with their count as measure ``total``.

        An owner is identified by ``key`` and any fields ``layout`` adds to ``OCCURRENCE_DTYPE``.
        Owners with no marked positions are omitted.
        """
        prepare_workers(df.sparkSession)
        n_buckets = compute_num_buckets(df, expected_occurrences)
        by_fingerprint = df.mapInArrow(partial(self._combine, n_buckets), PACKED_SCHEMA)
        by_owner = apply_per_bucket(
            by_fingerprint, partial(self._compare, n_buckets), PACKED_SCHEMA
        )
        owner_schema = ", ".join(f"{name} long" for name in self._owner)
        positions = apply_per_bucket(
            by_owner, self._list_positions, f"{owner_schema}, positions array<int>"
        )
        return stage(positions, total=F.coalesce(F.sum(F.size("positions")), F.lit(0)))

    @property
    def _owner(self) -> list[str]:
        return [
            "key",
            *(name for name in self.layout.names if name not in OCCURRENCE_DTYPE.names),
        ]

    @property
    def _mark_layout(self) -> np.dtype:
        return np.dtype(
            [(name, self.layout[name]) for name in ("position", *self._owner)]
        )

    def _combine(
        self, n_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for routing_keys, records in buffer_records(
            self.find(*block) for block in iter_blocks(batches)
        ):
            yield from pack_records(
                *self._settle(routing_keys, records), n_buckets
            ).to_batches()

    def _settle(self, routing_keys: np.ndarray, records: np.ndarray) -> RoutedRecords:
        """Mark matches within a batch, reroute them by ``key`` and drop duplicate records."""
        order = argsort_hashes(routing_keys)
        index_groups = group_consecutive(
            order, routing_keys[order], records["tag"][order]
        )
        candidate_indices = order[index_groups.spread(index_groups.lengths > 1)]
        candidates = records.take(candidate_indices)
        groups = group_consecutive(
            candidates, routing_keys[candidate_indices], candidates["tag"]
        )
        is_resolved = self.judge(groups)
        records["marked"][candidate_indices] = is_resolved
        # Each group's first record still goes to the fingerprint's bucket as its representative.
        is_resolved[groups.firsts] = False
        routing_keys[candidate_indices[is_resolved]] = mix(
            candidates["key"][is_resolved]
        )
        keep_mask = np.ones(len(records), bool)
        keep_mask[candidate_indices[self._redundant(candidates)]] = False
        return routing_keys[keep_mask], records.compress(keep_mask)

    def _redundant(self, records: np.ndarray) -> np.ndarray:
        """Return the indices of records that duplicate an earlier one, e.g. from duplicate rows."""
        order = argsort_hashes(mix(records["key"] + records["position"]))
        return order[
            ~mark_group_starts(*(records[name][order] for name in self.layout.names))
        ]

    def _compare(self, n_buckets: int, bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, self.layout)
        order = argsort_hashes(mix(records["tag"]))
        sorted_records = records.take(order)
        records["marked"][order] |= self.judge(
            group_consecutive(sorted_records, sorted_records["tag"])
        )
        marked = records.compress(records["marked"])
        layout = self._mark_layout
        matches = make_records(layout, **{name: marked[name] for name in layout.names})
        return pack_records(mix(matches["key"]), matches, n_buckets)

    def _list_positions(self, bucket: pa.Table) -> pa.Table:
        matches = unpack_records(bucket, self._mark_layout)
        matches = matches.take(
            np.lexsort([matches[name] for name in matches.dtype.names])
        )
        matches = matches.compress(
            mark_group_starts(*(matches[name] for name in matches.dtype.names))
        )
        positions = group_consecutive(
            matches["position"].copy(), *(matches[name] for name in self._owner)
        )
        owners = {name: matches[name][positions.firsts] for name in self._owner}
        return pa.table(owners | {"positions": positions.to_lists()})
