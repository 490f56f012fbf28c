"""Sort each set's n-grams by document frequency without exploding to one Spark row per n-gram.

Each set is assigned a home bucket. Tasks compute partial counts per n-gram and home bucket, then
shuffle them by n-gram as packed records. The receiving buckets sum the counts and send the total of
each shared n-gram back to its home buckets. The number of buckets scales with the input, which
keeps each bucket at a few megabytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.frames import iter_blocks, prepare_workers
from chainloom.llm.hashing import mix, argsort_hashes
from chainloom.llm.matching import (
    PACKED_SCHEMA,
    RoutedRecords,
    compute_num_buckets,
    make_records,
    pack_records,
    apply_per_bucket,
    buffer_records,
    unpack_records,
)
from chainloom.llm.ragged import Ragged, from_lists, group_consecutive
from chainloom.operators.frames import union_by_name

# Number of consecutive sets that share a home bucket, so an n-gram common to them is shuffled once.
SETS_PER_RUN = 64

_PARTIAL_COUNT_DTYPE = np.dtype([("gram", "<i8"), ("count", "<i4"), ("home", "<u4")])
_TOTAL_COUNT_DTYPE = np.dtype([("gram", "<i8"), ("count", "<i4")])


def sort_shared_grams_by_frequency(sets: DataFrame, expected_grams: int) -> DataFrame:
    """Keep the ``grams`` found in multiple sets, add their ``counts``, and sort by (count, value).

    ``sets`` must have ascending, distinct 64-bit ``grams`` and a ``node`` column that numbers its
    rows in storage order. It is scanned twice.
    """
    prepare_workers(sets.sparkSession)
    buckets = compute_num_buckets(sets, expected_grams)
    home_bucket = F.expr(f"int(pmod(xxhash64(node div {SETS_PER_RUN}), {buckets}))")
    bucketed_sets = sets.withColumns({"bucket": home_bucket, "records": F.lit(b"")})
    partial_counts = bucketed_sets.select("grams", "bucket").mapInArrow(
        partial(_emit_partial_counts, buckets), PACKED_SCHEMA
    )
    total_counts = apply_per_bucket(
        partial_counts, partial(_emit_total_counts, buckets), PACKED_SCHEMA
    )
    schema = f"{sets.schema.toNullable().toDDL()}, counts array<int>"
    return apply_per_bucket(
        union_by_name(bucketed_sets, total_counts), _sort_bucket_grams, schema
    )


def _emit_partial_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for routing_keys, partial_counts in buffer_records(
        _compute_partial_counts(*block) for block in iter_blocks(batches)
    ):
        yield from pack_records(routing_keys, partial_counts, buckets).to_batches()


def _compute_partial_counts(gram_lists: pa.Array, buckets: pa.Array) -> RoutedRecords:
    sets = from_lists(gram_lists)
    grams = sets.values
    home_buckets = sets.spread(buckets.to_numpy())
    order = argsort_hashes(grams)
    groups = group_consecutive(order, grams[order], home_buckets[order])
    first_indexes = order[groups.firsts]
    partial_counts = make_records(
        _PARTIAL_COUNT_DTYPE,
        gram=grams[first_indexes],
        count=groups.lengths,
        home=home_buckets[first_indexes],
    )
    return mix(partial_counts["gram"]), partial_counts


def _emit_total_counts(buckets: int, bucket: pa.Table) -> pa.Table:
    records = unpack_records(bucket, _PARTIAL_COUNT_DTYPE)
    records = records.take(argsort_hashes(records["gram"]))
    groups = group_consecutive(records, records["gram"])
    sums = np.minimum(
        groups.sums(records["count"]), np.iinfo(_TOTAL_COUNT_DTYPE["count"]).max
    )
    records["count"] = groups.spread(sums)
    shared_records = records.compress(records["count"] > 1)
    total_counts = make_records(
        _TOTAL_COUNT_DTYPE, gram=shared_records["gram"], count=shared_records["count"]
    )
    return pack_records(shared_records["home"], total_counts, buckets)


def _sort_bucket_grams(bucket: pa.Table) -> pa.Table:
    total_counts = unpack_records(bucket, _TOTAL_COUNT_DTYPE)
    rows = bucket.drop_columns(["bucket", "records"]).filter(bucket["node"].is_valid())
    sets = from_lists(rows["grams"].combine_chunks())
    match_indexes = pc.index_in(sets.values, pa.array(total_counts["gram"]))
    counts = total_counts["count"][match_indexes.drop_null().to_numpy()]
    shared_grams = sets.where(match_indexes.is_valid().to_numpy(zero_copy_only=False))
    order = np.argsort(
        shared_grams.spread(np.arange(len(shared_grams)) << 32) | counts, kind="stable"
    )
    rows = rows.drop_columns("grams")
    for name, values in (("grams", shared_grams.values), ("counts", counts)):
        rows = rows.append_column(
            name, Ragged(values[order], shared_grams.offsets).to_lists()
        )
    return rows
