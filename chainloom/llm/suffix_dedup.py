"""Remove long byte sequences that occur more than once, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned such
that identical windows always land in the same shard:

1. Probes selected by winnowing filter out windows that contain a unique substring.
2. Each remaining window is assigned an anchor: the minimum hash of its n-grams. Adjacent windows
   with the same anchor form a fragment, and fragments are partitioned by anchor. Identical
   fragments are deduplicated and sent with a count. A skewed anchor (one with too many distinct
   fragments, as in boilerplate) is replaced by progressively longer ones until the skew is gone.
3. Each shard builds the suffix array and Burrows-Wheeler transform of its fragments, and expands
   intervals up to the minimum length (see ``bwt``). This identifies exact byte-level duplicates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm import bwt, hashing, ragged
from chainloom.llm.frames import (
    annotate,
    keyed,
    map_blocks,
    stage,
    text_bytes,
    sanitized_text,
    join_annotations,
)
from chainloom.llm.matching import (
    RoutedRecords,
    FingerprintMatcher,
    compute_num_buckets,
    occurs_twice,
    apply_per_bucket,
    make_occurrence_records,
)
from chainloom.llm.ragged import Ragged
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach, broadcast_staged_if_small
from chainloom.store.scratch import StagedTable

SHARD_BYTES = 8 << 20
INDEX_BYTES = 1 << 18
SPLIT_FANOUT = 6

_FRAGMENTS_SCHEMA = "doc_id long, key long, start int, anchor long, content binary"
_REPEATS_SCHEMA = "anchor long, digest long, low long, high long"
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>,"
    " kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, crowd_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte sequence that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never span
    document boundaries. Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (as byte
    offsets) and ``kept_bytes``, which is binary because a span may end inside a character.
    ``crowd_bytes`` is the skew threshold: an anchor whose distinct fragments exceed this size is
    split further, which never changes the result.

    Each row is a separate document regardless of its ``doc_id`` (even null), so duplicate rows
    match each other. Texts shorter than ``min_length``, including null and empty ones, are left
    unchanged.
    """
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    processor = WindowProcessor(min_length)
    fragments, staged_tables = _split_skewed_anchors(
        _build_fragments(docs, processor), processor, crowd_bytes
    )
    num_shards = compute_num_buckets(
        docs, sum(table.text_bytes for table in staged_tables), SHARD_BYTES
    )
    distinct_fragments = (
        fragments.groupBy("anchor", "digest", "content")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "bucket", F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).cast("int")
        )
    )
    repeats = apply_per_bucket(distinct_fragments, processor.repeats, _REPEATS_SCHEMA)
    span = F.expr("struct(int(start + low) as start, int(start + high) as end)")
    spans = stage(
        attach(fragments.drop("content"), repeats, "anchor", "digest")
        .groupBy("doc_id", "key")
        .agg(F.collect_set(span).alias("removed_spans"))
    )
    for table in staged_tables:
        table.discard()
    return annotate(
        join_annotations(docs, spans.frame),
        _remove_spans,
        _RESULT_SCHEMA,
        sanitized_text(),
        "removed_spans",
    )


@dataclass(frozen=True)
class WindowProcessor:
    """Operations on sliding windows of ``length`` bytes over a block of texts or fragments."""

    length: int

    @property
    def gram(self) -> int:
        """The n-gram size for probes and anchors: about a fifth of the window length."""
        size = max(self.length // 5, 1)
        return size if size < 8 else size - size % 8

    @property
    def stretch(self) -> int:
        """The winnowing window size: every span of this many bytes contains a probe."""
        return max(self.length // 2, 1)

    def probes(self, texts: pa.Array, keys: pa.Array) -> RoutedRecords:
        data = ragged.to_utf8_bytes(texts)
        grams = Ragged(hashing.hash_byte_ngrams(data.values, self.gram), data.offsets)
        probe_starts = hashing.winnow(grams, self.gram, self.stretch)
        rows, positions = data.locate(probe_starts)
        return make_occurrence_records(
            grams.values[probe_starts], keys.to_numpy()[rows], positions
        )

    def fragments(
        self,
        texts: pa.Array,
        doc_ids: pa.Array,
        keys: pa.Array,
        shared_probes: pa.Array,
    ) -> tuple:
        """Group consecutive windows whose probes are all shared into fragments by anchor.

        Only periodic text produces long runs with the same anchor. These are split into equal
        chunks, which are deduplicated before they reach a shard.
        """
        data = ragged.to_utf8_bytes(texts)
        probes = ragged.from_lists(shared_probes)
        grams = hashing.hash_byte_ngrams(data.values, self.gram)
        is_shared = np.zeros(len(grams), bool)
        is_shared[probes.values + probes.spread(data.offsets[:-1])] = True
        has_shared_probe = is_shared[
            hashing.sliding_argmin(grams, self.stretch - self.gram + 1)
        ]
        is_candidate = hashing.sliding_min(
            has_shared_probe, self.length - self.stretch + 1
        )
        starts = np.flatnonzero(is_candidate & data.fits(self.length))
        anchors = hashing.sliding_min(grams, self.length - self.gram + 1)[starts].view(
            np.int64
        )
        run_ids = starts - np.arange(len(starts))
        anchor_runs = ragged.group_consecutive(
            starts, data.locate(starts)[0], run_ids, anchors
        )
        run_positions = starts - anchor_runs.spread(starts[anchor_runs.firsts])
        runs = ragged.group_consecutive(starts, starts - run_positions % self.length)
        rows, positions, content = self._cut_out(data, runs)
        return (
            doc_ids.take(rows),
            keys.take(rows),
            positions,
            anchors[runs.firsts],
            content,
        )

    def finer_fragments(
        self,
        width: int,
        contents: pa.Array,
        doc_ids: pa.Array,
        keys: pa.Array,
        fragment_starts: pa.Array,
    ) -> tuple:
        """Split fragments into runs of up to ``width`` windows, anchored by their common bytes.

        Split points are relative to each window's minimum-hash n-gram, so identical windows still
        get the same anchor.
        """
        data = ragged.to_utf8_bytes(contents)
        starts = np.flatnonzero(data.fits(self.length))
        grams = hashing.hash_byte_ngrams(data.values, self.gram)
        minimizer_starts = hashing.sliding_argmin(grams, self.length - self.gram + 1)[
            starts
        ]
        anchor_starts = starts + (minimizer_starts - starts) % width
        runs = ragged.group_consecutive(starts, anchor_starts)
        anchor_starts = anchor_starts[runs.firsts]
        anchors = hashing.hash_slices(
            data.values, anchor_starts, anchor_starts + self.length - width + 1
        )
        rows, positions, content = self._cut_out(data, runs)
        positions += fragment_starts.to_numpy()[rows]
        return (
            doc_ids.take(rows),
            keys.take(rows),
            positions,
            anchors.view(np.int64),
            content,
        )

    def _cut_out(
        self, data: Ragged, runs: Ragged
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the row index, position and covered bytes for each run of window starts."""
        starts = runs.values[runs.firsts]
        sizes = runs.lengths + self.length - 1
        content = Ragged(
            data.values[ragged.expand_ranges(starts, sizes)],
            ragged.lengths_to_offsets(sizes),
        )
        return *data.locate(starts), content.to_binary()

    def repeats(self, shard: pa.Table) -> pa.Table:
        """Find repeated byte ranges in a shard's fragments, indexing a few anchors at a time."""
        shard = shard.sort_by("anchor")
        sizes = ragged.to_utf8_bytes(shard["content"].combine_chunks()).lengths
        anchor_groups = ragged.group_consecutive(sizes, shard["anchor"].to_numpy())
        chunk_ranges = ragged.iter_chunk_ranges(
            ragged.lengths_to_offsets(anchor_groups.sums(sizes)), INDEX_BYTES
        )
        chunks = (
            shard[anchor_groups.offsets[start] : anchor_groups.offsets[end]]
            for start, end in chunk_ranges
        )
        return pa.concat_tables(map(self._indexed_repeats, chunks)).combine_chunks()

    def _indexed_repeats(self, fragments: pa.Table) -> pa.Table:
        data = ragged.to_utf8_bytes(fragments["content"].combine_chunks())
        copies = np.minimum(fragments["copies"].to_numpy(), 2).astype(np.int8)
        weights = data.spread(copies) * data.fits(self.length)
        is_repeated = bwt.count_occurrences(data.values, weights, self.length) > 1
        starts, ends = ragged.find_true_runs(
            Ragged(is_repeated & (weights > 0), data.offsets)
        )
        rows, positions = data.locate(starts)
        join_keys = {name: fragments[name].take(rows) for name in ("anchor", "digest")}
        return pa.table(
            join_keys
            | {"low": positions, "high": positions + ends - starts + self.length - 1}
        )


def _build_fragments(docs: DataFrame, processor: WindowProcessor) -> StagedTable:
    corpus = keyed(docs)
    expected_probes = 2 * text_bytes(docs) / (processor.stretch - processor.gram + 2)
    matcher = FingerprintMatcher(processor.probes, occurs_twice)
    shared_probes = matcher.marked_positions(
        corpus.select("text", "key"), expected_probes
    )
    candidate_docs = corpus.join(shared_probes.frame, "key").select(
        "text", "doc_id", "key", "positions"
    )
    staged_fragments = _stage_fragments(candidate_docs, processor.fragments)
    shared_probes.discard()
    return staged_fragments


def _stage_fragments(df: DataFrame, split_fn: Callable[..., tuple]) -> StagedTable:
    return stage(
        map_blocks(df, split_fn, _FRAGMENTS_SCHEMA).withColumn(
            "digest", F.xxhash64("content")
        )
    )


def _split_skewed_anchors(
    fragments: StagedTable, processor: WindowProcessor, crowd_bytes: int
) -> tuple[DataFrame, list[StagedTable]]:
    """Split fragments until no anchor is skewed; return them with the staged tables they read from.

    In the worst case each window becomes its own anchor, so an anchor's fragments are identical.
    """
    balanced_dfs = []
    staged_tables = [fragments]
    width = processor.length
    while width > 1:
        skewed_anchors = stage(
            fragments.frame.select(
                "anchor", "digest", F.length("content").alias("size")
            )
            .distinct()
            .groupBy("anchor")
            .agg(F.sum("size").alias("size"), F.count("*").alias("fragments"))
            .where(f"size > {crowd_bytes} and fragments > 1")
            .select("anchor")
        )
        if not skewed_anchors.rows:
            break
        width = math.ceil(width / SPLIT_FANOUT)
        balanced_dfs.append(
            fragments.frame.join(
                broadcast_staged_if_small(skewed_anchors), "anchor", "left_anti"
            )
        )
        skewed_df = fragments.frame.join(
            broadcast_staged_if_small(skewed_anchors), "anchor", "left_semi"
        )
        split_fn = partial(processor.finer_fragments, width)
        fragments = _stage_fragments(
            skewed_df.select("content", "doc_id", "key", "start"), split_fn
        )
        staged_tables += [skewed_anchors, fragments]
    return union_by_name(*balanced_dfs, fragments.frame), staged_tables


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    data = ragged.to_utf8_bytes(texts)
    starts = ragged.from_lists(spans, "start")
    ends = ragged.from_lists(spans, "end")
    text_starts = starts.spread(data.offsets[:-1])
    removal_mask = ragged.ranges_to_mask(
        len(data.values), starts.values + text_starts, ends.values + text_starts
    )
    kept_bytes = data.where(~removal_mask)
    merged_spans = ragged.mask_to_spans(Ragged(removal_mask, data.offsets))
    return (
        data.lengths,
        data.lengths - kept_bytes.lengths,
        merged_spans,
        kept_bytes.to_binary(),
    )
