"""Detect benchmark contamination in training documents using winnowing.

Winnowing selects the minimum k-gram hash in each window of words (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same hash, so joining on these fingerprints has no false
negatives. Each candidate match is then extended to the full window and verified word by word.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm import hashing
from chainloom.llm.frames import (
    annotate,
    keyed,
    stage,
    sanitized_text,
    join_annotations,
    exclude_docs,
)
from chainloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    expand_ranges,
    build_struct_lists,
    to_utf8_bytes,
)
from chainloom.operators.skew import attach
from chainloom.store.scratch import StagedTable

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCAN_SCHEMA = (
    "n_words long, hits array<struct<"
    "fingerprint: long, position: int, context_start: int, context: array<string>>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag document words within any ``window``-word sequence shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; a shorter item counts as a single window.
    Matching ignores ASCII case and punctuation. Adds ``n_words``, ``hit_words`` (matched word
    positions), ``n_hit`` (their count), the sorted matching ``item_ids``, and ``contaminated``.

    Null or empty text on either side never matches. Duplicate items count once, and items with a
    null id match words but are omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    return join_annotations(
        docs, _stage_contamination_matches(docs, benchmark, window).frame
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    matches = _stage_contamination_matches(docs, benchmark, window)
    contaminated = stage(matches.frame.where("contaminated").select("doc_id", "key"))
    matches.discard()
    return exclude_docs(docs, contaminated)


def _stage_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> StagedTable:
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = _build_benchmark_windows(benchmark, window)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        FingerprintFilter.of(windows)
    )
    scan = partial(
        _scan_candidates,
        broadcast_filter,
        sorted(windows.measures["lengths"]) or [window],
    )
    corpus = keyed(docs).selectExpr("text", "struct(doc_id, key) as document")
    scanned = stage(annotate(corpus, scan, _SCAN_SCHEMA, "text").drop("text"))
    occurrences = stage(_extend_matches(scanned.frame, windows.frame))
    annotations = stage(
        scanned.frame.drop("hits")
        .distinct()
        .join(
            _aggregate_by_document(occurrences.frame, windows.frame), "document", "left"
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
        )
        .selectExpr(
            "document.*", "* except (document)", "bigint(size(hit_words)) as n_hit"
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
    for table in (windows, scanned, occurrences):
        table.discard()
    return annotations


@dataclass(frozen=True)
class FingerprintFilter:
    """A Bloom filter of at most 16 MB that discards most corpus fingerprints before the join.

    An oversized benchmark only raises the false positive rate; results are unaffected.
    """

    slots: np.ndarray

    MOST_SLOTS = 1 << 21
    BIT_SHIFTS = (0, 6, 12)
    SLOT_SHIFT = 18

    @classmethod
    def of(cls, windows: StagedTable) -> Self:
        slots = np.zeros(min(4 << windows.rows.bit_length(), cls.MOST_SLOTS), np.int64)
        bits = " | ".join(
            f"(1L << int((fingerprint >> {shift}) & 63))" for shift in cls.BIT_SHIFTS
        )
        slot = F.expr(f"(fingerprint >> {cls.SLOT_SHIFT}) & {len(slots) - 1} as slot")
        slot_masks = (
            windows.frame.groupBy(slot).agg(F.expr(f"bit_or({bits}) as bits")).toArrow()
        )
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = self.slots[(fingerprints >> self.SLOT_SHIFT) & (len(self.slots) - 1)]
        bits = [
            (slots >> ((fingerprints >> shift) & 63)) & 1 for shift in self.BIT_SHIFTS
        ]
        return np.all(bits, axis=0)


def _gram_length(length: int) -> int:
    return (length + 1) // 2


def _split_words(texts: pa.Array) -> hashing.WordSpans:
    return hashing.split_words(
        hashing.lower_ascii(to_utf8_bytes(texts)), hashing.NOT_ALPHANUMERIC
    )


def _compute_fingerprints(words: Ragged, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams winnowed from ``length``-word windows."""
    gram_hashes = hashing.mix(
        hashing.hash_ngrams(words.values, _gram_length(length)) + np.uint64(length)
    )
    gram_starts = hashing.winnow(
        Ragged(gram_hashes, words.offsets), _gram_length(length), length
    )
    return gram_starts, gram_hashes[gram_starts].view(np.int64)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> StagedTable:
    """Stage each benchmark ``passage`` with its ``fingerprint`` and that hash's word ``offset``."""
    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    passages = (
        benchmark.select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .where("size(words) > 0")
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .withColumn("first", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            "item_id",
            "length",
            "array_join(slice(words, first, length), ' ') as passage",
        )
    )
    fingerprinted = annotate(
        passages, _fingerprint_passages, "fingerprint long, offset int", "passage"
    )
    return stage(fingerprinted, lengths=F.collect_set("length"))


def _fingerprint_passages(passages: pa.Array) -> tuple:
    words = _split_words(passages).hashes()
    fingerprints, offsets = np.zeros((2, len(words)), np.int64)
    for length in np.unique(words.lengths).tolist():
        rows = np.flatnonzero(words.lengths == length)
        gram_starts, fingerprints[rows] = _compute_fingerprints(
            words.take(rows), length
        )
        offsets[rows] = gram_starts % length
    return fingerprints, offsets


def _scan_candidates(known: Broadcast, lengths: list[int], texts: pa.Array) -> tuple:
    """Return each text's word count and its candidate fingerprints with their context words."""
    spans = _split_words(texts)
    words, candidates = spans.hashes(), []
    for length in lengths:
        gram_starts, fingerprints = _compute_fingerprints(words, length)
        earliest_starts = gram_starts - length + _gram_length(length)
        fingerprint_ranges = np.stack(
            [gram_starts, fingerprints, earliest_starts, gram_starts + length]
        )
        candidates.append(fingerprint_ranges[:, known.value.may_hold(fingerprints)])
    hits = np.hstack(candidates)
    gram_starts, fingerprints, context_starts, context_ends = hits[
        :, np.argsort(hits[0], kind="stable")
    ]
    rows, positions = words.locate(gram_starts)
    context_starts = np.maximum(context_starts, words.offsets[rows])
    context_ends = np.minimum(context_ends, words.offsets[rows + 1])
    context_indices = expand_ranges(context_starts, context_ends - context_starts)
    sizes = spans.ends[context_indices] - spans.starts[context_indices]
    context_words = Ragged(
        spans.data[expand_ranges(spans.starts[context_indices], sizes)],
        lengths_to_offsets(sizes),
    ).to_binary()
    return words.lengths, build_struct_lists(
        np.searchsorted(gram_starts, words.offsets),
        fingerprint=fingerprints,
        position=positions,
        context_start=context_starts - words.offsets[rows],
        context=pa.ListArray.from_arrays(
            lengths_to_offsets(context_ends - context_starts), context_words
        ),
    )


def _extend_matches(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``start`` and ``length`` of each benchmark ``passage`` found in a ``document``.

    Each hit is extended once per distinct offset and length of its fingerprint, then joined to
    deduplicated passages. This avoids a many-to-many join on phrases common to both sides.
    """
    hits = scanned.selectExpr("document", "inline(hits)")
    extended = (
        attach(
            hits,
            windows.select("fingerprint", "offset", "length").distinct(),
            "fingerprint",
        )
        .where("position >= offset")
        .withColumn("start", F.expr("position - offset"))
        .withColumn("skipped", F.expr("greatest(start - context_start, 0)"))
        .withColumn("words", F.expr("slice(context, skipped + 1, length)"))
        .selectExpr("document", "start", "array_join(words, ' ') as passage")
    )
    return attach(extended, windows.select("passage", "length").distinct(), "passage")


def _aggregate_by_document(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate ``hit_words`` and ``item_ids`` for each ``document``.

    Passages are deduplicated per document and per item so that repeats do not fan out the join.
    """
    spans = "collect_set(sequence(start, start + length - 1))"
    hit_words = occurrences.groupBy("document").agg(
        F.expr(f"sort_array(array_distinct(flatten({spans}))) as hit_words")
    )
    matched_passages = occurrences.select("document", "passage").distinct()
    item_ids = (
        attach(
            matched_passages, windows.select("passage", "item_id").distinct(), "passage"
        )
        .groupBy("document")
        .agg(F.expr("sort_array(collect_set(item_id)) as item_ids"))
    )
    return hit_words.join(item_ids, "document")
