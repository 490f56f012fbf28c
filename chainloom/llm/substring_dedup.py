"""Remove passages duplicated from earlier documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every
residue. Two identical passages, whatever their offsets, therefore reach covered positions at the
same relative offset within one period. Only the short word n-grams that start at these positions
(the anchors) need to be hashed, since any two identical windows share an aligned anchor. Only
anchors found in at least two documents are then extended, in both directions, to full windows.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.llm.frames import (
    annotate,
    keyed,
    text_bytes,
    sanitized_text,
    join_annotations,
)
from chainloom.llm.hashing import MIX_MULTIPLIER_1, hash_ngrams, mix, split_words
from chainloom.llm.matching import (
    RoutedRecords,
    FingerprintMatcher,
    make_records,
    occurs_under_two_keys,
    make_occurrence_records,
)
from chainloom.llm.ragged import (
    Ragged,
    ranges_to_mask,
    from_lists,
    find_true_runs,
    mask_to_spans,
    to_utf8_bytes,
)

_BYTES_PER_WORD = 6
_MAX_SEARCH_PERIOD = 21
_EXTENSION_DTYPE = np.dtype(
    [
        ("tag", "<u8"),
        ("position", "<i4"),
        ("marked", "?"),
        ("key", "<i8"),
        ("doc_id", "<i8"),
    ]
)
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>,"
    " kept_text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (as word positions) and ``kept_text``, which preserves the
    spacing of the remaining words. All windows are matched against the original input.

    Texts with fewer than ``window`` words, including null and empty ones, are left unchanged.
    Duplicates within a document or across rows with the same ``doc_id`` are kept. Rows with a null
    ``doc_id`` cannot be ordered, so they are left unchanged and cause no removals from other rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    cover = AnchorCover(window)
    corpus = keyed(docs).where("doc_id is not null")
    shared_anchors = FingerprintMatcher(
        cover.anchors, occurs_under_two_keys
    ).marked_positions(
        corpus.select("text", "key"), text_bytes(docs) / _BYTES_PER_WORD * cover.density
    )
    duplicate_windows = FingerprintMatcher(
        cover.extensions, _occurs_in_earlier_document, _EXTENSION_DTYPE
    ).marked_positions(
        corpus.join(shared_anchors.frame, "key").select(
            "text", "doc_id", "key", "positions"
        ),
        shared_anchors.measures["total"] / cover.density,
    )
    shared_anchors.discard()
    docs_with_positions = join_annotations(
        docs, duplicate_windows.frame.withColumnRenamed("positions", "removed_spans")
    )
    return annotate(
        docs_with_positions,
        cover.cut,
        _RESULT_SCHEMA,
        sanitized_text(),
        "removed_spans",
    )


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover modulo ``period``, minimal up to ``_MAX_SEARCH_PERIOD``."""
    if period > _MAX_SEARCH_PERIOD:
        step = isqrt(period // 2) + 1
        return (*range(step), *range(step, period // 2 + step, step))
    for size in count():
        for nonzero_residues in combinations(range(1, period), size):
            residues = (0, *nonzero_residues)
            if len({(a - b) % period for a in residues for b in residues}) == period:
                return residues


@dataclass(frozen=True)
class AnchorCover:
    """Anchor sampling that finds all duplicate windows; ``window == period + anchor_words - 1``."""

    window: int

    @property
    def period(self) -> int:
        return (self.window + 1) // 2

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    @property
    def density(self) -> float:
        return len(difference_cover(self.period)) / self.period

    def anchors(self, texts: pa.Array, keys: pa.Array) -> RoutedRecords:
        """Hash the anchors, which start at the covered positions of each text."""
        words = split_words(to_utf8_bytes(texts)).hashes()
        positions = np.arange(len(words.values)) - words.spread(words.offsets[:-1])
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        starts = np.flatnonzero(
            in_cover[positions % self.period] & words.fits(self.anchor_words)
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.anchor_words):
            hashes = hashes * MIX_MULTIPLIER_1 + words.values[starts + offset]
        return make_occurrence_records(
            hashes, words.spread(keys.to_numpy())[starts], positions[starts]
        )

    def extensions(
        self,
        texts: pa.Array,
        doc_ids: pa.Array,
        keys: pa.Array,
        shared_anchors: pa.Array,
    ) -> RoutedRecords:
        """Extend each shared anchor to every window that contains it.

        Windows are partitioned by their own hash rather than the anchor's. This avoids skew:
        boilerplate that appears in many contexts is distributed across all buckets, and its
        occurrences are never compared pairwise.
        """
        words = split_words(to_utf8_bytes(texts)).hashes()
        anchors = from_lists(shared_anchors)
        text_starts = anchors.spread(words.offsets[:-1])
        earliest_starts = text_starts + np.maximum(
            anchors.values - (self.period - 1), 0
        )
        is_candidate = ranges_to_mask(
            len(words.values), earliest_starts, text_starts + anchors.values + 1
        )
        starts = np.flatnonzero(is_candidate & words.fits(self.window))
        rows, positions = words.locate(starts)
        return mix(hash_ngrams(words.values, self.window)[starts]), make_records(
            _EXTENSION_DTYPE,
            tag=hash_ngrams(words.values, self.window, MIX_MULTIPLIER_1)[starts],
            position=positions,
            key=keys.to_numpy()[rows],
            doc_id=doc_ids.to_numpy()[rows],
        )

    def cut(self, texts: pa.Array, window_starts: pa.Array) -> tuple:
        """Remove the given windows and their trailing whitespace from the texts."""
        data = to_utf8_bytes(texts)
        windows = from_lists(window_starts)
        words = split_words(data)
        starts = windows.values + windows.spread(words.offsets[:-1])
        removal_mask = Ragged(
            ranges_to_mask(len(words.starts), starts, starts + self.window),
            words.offsets,
        )
        run_starts, run_ends = find_true_runs(removal_mask)
        next_word_starts = np.append(words.starts, len(data.values))[run_ends]
        byte_ends = np.minimum(
            next_word_starts, data.offsets[removal_mask.locate(run_starts)[0] + 1]
        )
        kept_bytes = data.where(
            ~ranges_to_mask(len(data.values), words.starts[run_starts], byte_ends)
        )
        n_removed = removal_mask.sums(removal_mask.values)
        return (
            removal_mask.lengths,
            n_removed,
            mask_to_spans(removal_mask),
            kept_bytes.to_binary(),
        )


def _occurs_in_earlier_document(equals: Ragged) -> np.ndarray:
    doc_ids = equals.values["doc_id"]
    return doc_ids > equals.spread(np.minimum.reduceat(doc_ids, equals.firsts))
