"""Rule-based document quality filtering and per-host boilerplate removal.

Lines that appear on many pages of a host, such as menus, footers and notices, are removed.
Documents with too little remaining text are rejected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm import hashing
from chainloom.llm.frames import (
    annotate,
    keyed,
    stage,
    sanitized_text,
    join_annotations,
)
from chainloom.llm.ragged import (
    Ragged,
    ranges_to_mask,
    build_struct_lists,
    to_utf8_bytes,
)
from chainloom.operators.skew import attach

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_ZERO_DIGITS = bytes.maketrans(b"123456789", b"0" * 9)
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES_SCHEMA = "lines array<struct<line: long, number: int, words: int>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quality filtering and boilerplate detection.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated n-grams of ``repeat_window`` words. A line is boilerplate if its document frequency
    within a host exceeds both ``max_line_docs`` and ``max_line_share``. After boilerplate removal,
    a text must retain at least ``min_words`` words and ``min_kept_share`` of its original words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_docs: int = 4
    max_line_share: float = 0.005
    min_kept_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text counts, boilerplate line numbers, the cleaned ``kept_text`` and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of earlier lines) and ``n_repeat_words``. ``base_failed``
    flags short or repetitive texts. ``removed_lines`` holds zero-based boilerplate line numbers,
    and ``n_kept_words`` counts the remaining words. Boilerplate matching ignores case, spacing,
    ASCII punctuation and digit values. Lines that are empty after normalisation are never removed.

    Null or empty texts have no words and are rejected. Rows with a null ``host`` are treated as one
    host. Rows with the same ``doc_id`` and text count as one document.
    """
    host_col = F.col(host).cast("string")
    lines = stage(
        annotate(
            keyed(docs, host_col.alias("host")), _hash_lines, _LINES_SCHEMA, "text"
        ).drop("text")
    )
    boilerplate = stage(_find_boilerplate(lines.frame, limits))
    lines.discard()
    with_counts = annotate(
        docs,
        partial(_compute_text_counts, limits.repeat_window),
        _COUNTS_SCHEMA,
        sanitized_text(),
    )
    n_words = F.col("n_words")
    n_kept_words = F.col("n_kept_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    is_low_content = (n_kept_words < limits.min_words) | (
        n_kept_words < limits.min_kept_share * n_words
    )
    with_flags = (
        join_annotations(with_counts, boilerplate.frame, host=host_col)
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array()))
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("n_kept_words", n_words - F.col("n_removed_words"))
        .withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn("kept", ~(F.col("base_failed") | is_low_content))
    )
    return annotate(
        with_flags, _remove_lines, "kept_text string", sanitized_text(), "removed_lines"
    )


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``n_removed_words`` for documents that contain boilerplate.

    Counts use map-side aggregation and the joins can be split, so neither a large host nor a line
    found on all its pages is concentrated in a single task.
    """
    docs = docs.withColumn("site", F.xxhash64("host"))
    lines = docs.select("doc_id", "key", "host", "site", F.inline("lines"))
    site_counts = docs.groupBy("site").agg(F.count_distinct("key").alias("site_docs"))
    line_counts = lines.groupBy("site", "line").agg(
        F.count_distinct("key").alias("line_docs")
    )
    frequent_lines = attach(
        line_counts.where(F.col("line_docs") > limits.max_line_docs),
        site_counts,
        "site",
    ).where(F.col("line_docs") > limits.max_line_share * F.col("site_docs"))
    return (
        attach(lines, frequent_lines.select("site", "line"), "site", "line")
        .groupBy("doc_id", "key", "host")
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed"))
        .selectExpr(
            "* except (removed)",
            "removed.number as removed_lines",
            "aggregate(removed.words, 0L, (total, words) -> total + words) as n_removed_words",
        )
    )


def _compute_text_counts(repeat_window: int, texts: pa.Array) -> tuple:
    data = to_utf8_bytes(texts)
    word_spans = hashing.split_words(data)
    line_spans = hashing.split_words(data, b"\n")
    words = word_spans.hashes()
    n_whitespace = data.sums(hashing.is_any_of(data.values, hashing.WHITE_SPACE))
    nonblank_lines = line_spans.hashes().where(
        _group_words_by_line(line_spans, word_spans).lengths > 0
    )
    duplicate_line_rows = nonblank_lines.locate(
        hashing.find_repeats_within_rows(nonblank_lines)[1]
    )[0]
    repeat_starts = np.concatenate(
        hashing.find_repeats_within_rows(words, repeat_window)
    )
    return (
        words.lengths,
        pc.utf8_length(texts).to_numpy() - n_whitespace,
        data.sums(hashing.is_any_of(data.values, SYMBOLS)),
        np.bincount(duplicate_line_rows, minlength=len(data)),
        words.sums(
            ranges_to_mask(
                len(words.values), repeat_starts, repeat_starts + repeat_window
            )
        ),
    )


def _group_words_by_line(lines: hashing.WordSpans, words: hashing.WordSpans) -> Ragged:
    """Return word indices grouped into one row per line."""
    offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))
    return Ragged(np.arange(len(words.starts)), offsets)


def _hash_lines(texts: pa.Array) -> tuple:
    """Return the hash, line number and word count of each text's normalised lines."""
    lowercased = to_utf8_bytes(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        lowercased.values.tobytes().translate(_ZERO_DIGITS), np.uint8
    )
    data = Ragged(normalised, lowercased.offsets)
    lines = hashing.split_words(data, b"\n")
    terms = hashing.split_words(data, hashing.NOT_ALPHANUMERIC)
    by_line = _group_words_by_line(lines, terms)
    position_hashes = hashing.mix(by_line.values - by_line.spread(by_line.offsets[:-1]))
    hashes = by_line.sums(
        hashing.mix(terms.hashes().values ^ position_hashes).view(np.int64)
    )
    n_words = _group_words_by_line(lines, hashing.split_words(data)).lengths
    has_terms = by_line.lengths > 0
    starts = Ragged(lines.starts, lines.offsets).where(has_terms)
    newlines = np.flatnonzero(data.values == ord("\n"))
    line_numbers = np.searchsorted(newlines, starts.values) - starts.spread(
        np.searchsorted(newlines, data.offsets[:-1])
    )
    return (
        build_struct_lists(
            starts.offsets,
            line=hashes[has_terms],
            number=line_numbers,
            words=n_words[has_terms],
        ),
    )


def _remove_lines(texts: pa.Array, removed: pa.Array) -> tuple:
    cleaned_texts = [
        "\n".join(
            line
            for index, line in enumerate(text.split("\n"))
            if index not in removed_lines
        )
        for text, removed_lines in zip(texts.to_pylist(), map(set, removed.to_pylist()))
    ]
    return (cleaned_texts,)
