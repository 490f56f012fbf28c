"""Pure-Python reference implementations of the operators, over lists of ``(doc_id, text)``."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

Docs = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(tokens, window_size: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [
        tokens[start : start + window_size]
        for start in range(len(tokens) - window_size + 1)
    ]


def build_coverage_mask(length: int, starts, window_size: int) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + window_size] = [True] * window_size
    return mask


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def repeated_bytes(docs: Docs, window_size: int) -> list[tuple]:
    """Remove all occurrences of byte windows that appear more than once in the corpus.

    Returns ``(doc_id, n_bytes, n_removed, removed_spans, kept_bytes)`` for each document.
    """
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, window_size)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        starts = [
            i
            for i, window in enumerate(sliding_windows(text, window_size))
            if counts[window] > 1
        ]
        removal_mask = build_coverage_mask(len(text), starts, window_size)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                mask_to_spans(removal_mask),
                kept_bytes,
            )
        )
    return rows


def repeated_passages(docs: Docs, window_size: int) -> list[tuple]:
    """Remove word windows that also occur in a document with a smaller ``doc_id``.

    Returns ``(doc_id, n_words, n_removed, removed_spans, kept_words)`` for each document.
    """
    min_doc_ids = defaultdict(lambda: math.inf)
    for doc_id, text in docs:
        for window in (
            sliding_windows(split_words(text), window_size)
            if doc_id is not None
            else ()
        ):
            min_doc_ids[window] = min(min_doc_ids[window], doc_id)
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        windows = sliding_windows(words, window_size) if doc_id is not None else []
        removal_mask = build_coverage_mask(
            len(words),
            [i for i, w in enumerate(windows) if min_doc_ids[w] < doc_id],
            window_size,
        )
        kept_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        rows.append(
            (
                doc_id,
                len(words),
                sum(removal_mask),
                mask_to_spans(removal_mask),
                kept_words,
            )
        )
    return rows


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        sliding_windows(words, min(shingle_size, len(words))) if words else ()
    )


def links(docs: Docs, shingle_size: int, threshold: str) -> list[tuple[int, int]]:
    """Return the pairs of row indices whose shingle sets meet the Jaccard ``threshold``."""
    shingle_sets = [
        shingles(text, shingle_size) if doc_id is not None else frozenset()
        for doc_id, text in docs
    ]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    return [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and min(len(a), len(b)) * denominator >= max(len(a), len(b)) * numerator
        if (overlap := len(a & b)) * denominator
        >= (len(a) + len(b) - overlap) * numerator
    ]


def components(docs: Docs, shingle_size: int, threshold: str) -> list[tuple]:
    """Find the connected components of the Jaccard similarity graph.

    Returns ``(doc_id, n_shingles, component_id)`` for each document.
    """
    labels = [doc_id for doc_id, _ in docs]
    edges = links(docs, shingle_size, threshold)
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return [
        (doc_id, len(shingles(text, shingle_size)), label)
        for (doc_id, text), label in zip(docs, labels)
    ]


def contamination(docs: Docs, items: Docs, window_size: int) -> list[tuple]:
    """Find n-gram overlap between documents and benchmark items.

    Returns ``(doc_id, n_words, hit_words, item_ids)`` for each document.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for window in (
            sliding_windows(words, min(window_size, len(words))) if words else ()
        ):
            item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        rows.append(
            (doc_id, len(words), sorted(hit_positions), sorted(item_ids - {None}))
        )
    return rows


def rule_counts(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 8))
    starts = [
        i for i, window in enumerate(sliding_windows(words, 8)) if counts[window] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(build_coverage_mask(len(words), starts, 8)),
    )


def boilerplate_lines(
    docs: list[tuple], max_docs: int, max_share: float
) -> list[list[int]]:
    """Return the indices of the boilerplate lines to remove for each ``(doc_id, text, host)``."""

    def normalize_lines(text: str | None) -> list[tuple]:
        lines = re.sub("[0-9]", "0", (text or "").lower()).split("\n")
        return [tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", line)) for line in lines]

    docs_per_host = Counter(host for _, _, host in set(docs))
    doc_frequency = Counter(
        (host, line)
        for _, text, host in set(docs)
        for line in set(normalize_lines(text))
    )
    return [
        [
            line_index
            for line_index, line in enumerate(normalize_lines(text))
            if line
            and doc_frequency[host, line]
            > max(max_docs, max_share * docs_per_host[host])
        ]
        for _, text, host in docs
    ]
