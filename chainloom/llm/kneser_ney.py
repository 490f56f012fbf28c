"""Character n-gram models with interpolated Kneser-Ney smoothing, one per language.

Spark counts the n-grams of all texts and derives the lower-order continuation counts. Each model
is pruned to a bounded size and stored as sorted hash arrays for binary search.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainloom.llm.characters import LETTER, OTHER, classes
from chainloom.llm.frames import map_blocks, stage
from chainloom.llm.hashing import hash_ngrams, mix
from chainloom.llm.ragged import Ragged, to_code_points, lengths_to_offsets
from chainloom.operators.frames import union_by_name

# Each distinct n-gram is processed once per block, so large blocks avoid repeated work.
BLOCK_BYTES = 1 << 21
# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterNgrams:
    """Dictionary-encoded character n-grams for a block of texts.

    ``distinct`` has one row of code points per n-gram; ``uses`` has each text's indices into it.
    """

    distinct: np.ndarray
    uses: Ragged

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        """Extract one n-gram per letter, mark and word end from the lowercased texts.

        Texts without letters produce no n-grams.
        """
        code_points = to_code_points(pc.utf8_lower(texts))
        has_letters = code_points.sums(classes().take(code_points.values) == LETTER) > 0
        in_word = _build_word_character_table().take(
            code_points.values
        ) & code_points.spread(has_letters)
        normalised = Ragged(
            np.where(in_word, code_points.values, _SPACE), code_points.offsets
        )
        words = normalised.where(in_word | np.roll(in_word, 1))
        padded = np.insert(words.values, np.repeat(words.offsets, order), _SPACE)
        in_word = padded != _SPACE
        ngram_mask = Ragged(
            (in_word | np.roll(in_word, 1))[order:],
            lengths_to_offsets(words.lengths + order),
        )
        starts = np.flatnonzero(ngram_mask.values) + 1
        encoded = pa.array(
            hash_ngrams(padded.astype(np.uint64), order)[starts]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[ngram_ids] = starts
        ids_by_text = Ragged(ngram_ids, np.searchsorted(starts, ngram_mask.offsets + 1))
        return cls(padded[distinct_starts[:, None] + np.arange(order)], ids_by_text)


@cache
def _build_word_character_table() -> np.ndarray:
    table = np.isin(classes(), (LETTER, OTHER))
    table[:128] = classes()[:128] == LETTER
    return table


@dataclass(frozen=True)
class HashArray:
    """A map from hashes to numeric values, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values, len(unique_hashes)))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value of each hash, defaulting to 0."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and their totals per context.

    A context's remaining probability mass, including that of pruned n-grams, is the backoff weight
    for the next lower order.
    """

    grams: HashArray
    contexts: HashArray

    def probabilities(
        self, suffix_hashes: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Compute interpolated n-gram probabilities from the output of ``hash_suffixes``."""
        probabilities = 1 / ALPHABET_SIZE
        for context_hashes, ngram_hashes in suffix_hashes:
            backoff_weights = 1 - self.contexts.get(context_hashes)
            probabilities = (
                self.grams.get(ngram_hashes) + backoff_weights * probabilities
            )
        return probabilities


def hash_suffixes(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the context and n-gram hashes for every suffix of each row, shortest first."""
    return [
        _hash_contexts_and_ngrams(ngrams[:, -length:])
        for length in range(1, ngrams.shape[1] + 1)
    ]


def _hash_contexts_and_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    context_hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T[:-1]:
        context_hashes = mix(context_hashes + characters)
    return context_hashes, mix(context_hashes + ngrams[:, -1])


def fit_character_models(
    examples: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` on all of its ``text`` values.

    Each model keeps its most frequent n-grams, up to an equal share of ``max_grams``.
    """
    schema = "lang string, gram string, seen long"
    texts = examples.select("text", "lang")
    block_counts = map_blocks(texts, partial(_count_ngrams, order), schema, BLOCK_BYTES)
    counts = stage(
        block_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    )
    levels = [counts.frame.withColumn("count", F.col("seen"))]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy("lang", F.expr("substring(gram, 2) as gram"))
        levels.append(
            by_suffix.agg(F.sum("seen").alias("seen"), F.count("*").alias("count"))
        )
    context_window = Window.partitionBy("lang", F.expr("left(gram, length(gram) - 1)"))
    ngrams = stage(
        union_by_name(*levels).withColumns(
            {
                "total": F.sum("count").over(context_window),
                "length": F.length("gram"),
                "band": F.floor(4 * F.log2("seen")),
            }
        )
    )
    discounts, cutoffs = _compute_discounts_and_cutoffs(ngrams.frame, max_grams)
    cutoff = F.map_from_arrays(F.lit(list(cutoffs)), F.lit(list(cutoffs.values())))[
        F.col("lang")
    ]
    frequent_ngrams = (
        ngrams.frame.where(F.col("band") > cutoff).toArrow() if cutoffs else None
    )
    for table in (counts, ngrams):
        table.discard()
    return {
        lang: _build_model(
            frequent_ngrams.filter(pc.field("lang") == lang), discounts[lang]
        )
        for lang in sorted(cutoffs)
    }


def _count_ngrams(order: int, texts: pa.Array, langs: pa.Array) -> tuple:
    lang_arrays, ngrams, counts = [], [], []
    for lang in langs.unique():
        lang_ngrams = CharacterNgrams.of(texts.filter(pc.equal(langs, lang)), order)
        lang_arrays.append(pa.repeat(lang, len(lang_ngrams.distinct)))
        ngrams += lang_ngrams.distinct.view(f"<U{order}").ravel().tolist()
        counts.append(np.bincount(lang_ngrams.uses.values))
    return pa.concat_arrays(lang_arrays), ngrams, np.concatenate(counts)


def _compute_discounts_and_cutoffs(
    ngrams: DataFrame, max_grams: int
) -> tuple[dict, dict]:
    """Return each language's discount per n-gram length and its highest pruned frequency band."""
    aggregates = (
        F.count("*"),
        F.count_if(F.col("count") == 1),
        F.count_if(F.col("count") == 2),
    )
    histogram = ngrams.groupBy("lang", "length", "band").agg(*aggregates).collect()
    counts_of_counts = defaultdict(lambda: defaultdict(lambda: np.ones(2)))
    sizes = defaultdict(int)
    cutoffs = {}
    n_languages = len({row.lang for row in histogram})
    for lang, length, band, size, n1, n2 in sorted(
        histogram, key=lambda row: -row.band
    ):
        counts_of_counts[lang][length] += n1, n2
        sizes[lang] += size
        is_pruned = sizes[lang] * n_languages > max_grams
        cutoffs[lang] = max(cutoffs.get(lang, -1), band if is_pruned else -1)
    discounts = {
        lang: {length: n1 / (n1 + 2 * n2) for length, (n1, n2) in by_length.items()}
        for lang, by_length in counts_of_counts.items()
    }
    return discounts, cutoffs


def _build_model(ngram_counts: pa.Table, discounts: dict[int, float]) -> CharacterModel:
    levels = []
    for length, discount in discounts.items():
        level = ngram_counts.filter(pc.field("length") == length).sort_by("gram")
        ngrams = to_code_points(level["gram"].combine_chunks()).values.reshape(
            -1, length
        )
        probs = (level["count"].to_numpy() - discount) / level["total"].to_numpy()
        levels.append((*_hash_contexts_and_ngrams(ngrams), probs))
    contexts, ngrams, probs = map(np.concatenate, zip(*levels))
    return CharacterModel(
        HashArray.summing(ngrams, probs), HashArray.summing(contexts, probs)
    )
