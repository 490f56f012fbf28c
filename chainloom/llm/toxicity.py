"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick.

A term is a word or phrase, or a stem if it ends in ``*``. A small built-in lexicon is the default,
and ``fit_toxicity_model`` extends it with terms learned from labelled documents in any language.
"""

from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.folding import normalize_texts
from chainloom.llm.frames import annotate, map_blocks, stage, sanitized_text
from chainloom.llm.hashing import hash_ngrams, split_words
from chainloom.llm.labels import MAX_LABELS, get_labelled_texts, sample_labels
from chainloom.llm.ragged import to_utf8_bytes

# Common English insults and threats, weighted by how reliably each indicates abuse.
TOXIC_TERM_WEIGHTS = {
    "asshole*": 1.0,
    "bastard*": 0.9,
    "bitch*": 0.9,
    "cretin*": 0.9,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 0.9,
    "i hate you": 0.8,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser*": 0.7,
    "moron*": 0.9,
    "pathetic": 0.6,
    "scum*": 0.8,
    "shit*": 0.8,
    "shut up": 0.6,
    "stupid*": 0.7,
    "trash": 0.5,
    "worthless": 0.6,
}
# Allowlist of benign phrases. Term matches inside them are ignored.
EXCEPTION_PHRASES = (
    "bastard file",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "not an idiot",
    "not stupid",
    "pathetic fallacy",
    "pond scum",
    "shitake",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# Smoothing added to each word count, so one match in a very short text is not overweighted.
LENGTH_PRIOR = 20
STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
_CONFIDENCE_Z = 2.0
# A term's weight is its certainty raised to this power, so low-certainty terms mostly break ties.
_WEIGHT_POWER = 4
_STRENGTH_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon with exception phrases and a logistic calibration of match strength.

    Strength is the square root of the matched weight per word.
    """

    weights: dict[str, float] = field(default_factory=TOXIC_TERM_WEIGHTS.copy)
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    intercept: float = -5.0
    slope: float = 70.0

    def strengths(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the match strength and the distinct matched terms of each text."""
        strengths, terms = np.zeros(len(texts)), []
        for row, text in enumerate(normalize_texts(texts)):
            matched_terms = self._matches(f" {text} ")
            weight = sum(self.weights[term] for term in matched_terms)
            strengths[row] = np.sqrt(weight / (text.count(" ") + 1 + LENGTH_PRIOR))
            terms.append(sorted(set(matched_terms)))
        return strengths, terms

    def _matches(self, text: str) -> list[str]:
        """Return the highest-weight term starting at each word, ignoring any inside exceptions."""
        if not len(self._automaton):
            return []
        matches = sorted(
            (end - length, -weight, end, term)
            for end, (length, weight, term) in self._automaton.iter(text)
        )
        terms_by_start, exception_end = {}, -1
        for start, _, end, term in matches:
            if not term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms_by_start.setdefault(start, term)
        return list(terms_by_start.values())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton that matches terms and exception phrases.

        Patterns include their word boundaries. Exceptions have infinite weight and an empty term.
        """
        entries = sorted((weight, term, term) for term, weight in self.weights.items())
        entries += [(np.inf, "", phrase) for phrase in self.exceptions]
        automaton = ahocorasick.Automaton()
        normalized_phrases = normalize_texts(
            pa.array([phrase for _, _, phrase in entries], pa.string())
        )
        for (weight, term, raw_phrase), normalized in zip(entries, normalized_phrases):
            pattern = (
                f" {normalized}" if raw_phrase.endswith("*") else f" {normalized} "
            )
            if normalized:
                automaton.add_word(pattern, (len(pattern), weight, term))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), the matched ``toxic_terms``, their
    ``strength``, and ``predicted``, which is 1 when ``score >= threshold``.

    Uses only the text and requires no shuffle. Texts with no matches, including null and empty
    ones, get the model's minimum score. ``model`` defaults to the built-in lexicon.
    """
    model = model or ToxicityModel()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "strength double, toxic_terms array<string>"
    return (
        annotate(
            docs,
            lambda texts: broadcast_model.value.strengths(texts),
            schema,
            sanitized_text(),
        )
        .withColumn(
            "score", 1 / (1 + F.exp(-model.intercept - model.slope * F.col("strength")))
        )
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    base_model: ToxicityModel | None = None,
    min_certainty: float = 0.35,
    max_terms: int = 20_000,
    max_labels: int = MAX_LABELS,
) -> ToxicityModel:
    """Extend ``base_model`` using up to ``max_labels`` documents labelled toxic (1) or not (0).

    The certainty of a word or stem measures how far the lower confidence bound of its toxic rate
    exceeds the base rate. The top ``max_terms`` terms with at least ``min_certainty`` are added to
    the lexicon, and the model is then calibrated on the labels. Null and tied labels are ignored.
    Returns ``base_model`` unchanged unless both classes are present.
    """
    base_model = base_model or ToxicityModel()
    sample = sample_labels(labels, label_column, max_labels)
    # Near-duplicates usually share their minimum shingle hash. Deduplicate on it so that repetition
    # alone does not make their words look toxic.
    deduplicated = stage(
        annotate(
            get_labelled_texts(docs, sample), _min_shingles, "shingle long", "text"
        )
        .groupBy("shingle", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("shingle"),
        share=F.avg("label"),
    )
    if deduplicated.measures["share"] in (None, 0, 1):
        return base_model
    examples = get_labelled_texts(docs, deduplicated).drop("doc_id")
    terms = _compute_term_certainties(examples, deduplicated.measures["share"])
    ranked_terms = terms.where(F.col("certainty") >= min_certainty).orderBy(
        F.desc("certainty"), "term"
    )
    learned_weights = {
        term: max(certainty**_WEIGHT_POWER, base_model.weights.get(term, 0))
        for term, certainty in ranked_terms.limit(max_terms).collect()
    }
    model = replace(base_model, weights=base_model.weights | learned_weights)
    strength_bin = F.round(F.col("strength") * _STRENGTH_STEPS) / _STRENGTH_STEPS
    histogram = (
        score_toxicity(examples, model).groupBy(strength_bin, "label").count().collect()
    )
    for table in (sample, deduplicated):
        table.discard()
    return _calibrate_model(model, *np.array(sorted(histogram), float).T)


def _min_shingles(texts: pa.Array) -> tuple:
    words = split_words(to_utf8_bytes(texts)).hashes()
    shingles = np.where(words.fits(5), hash_ngrams(words.values, 5), words.values).view(
        np.int64
    )
    min_hashes = np.zeros(len(words), np.int64)
    min_hashes[words.lengths > 0] = np.minimum.reduceat(shingles, words.firsts)
    return (min_hashes,)


def _count_document_frequencies(texts: pa.Array, labels: pa.Array) -> tuple:
    """Return each word with its document frequency across all texts and across toxic texts."""
    doc_counts, toxic_counts = Counter(), Counter()
    for text, label in zip(normalize_texts(texts), labels.to_pylist()):
        words = set(text.split())
        doc_counts.update(words)
        if label:
            toxic_counts.update(words)
    return (
        list(doc_counts),
        list(doc_counts.values()),
        [toxic_counts.get(word, 0) for word in doc_counts],
    )


def _compute_term_certainties(examples: DataFrame, base_rate: float) -> DataFrame:
    """Score each word and stem by the Wilson lower bound of its toxic rate, above ``base_rate``."""
    aggregations = F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.left("word", F.lit(length)), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    total_count = F.col("uses")
    toxic_count = F.col("toxic")
    z = _CONFIDENCE_Z
    margin = z * F.sqrt(toxic_count * (1 - toxic_count / total_count) + z**2 / 4)
    lower_bound = (toxic_count + z**2 / 2 - margin) / (total_count + z**2)
    return (
        map_blocks(
            examples,
            _count_document_frequencies,
            "word string, uses long, toxic long",
            1 << 21,
        )
        .where(F.length("word") <= _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*aggregations)
        .withColumn("term", F.explode(F.array_compact(F.array("word", *stems))))
        .groupBy("term")
        .agg(*aggregations)
        .select(
            "term", ((lower_bound - base_rate) / (1 - base_rate)).alias("certainty")
        )
    )


def _calibrate_model(
    model: ToxicityModel, strengths: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> ToxicityModel:
    """Fit the logistic intercept and slope by grid search, with the current values as a prior."""
    intercepts, slopes = np.meshgrid(
        np.linspace(-12, -1, 45), np.geomspace(10, 400, 45)
    )
    logits = intercepts[..., None] + slopes[..., None] * strengths
    loss = (np.logaddexp(0, logits) - labels * logits) @ counts
    loss += (intercepts - model.intercept) ** 2 / 2 + 8 * np.log(
        slopes / model.slope
    ) ** 2
    best_index = loss.argmin()
    return replace(
        model,
        intercept=float(intercepts.flat[best_index]),
        slope=float(slopes.flat[best_index]),
    )
