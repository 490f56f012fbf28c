"""Score document quality with regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text features. Low-quality text varies far more than good
prose, so the classes differ in variance as much as in mean, and each gets its own covariance.
Both are shrunk towards the pooled covariance and towards a diagonal matrix (Friedman, 1989).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.frames import annotate, map_blocks, sanitized_text
from chainloom.llm.hashing import (
    is_any_of,
    lower_ascii,
    find_repeats_within_rows,
    split_words,
)
from chainloom.llm.labels import MAX_LABELS, get_labelled_texts, sample_labels
from chainloom.llm.ragged import mark_group_starts, to_utf8_bytes

FEATURE_NAMES = (
    "word length",
    "spread of word lengths",
    "short words",
    "words with a symbol",
    "words in capitals",
    "exclaiming words",
    "words that end a clause",
    "words equal to the one before",
    "repeated word triples",
)
_SYMBOLS = b"#$%&*<=>\\^_`{|}~"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_VARIANCE_FLOOR = 1e-4


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and feature vector, in ``FEATURE_NAMES`` order.

    Lengths use a log transform and proportions an arcsine square root transform, to bring both
    closer to normal. Proportions exclude the first match so one unusual word cannot skew a short text.
    """
    data = to_utf8_bytes(texts)
    spans = split_words(lower_ascii(data))
    words = spans.hashes()
    log_lengths = np.log(spans.ends - spans.starts)
    n_words = np.maximum(words.lengths, 1)
    last_bytes = data.values[spans.ends - 1]

    def count_per_word(chars: bytes) -> np.ndarray:
        return np.add.reduceat(
            is_any_of(data.values, chars), spans.starts, dtype=np.int32
        )

    repeats_previous = ~mark_group_starts(words.values)
    repeats_previous[words.firsts] = False
    is_repeated_trigram = np.zeros(len(words.values), bool)
    is_repeated_trigram[find_repeats_within_rows(words, 3)[1]] = True
    masks = (
        (log_lengths > 0) & (log_lengths < np.log(4)),
        count_per_word(_SYMBOLS) > 0,
        count_per_word(_CAPITALS) > np.maximum((spans.ends - spans.starts) // 3, 1),
        is_any_of(last_bytes, b"!"),
        is_any_of(last_bytes, b".,;:?"),
        repeats_previous,
        is_repeated_trigram,
    )
    proportions = [np.maximum(words.sums(mask) - 1, 0) / n_words for mask in masks]
    mean = words.sums(log_lengths) / n_words
    std = np.sqrt(words.sums((log_lengths - words.spread(mean)) ** 2) / n_words)
    return words.lengths, np.column_stack([mean, std, *np.arcsin(np.sqrt(proportions))])


@dataclass(frozen=True)
class Gaussian:
    """A class density, with its covariance factored once so that scoring is one matrix product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute ``log(prior * density)``, up to a constant, from the Mahalanobis distance."""
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return self.log_weight - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior for good documents, and the (bad, good) class densities if both were observed."""

    prior: float
    classes: tuple[Gaussian, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Fit the model from each class's sum of outer products of ``[1, *features]``."""
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(priors[1])
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
        ridge = _VARIANCE_FLOOR * np.eye(len(diagonal))
        blended = [(1 - pooling) * cov + pooling * pooled for cov in covariances]
        regularised = [
            (1 - shrinkage) * cov + shrinkage * diagonal + ridge for cov in blended
        ]
        return cls(priors[1], tuple(map(Gaussian.of, means, regularised, priors)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(features), self.prior)
        log_bad, log_good = (density.log_density(features) for density in self.classes)
        return np.exp(log_good - np.logaddexp(log_bad, log_good))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    pooling: float = 0.3,
    shrinkage: float = 0.2,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit a model on at most ``max_labels`` documents labelled good (1) or bad (0).

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by
    ``shrinkage`` towards the overall feature variances. Only aggregated moments are collected to
    the driver. Null labels, tied labels and texts without words are ignored. If either class is
    missing, the model always predicts the smoothed proportion of good labels.
    """
    examples = get_labelled_texts(docs, sample_labels(labels, column, max_labels)).drop(
        "doc_id"
    )
    sums = (
        map_blocks(examples, _compute_moments, "cell int, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for cell, value in sums.collect():
        moments.flat[cell] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Uses only the text. Texts without words, including nulls, score 0.
    """

    def score_block(texts: pa.Array) -> tuple:
        n_words, features = extract_text_features(texts)
        return (np.where(n_words > 0, model.probabilities(features), 0.0),)

    scored = annotate(docs, score_block, "score double", sanitized_text())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_moments(texts: pa.Array, labels: pa.Array) -> tuple:
    n_words, features = extract_text_features(texts)
    design_matrix = np.column_stack([np.ones(len(texts)), features])
    rows_by_class = [
        design_matrix[(labels.to_numpy() == label) & (n_words > 0)] for label in (0, 1)
    ]
    sums = np.stack([rows.T @ rows for rows in rows_by_class]).ravel()
    return np.arange(len(sums)), sums


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
