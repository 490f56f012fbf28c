"""Identify each document's language by the character model with the lowest cross-entropy."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm import kneser_ney
from chainloom.llm.frames import annotate, map_blocks, stage, sanitized_text
from chainloom.llm.kneser_ney import BLOCK_BYTES, CharacterNgrams, CharacterModel

UNDETERMINED = "und"

# Hold out one in this many texts for calibration, if the language has enough training texts.
_CALIBRATION_MODULUS = 10
_MIN_TRAINING_TEXTS = 20
_INVERSE_TEMPERATURES = 2.0 ** np.arange(-2, 5.5, 0.5)
# Beyond roughly this many characters, topic variation outweighs sampling noise.
_NOISE_FLOOR_LENGTH = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models with parameters calibrated on held-out texts.

    ``usual`` is each language's median cross-entropy, ``limit`` is the rejection threshold on the
    noise-scaled excess over that median, and ``sharpness`` is the softmax inverse temperature.
    """

    models: dict[str, CharacterModel]
    order: int
    usual: dict[str, float] = field(default_factory=dict)
    limit: float = np.inf
    sharpness: float = 2.0

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's scored length and cross-entropy (bits per character) per language."""
        ngrams = CharacterNgrams.of(texts, self.order)
        suffix_hashes = kneser_ney.hash_suffixes(ngrams.distinct)
        ngram_ids = ngrams.uses
        bits = np.zeros((len(texts), len(self.models)))
        for index, model in enumerate(self.models.values()):
            bits[:, index] = ngram_ids.sums(
                -np.log2(model.probabilities(suffix_hashes)).take(ngram_ids.values)
            )
        return ngram_ids.lengths, bits / np.maximum(ngram_ids.lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple:
        lengths, entropies = self.entropies(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores, min_entropies = np.zeros((2, len(texts)))
        scorable = (lengths > 0) & bool(self.models)
        rejected = ~scorable
        if scorable.any():
            lengths = lengths[scorable]
            entropies = entropies[scorable]
            predictions[scorable] = np.array(list(self.models), object)[
                entropies.argmin(axis=1)
            ]
            min_entropies[scorable] = entropies.min(axis=1)
            scores[scorable] = np.exp(
                _log_posteriors(lengths, entropies, self.sharpness).max(axis=1)
            )
            medians = np.array(
                [self.usual.get(lang, np.inf) for lang in predictions[scorable]]
            )
            rejected[scorable] = (min_entropies[scorable] - medians) / _noise_scale(
                lengths
            ) > self.limit
        return predictions, scores, pa.array(min_entropies, mask=~scorable), rejected

    def trials(self, texts: pa.Array, langs: pa.Array) -> tuple:
        """Compute each text's true-language entropy, noise scale and log loss per temperature."""
        lengths, entropies = self.entropies(texts)
        rows = np.flatnonzero(lengths)
        langs, lengths, entropies = langs.take(rows), lengths[rows], entropies[rows]
        lang_to_index = {lang: index for index, lang in enumerate(self.models)}
        targets = np.arange(len(rows)), [
            lang_to_index[lang] for lang in langs.to_pylist()
        ]
        losses = [
            -_log_posteriors(lengths, entropies, beta)[targets]
            for beta in _INVERSE_TEMPERATURES
        ]
        return (
            langs,
            entropies[targets],
            _noise_scale(lengths),
            np.transpose(losses).tolist(),
        )


def fit_language_model(
    docs: DataFrame,
    column: str = "lang",
    order: int = 4,
    max_grams: int = 2_000_000,
    rejection_rate: float = 0.005,
) -> LanguageModel:
    """Fit a model for the languages in ``column``, holding out about 10% of texts for calibration.

    ``max_grams`` bounds the model size, at up to 32 bytes per n-gram. The threshold is calibrated
    to reject about ``rejection_rate`` of texts in a trained language. Rows with a null language or
    no letters are ignored. With too few texts to calibrate on, the threshold is disabled.
    """
    examples = docs.select(
        sanitized_text().alias("text"), F.col(column).cast("string").alias("lang")
    )
    examples = examples.where("lang is not null")
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    train_counts = (
        examples.where(~is_sampled)
        .groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .collect()
    )
    eligible_langs = [
        lang for lang, count in train_counts if count >= _MIN_TRAINING_TEXTS
    ]
    is_holdout = is_sampled & F.col("lang").isin(eligible_langs)
    model = LanguageModel(
        kneser_ney.fit_character_models(examples.where(~is_holdout), order, max_grams),
        order,
    )
    holdout = examples.where(is_holdout & F.col("lang").isin(list(model.models)))
    return _calibrate_model(model, holdout, rejection_rate) if eligible_langs else model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is the trained language with the lowest cross-entropy, with ties broken by name.
    ``rejected`` flags texts whose cross-entropy is unusually high for that language, suggesting an
    unknown one. Uses only the text and requires no shuffle. Texts without letters, including nulls,
    get ``und`` with score 0, as do all texts if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double, cross_entropy double, rejected boolean",
        sanitized_text(),
        block_bytes=BLOCK_BYTES,
    )


def _noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 / lengths + 1 / _NOISE_FLOOR_LENGTH)


def _log_posteriors(
    lengths: np.ndarray, entropies: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    logits = -inverse_temperature * entropies * np.sqrt(lengths)[:, None]
    return np.minimum(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True), 0)


def _calibrate_model(
    model: LanguageModel, holdout: DataFrame, rejection_rate: float
) -> LanguageModel:
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)
    schema = "lang string, entropy double, noise double, losses array<double>"
    metrics = stage(
        map_blocks(
            holdout,
            lambda *block: broadcast_model.value.trials(*block),
            schema,
            BLOCK_BYTES,
        ),
        losses=F.array(
            *(
                F.sum(F.col("losses")[index])
                for index in range(len(_INVERSE_TEMPERATURES))
            )
        ),
    )
    if metrics.rows:
        by_language = metrics.frame.groupBy("lang")
        medians = dict(by_language.agg(F.percentile_approx("entropy", 0.5)).collect())
        median_map = F.map_from_arrays(
            F.lit(list(medians)), F.lit(list(medians.values()))
        )
        excess = (F.col("entropy") - median_map[F.col("lang")]) / F.col("noise")
        threshold = metrics.frame.agg(
            F.percentile_approx(excess, 1 - rejection_rate)
        ).first()[0]
        inverse_temperature = _INVERSE_TEMPERATURES[
            np.argmin(list(metrics.measures["losses"]))
        ]
        model = replace(
            model, usual=medians, limit=threshold, sharpness=inverse_temperature
        )
    metrics.discard()
    return model
