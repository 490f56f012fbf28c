"""Test language models against the reference formula and check accuracy on held-out texts."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm import jobs, kneser_ney
from chainloom.llm.language_id import fit_language_model, identify_language
from tests.llm.corpora import (
    documents,
    generate_text,
    collect_results,
    read_stored_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "ka": ["ka", "lo", "mi", "su"],
    "zh": ["zhe", "ro", "ст", "um"],
    "qw": ["qw", "yx", "pf"],
}


def reference_bits_per_char(training_texts: list[str], text: str) -> float:
    """Compute bits per character under a Kneser-Ney trigram model. Expects lowercase words."""

    def extract_trigrams(words: str) -> list[str]:
        return [f"  {words} "[start : start + 3] for start in range(len(words) + 1)]

    counts = {
        3: Counter(gram for words in training_texts for gram in extract_trigrams(words))
    }
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 1 / kneser_ney.ALPHABET_SIZE
        gram_counts = counts[len(gram)]
        backoff_prob = probability(gram[1:])
        n1, n2 = (
            1 + list(gram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in gram_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        return (
            max(gram_counts[gram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return -np.mean([np.log2(probability(gram)) for gram in extract_trigrams(text)])


def test_entropies_match_interpolated_kneser_ney(spark):
    rng = Random(1)
    training_texts = [
        generate_text(rng, 12, SYLLABLES_BY_LANGUAGE["ka"]) for _ in range(5)
    ]
    rows = [
        (n, text.upper().replace(" ", ", 7 "), "ka")
        for n, text in enumerate(training_texts)
    ]
    model = fit_language_model(
        documents(spark, [*rows, (9, "zzz", None)], LABELLED_SCHEMA), order=3
    )
    texts = [
        generate_text(rng, 9, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    expected = [reference_bits_per_char(training_texts, text) for text in texts]
    assert model.entropies(pa.array(texts))[1].ravel() == pytest.approx(expected)


def test_pruned_model_respects_max_grams_and_stays_normalized(spark):
    rows = [(1, generate_text(Random(2), 500), "x")]
    (model,) = kneser_ney.fit_character_models(
        documents(spark, rows, LABELLED_SCHEMA), 3, max_grams=60
    ).values()
    grams = np.array(
        [[ord("k"), ord("a"), last] for last in range(kneser_ney.ALPHABET_SIZE)],
        np.uint32,
    )
    assert 0 < len(model.grams.hashes) <= 60
    assert model.probabilities(kneser_ney.hash_suffixes(grams)).sum() == pytest.approx(
        1
    )


def test_rejects_unseen_language_and_accepts_trained_languages(spark):
    rng = Random(3)
    rows = [
        (n, generate_text(rng, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n in range(700)
        for lang in SYLLABLES_BY_LANGUAGE
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(docs.where("doc_id < 600 and lang != 'qw'"))
    predictions_df = identify_language(docs.where("doc_id >= 600"), model)
    confusion_counts = Counter(
        collect_results(predictions_df.where("not rejected"), "lang", "lang_pred")
    )
    assert (
        confusion_counts.keys() == {("ka", "ka"), ("zh", "zh")}
        and confusion_counts.total() >= 190
    )


def test_handles_texts_without_letters_ties_and_empty_model(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "12 € ?"), (4, "same")])
    training_df = documents(
        spark, [(1, "same", "b"), (2, "same", "a"), (3, "42", "c")], LABELLED_SCHEMA
    )
    predictions_df = identify_language(docs, fit_language_model(training_df))
    assert sorted(collect_results(predictions_df, "doc_id", "lang_pred", "score")) == [
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        (4, "a", pytest.approx(0.5)),
    ]
    untrained_predictions_df = identify_language(
        docs, fit_language_model(training_df.limit(0))
    )
    assert set(collect_results(untrained_predictions_df, "lang_pred", "score")) == {
        ("und", 0.0)
    }


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    true_languages = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    report = jobs.language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(true_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in report
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in report
                if row.held_out
            ]
        )
        > 0.98
    )
