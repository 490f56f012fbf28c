"""Test text normalization, term matching and training. The insults are synthetic test data."""

from random import Random

import pyarrow as pa
import pytest

from chainloom.llm.folding import normalize_texts
from chainloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.builders import frame
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!!!", ["idiot*"]),
        ("1d10t, 1oser, $cum and stup!d", ["idiot*", "loser*", "scum*", "stupid*"]),
        ("mоrοn ｔｒａｓｈ", ["moron*", "trash"]),
        ("id​io­t", ["idiot*"]),
        ("just SHUT -\n up", ["shut up"]),
        ("an oxymoron, trashy, 10107, trash$$$", ["trash"]),
        ("the trash can holds pond scum, a knee-jerk reply", []),
        ("trash in the trash can", ["trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_allowlisted_phrases(text, terms):
    assert ToxicityModel().strengths(pa.array(["shut", text, "up"]))[1] == [
        [],
        terms,
        [],
    ]


def test_normalization_preserves_numbers_and_accents():
    assert normalize_texts(pa.array([" Ré 455 a55!", "", "​", "@"])) == [
        "ré 455 ass",
        "",
        "",
        "",
    ]


def test_score_uses_max_term_weight_per_word_and_normalizes_by_length(spark):
    model = ToxicityModel({"bad*": 0.25, "badge": 1.0, "ba*": 0.25}, ())
    strengths, _ = model.strengths(
        pa.array(["badge badger " + "x " * 3, "badge " + "x " * 79])
    )
    assert strengths**2 == pytest.approx([1.25 / 25, 1 / 100])
    docs = [(1, "you idiot"), (2, "idiot " + "and so on " * 500), (3, None)]
    scored_df = score_toxicity(documents(spark, docs))
    assert sorted(collect_results(scored_df, "doc_id", "predicted")) == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_learns_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(4)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 30)} grum{generate_text(rng, 1)}" for _ in range(2)
        )

    duplicated_text = f"{generate_toxic_text()} innocent"
    texts = [generate_toxic_text() for _ in range(20)] + [
        apply_random_edits(rng, duplicated_text, 1) for _ in range(30)
    ]
    texts += [generate_text(rng, 60) for _ in range(200)]
    labels_df = frame(
        spark, [(n, int(n < 50)) for n in range(250)], "doc_id long, toxic int"
    )
    docs = documents(spark, list(enumerate(texts)))
    model = fit_toxicity_model(docs, labels_df)
    held_out_rows = [
        (1, f"{generate_text(rng, 40)} GRUMpy grumble"),
        (2, f"{generate_text(rng, 40)} innocent innocent"),
    ]
    scored_df = score_toxicity(documents(spark, held_out_rows), model)
    assert sorted(collect_results(scored_df, "doc_id", "predicted")) == [(1, 1), (2, 0)]
    assert fit_toxicity_model(docs, labels_df.where("toxic = 0")) == ToxicityModel()
