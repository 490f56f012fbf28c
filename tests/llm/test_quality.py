"""Test the quality classifier and the quality rules."""

from random import Random

import numpy as np
import pytest

from chainloom.llm import jobs
from chainloom.llm.labels import sample_labels
from chainloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from chainloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.builders import frame
from tests.comparing import shuffled_columns
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same,
    documents,
    generate_text,
    collect_results,
    tangled,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0, 3, (40, 3)) @ rng.random((3, 3)),
        rng.normal(1, 1, (160, 3)),
    ]
    design_matrices = [
        np.column_stack([np.ones(len(rows)), rows]) for rows in class_samples
    ]
    model = QualityModel.from_moments(
        np.stack([rows.T @ rows for rows in design_matrices]), 0.25, 0.5
    )

    features, densities = np.vstack(class_samples), []
    class_covariances = [np.cov(rows.T, bias=True) for rows in class_samples]
    for rows, covariance in zip(class_samples, class_covariances):
        blended_cov = 0.75 * covariance + 0.25 * (
            0.2 * class_covariances[0] + 0.8 * class_covariances[1]
        )
        shrunk_cov = 0.5 * blended_cov + np.diag(0.5 * features.var(axis=0) + 1e-4)
        centered = features - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        densities.append(
            (len(rows) + 1) * np.exp(-distances / 2) / np.linalg.det(shrunk_cov) ** 0.5
        )
    assert model.probabilities(features) == pytest.approx(densities[1] / sum(densities))


def test_sample_labels_applies_majority_vote_and_row_limit(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 0),
        (5, 7),
        (6, 0),
    ]
    labels_df = frame(spark, rows, LABELS_SCHEMA)
    majority_df = sample_labels(labels_df, "quality", 9).frame
    assert sorted(collect_results(majority_df, "*")) == [(1, 1), (4, 0), (6, 0)]
    assert sample_labels(labels_df, "quality", 2).rows == 2


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1), (3, 0)], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "some words"), (2, "MORE!!"), (3, None)])
    scored_df = score_quality(
        docs, fit_quality_model(docs, frame(spark, labels, LABELS_SCHEMA))
    )
    assert sorted(collect_results(scored_df, "doc_id", "score")) == [
        (1, score),
        (2, score),
        (3, 0.0),
    ]


def test_rule_counts_and_boilerplate_match_brute_force(spark):
    rng = Random(8)
    footers = [
        "Page 1 of 9",
        "page 2, OF 7",
        "© Ägir",
        "© ägir",
        "----",
        "",
        " ",
        "$5 & <up>",
    ]
    docs = [
        (
            doc_id,
            text and "\n".join([text, *rng.choices(footers, k=3)]),
            rng.choice([*"ab", None]),
        )
        for doc_id, text in tangled(8, size=120)
    ]
    docs += [docs[20]] * 6 + [(*docs[21][:2], "c")]
    result_df = apply_quality_rules(
        documents(spark, docs, SOURCE_DOCS_SCHEMA),
        limits=QualityThresholds(max_line_share=0.3),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *brute_force.rule_counts(text), lines)
        for (doc_id, text, _), lines in zip(
            docs, brute_force.boilerplate_lines(docs, 4, 0.3)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same(
        collect_results(result_df, "doc_id", *count_columns, "removed_lines"), expected
    )


def test_rejects_documents_that_are_mostly_host_boilerplate(spark):
    rng = Random(9)
    boilerplate = generate_text(rng, 30)
    bodies = [generate_text(rng, size) for size in (19, 29, 30, 80, 80, 1)]
    docs = [
        (n, f"{boilerplate}\n{body}", "big" if n < 5 else "small")
        for n, body in enumerate(bodies)
    ]
    result_df = apply_quality_rules(documents(spark, docs, SOURCE_DOCS_SCHEMA))
    actual = sorted(
        collect_results(result_df, "doc_id", "base_failed", "kept", "kept_text")
    )
    assert [row[1:3] for row in actual] == [(False, False)] * 2 + [(False, True)] * 4
    assert [row[3] for row in actual] == [*bodies[:5], docs[5][1]]


def test_quality_rules_job_does_not_shuffle_text_column(spark, small_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled = shuffled_columns(jobs.quality_rules(spark, small_dir))
    assert "n_words" in shuffled and "text" not in shuffled
