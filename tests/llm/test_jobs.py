"""Test reports against their reference SQL and evaluate classifiers on held-out labels."""

import hashlib
import shutil
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainloom import sqlfiles
from chainloom.llm import jobs
from tests.comparing import assert_same_table
from tests.llm.corpora import assert_same, collect_results, read_stored_rows

CLASSIFIERS = {"quality": jobs.quality_classifier, "toxic": jobs.toxicity}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "job", [jobs.decontamination, jobs.substring_dedup, jobs.quality_rules]
)
def test_report_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            sqlfiles.load_statement(job.__name__)
        ).to_arrow_table()
    assert_same_table(job(spark, medium_dir).toArrow(), expected)


def test_substring_dedup_normalizes_ascii_whitespace_before_hashing(spark, tmp_path):
    texts = [
        None,
        "",
        " \r\n",
        "\ta\vb\f\fc \n d  ",
        "\xa0a\x85b\u2003\x1c",
        "\x00 a \x00",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    normalized = [b" ".join((text or "").encode().split()) for text in texts]
    expected = [
        (doc_id, hashlib.sha256(text_bytes).hexdigest())
        for doc_id, text_bytes in enumerate(normalized)
    ]
    assert_same(
        collect_results(jobs.substring_dedup(spark, tmp_path), "doc_id", "kept_sha256"),
        expected,
    )


@pytest.mark.parametrize(
    ("column", "least_recall"), [("quality", 0.95), ("toxic", 0.85)]
)
def test_held_out_recall_exceeds_minimum_for_both_classes(
    spark, large_dir, column, least_recall
):
    report = CLASSIFIERS[column](spark, large_dir).toPandas()
    assert report.score.between(0, 1).all()
    assert report.held_out.equals(report.doc_id.map(is_held_out))
    report["label"] = report.doc_id.map(
        dict(read_stored_rows(large_dir, "labels", "doc_id", column))
    )
    holdout = report[report.held_out].dropna()
    assert (holdout.predicted == holdout.label).groupby(
        holdout.label
    ).mean().min() > least_recall


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path, column):
    labels = read_stored_rows(medium_dir, "labels", "doc_id", column)
    flipped_labels = [
        {"doc_id": doc_id, column: label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{medium_dir}/documents.parquet", tmp_path / "documents.parquet")
    reports = [
        CLASSIFIERS[column](spark, input_dir).toArrow()
        for input_dir in (medium_dir, tmp_path)
    ]
    assert_same_table(*reports)
