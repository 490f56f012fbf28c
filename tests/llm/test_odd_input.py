"""Test every operator and stage on empty tables, nulls, long texts and column name conflicts."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from chainloom.llm import byte_bpe, jobs
from chainloom.llm.decontamination import find_contamination
from chainloom.llm.jaccard_join import jaccard_components
from chainloom.llm.language_id import fit_language_model, identify_language
from chainloom.llm.quality_classifier import fit_quality_model, score_quality
from chainloom.llm.quality_rules import apply_quality_rules
from chainloom.llm.substring_dedup import remove_repeated_passages
from chainloom.llm.suffix_dedup import remove_repeated_bytes
from chainloom.llm.token_counts import UnigramModel, count_tokens
from chainloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import frame
from tests.llm.corpora import documents, generate_text, collect_results

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_WORDS = 200_000
SHARED_SUFFIX = " ".join(f"ending{i:02d}" for i in range(30))
LONG_TEXT = f"{generate_text(Random(0), LONG_WORDS)}\nidiot {SHARED_SUFFIX}"
ROWS = [
    (1, SHARED_SUFFIX, "en", "a", None),
    (2, LONG_TEXT, "xx", None, len(LONG_TEXT)),
    *[
        (3, None, None, None, None),
        (4, "", "en", "a", 0),
        (None, "no id", None, "a", 5),
    ],
    *[(5, "twice the same", "en", "a", 14)] * 2,
]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key own fact result row count label positions bucket node root host lines gram Anchor a.b "
    "score n_words n_removed n_tokens component_id copies removed_spans kept token_offsets hits"
).split()


def labels(docs: DataFrame) -> DataFrame:
    rows = [(1, 0, 0), (2, 1, 1), (3, 1, None), (None, 0, 0), (5, None, 0), (77, 1, 1)]
    return frame(docs.sparkSession, rows, "doc_id long, quality int, toxic int")


def items(docs: DataFrame) -> DataFrame:
    schema = "item_id long, text string, words string"
    return frame(docs.sparkSession, [(1, SHARED_SUFFIX, "clash")], schema)


def round_trip(docs: DataFrame) -> DataFrame:
    tokenizer = byte_bpe.ByteBpe.from_file(
        jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE)
    )
    return byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer)


def characters(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, UnigramModel({}, byte_fallback=False))


def language(docs: DataFrame) -> DataFrame:
    return identify_language(docs, fit_language_model(docs))


def quality(docs: DataFrame) -> DataFrame:
    return score_quality(docs, fit_quality_model(docs, labels(docs)))


def toxicity(docs: DataFrame) -> DataFrame:
    return score_toxicity(docs, fit_toxicity_model(docs, labels(docs)))


# Name -> (operator, SQL expression to check, expected for the long text, expected for null text).
OPERATORS = {
    "bytes": (remove_repeated_bytes, "n_removed", len(SHARED_SUFFIX), 0),
    "passages": (remove_repeated_passages, "n_removed", 30, 0),
    "components": (jaccard_components, "component_id + n_shingles div 199900", 3, 3),
    "contamination": (
        lambda docs: find_contamination(docs, items(docs)),
        "n_hit",
        30,
        0,
    ),
    "rules": (apply_quality_rules, "n_kept_words", LONG_WORDS + 31, 0),
    "tokens": (round_trip, "length(decoded)", len(LONG_TEXT.encode()), 0),
    "counts": (characters, "n_tokens", len(LONG_TEXT) + 1, 0),
    "language": (language, "lang_pred", "xx", "und"),
    "quality": (quality, "predicted", 1, 0),
    "toxicity": (toxicity, "array_contains(toxic_terms, 'idiot*')", True, False),
}
# The doc_id values each stage is expected to retain from ROWS.
KEPT_IDS = {
    "quality_classifier": [1, 2, 5, 5, None],
    "jaccard_join": [1, 2, 3, 4, 5, None],
    "substring_dedup": [1, 2, 3, 4, 5, 5, None],
    "decontamination": [3, 4, 5, 5, None],
    "byte_bpe": [1, 2, 3, 4, 5, 5, None],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> dict:
    """Run all operators and stages concurrently on the edge-case rows and on empty input.

    Returns futures keyed by ``(name, has_rows)``.
    """
    data_dir = tmp_path_factory.mktemp("odd")
    labels(spark.range(0)).where("quality = 1").write.parquet(
        str(data_dir / "labels.parquet")
    )
    items(spark.range(0)).write.parquet(str(data_dir / "benchmark.parquet"))

    def run(name: str, rows: list) -> DataFrame:
        session = spark.newSession()
        docs = documents(session, rows, SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        )
        if name in OPERATORS:
            return OPERATORS[name][0](docs)
        return dict(corpus_pipeline.STAGES)[name](session, docs, str(data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, bool(rows)): pool.submit(run, name, rows)
            for name in OPERATORS | KEPT_IDS
            for rows in (ROWS, [])
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_without_truncating_long_text(outcomes, name):
    _, check_expr, expected_for_long, expected_for_null = OPERATORS[name]
    result_df = outcomes[name, True].result()
    actual = result_df.selectExpr(
        "doc_id", check_expr, "array(key, own, fact, result, `a.b`)"
    ).collect()
    values_by_id = {doc_id: value for doc_id, value, _ in actual}
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(row[0]) for row in ROWS
    )
    assert [values_by_id[2], values_by_id[3]] == [expected_for_long, expected_for_null]
    assert name == "components" or values_by_id[4] == expected_for_null
    assert len({row[:2] for row in actual}) == len(ROWS) - 1
    assert all(row[2] == ["mine"] * 5 for row in actual)
    assert len(result_df.columns) == len(
        {column.lower() for column in result_df.columns}
    )


@pytest.mark.parametrize("name", KEPT_IDS)
def test_stage_retains_expected_rows_and_preserves_input_columns(outcomes, name):
    result_df = outcomes[name, True].result()
    passthrough_columns = [
        f"`{column}`"
        for column in CONFLICTING_COLUMNS
        if (name, column) != ("byte_bpe", "n_tokens")
    ]
    actual = collect_results(result_df, "doc_id", *passthrough_columns)
    assert sorted((row[0] for row in actual), key=str) == KEPT_IDS[name]
    assert {value for row in actual for value in row[1:]} == {"mine"}
    input_columns = [*SCHEMA.replace(",", "").split()[::2], *CONFLICTING_COLUMNS]
    assert name == "byte_bpe" or result_df.columns == input_columns


@pytest.mark.parametrize("name", OPERATORS | KEPT_IDS)
def test_empty_input_returns_no_rows_with_same_output_schema(outcomes, name):
    empty_df, populated_df = (
        outcomes[name, has_rows].result() for has_rows in (False, True)
    )
    assert empty_df.collect() == [] and empty_df.dtypes == populated_df.dtypes
