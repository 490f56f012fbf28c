"""Each operator as a job of ``(spark, data_dir)`` that reports on all of ``documents.parquet``.

A report has one narrow row per document. Where an operator gives a text or a list, the report has
its SHA-256 digest, so that two runs can be compared cheaply. The classifiers hold out a fixed part
of the documents and say which, so that their accuracy can be read from the report.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import byte_bpe
from chainloom.llm.decontamination import find_contamination
from chainloom.llm.jaccard_join import jaccard_components
from chainloom.llm.language_id import fit_language_model, identify_language
from chainloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from chainloom.llm.quality_rules import apply_quality_rules
from chainloom.llm.ragged import Ragged
from chainloom.llm.substring_dedup import remove_repeated_passages
from chainloom.llm.suffix_dedup import remove_repeated_bytes
from chainloom.llm.token_counts import UnigramModel, count_tokens
from chainloom.llm.toxicity import fit_toxicity_model, score_toxicity

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(folder, name)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return fit_quality_model(docs, _read_training_labels(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and report the result."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    model = fit_language_model(docs.where(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_components(docs, n=4, threshold=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 10-word benchmark windows and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and report the result."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    words = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_file(
        resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    schema_ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = byte_bpe.round_trip(docs, tokenizer, _compute_token_digests, schema_ddl)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(spark, docs, data_dir), threshold=0.7
    )
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and whether enough text remains after removing source boilerplate."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) as n_removed_lines",
        "n_kept_words",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over a SentencePiece vocabulary."""
    model = UnigramModel.from_file(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.select("doc_id", "n_pretokens", "n_tokens")


def _in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``folds`` is ``fold``; false for null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def _is_label_held_out() -> Column:
    return _in_fold(2, folds=4)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_label_held_out())


def _compute_token_digests(texts: pa.Array, ids: Ragged, decoded: Ragged) -> tuple:
    id_digests = [hashlib.sha256(row.astype("<u4")).hexdigest() for row in ids]
    return ids.lengths, id_digests, [hashlib.sha256(row).hexdigest() for row in decoded]
