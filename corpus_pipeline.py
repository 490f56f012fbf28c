"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage consumes the previous stage's output. ``sf_dir`` contains ``documents.parquet``, the
quality labels in ``labels.parquet`` and the ``benchmark.parquet`` to decontaminate against. All
stages except the last preserve their input columns, regardless of name. Empty input produces
empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm import byte_bpe, jobs
from chainloom.llm.decontamination import drop_contaminated
from chainloom.llm.frames import stage
from chainloom.llm.jaccard_join import drop_near_duplicates
from chainloom.llm.quality_classifier import score_quality
from chainloom.llm.ragged import Ragged
from chainloom.llm.substring_dedup import remove_repeated_passages
from chainloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    If the labels do not cover both classes, every text with at least one word is kept. Duplicate
    rows are kept or dropped together.
    """
    model = jobs.train_quality_model(spark, docs, sf_dir)
    scored_df = score_quality(_wrap_row_in_struct(docs), model)
    return scored_df.where("predicted = 1" if model.classes else "score > 0").select(
        "row.*"
    )


def keep_one_of_each_family(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster.

    Documents match when their 5-word shingles have a Jaccard similarity of at least 0.8. Duplicate
    rows collapse to one. Rows with no words or a null ``doc_id`` never match.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed, including null or empty
    texts and rows with a null ``doc_id``, are unchanged. Duplicate rows get the same result.
    """
    deduplicated_df = remove_repeated_passages(_wrap_row_in_struct(docs), window=13)
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    row = F.col("row")
    for name, dtype in docs.dtypes:
        if name in new_values:
            value = F.when(F.col("n_removed") > 0, new_values[name].cast(dtype))
            row = row.withField(name, value.otherwise(F.col("row")[name]))
    filtered_df = deduplicated_df.where("n_removed = 0 or n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing 10 consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``token_ids`` and a ``round_trip`` validation flag.

    Null and empty texts produce no tokens. No rows are dropped.
    """
    tokenizer = byte_bpe.ByteBpe.from_file(
        jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE)
    )
    output_schema = "n_tokens long, token_ids array<int>, round_trip boolean"
    encoded_df = byte_bpe.round_trip(
        docs, tokenizer, _check_token_round_trip, output_schema
    )
    return encoded_df.drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_family),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor recomputes at most part of one stage. A checkpoint is deleted once the next is written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, transform in STAGES:
        checkpoint = stage(transform(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def _check_token_round_trip(texts: pa.Array, ids: Ragged, decoded: Ragged) -> tuple:
    return (
        ids.lengths,
        ids.to_lists(),
        pc.equal(decoded.to_binary(), texts.cast(pa.binary())),
    )


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that result columns cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("sf_dir", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.sf_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
