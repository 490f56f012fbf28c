"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from chainloom.llm import byte_bpe, jobs
from tests.llm.corpora import apply_random_edits, generate_text, collect_results


def test_pipeline_applies_each_filter_and_retains_clean_documents(spark, tmp_path):
    rng = Random(11)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(40)}
    low_quality_texts = {
        100 + i: generate_text(rng, 90).replace(" ", "### ") for i in range(12)
    }
    benchmark_text = generate_text(rng, 25)
    unique_text = generate_text(rng, 150)
    duplicate_passage = " ".join(clean_texts[3].split()[20:80])
    texts = clean_texts | low_quality_texts
    texts |= {
        200: clean_texts[1],
        201: apply_random_edits(rng, clean_texts[2], 2),
        202: f"{duplicate_passage} {unique_text}",
        203: duplicate_passage,
    }
    texts |= {204: f"{generate_text(rng, 150)} {benchmark_text}"}
    tables = {
        "documents": [
            dict(doc_id=n, text=text, n_chars=len(text)) for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in clean_texts)}
            for doc_id in clean_texts | low_quality_texts
        ],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    tokenizer = byte_bpe.ByteBpe.from_file(
        jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE)
    )
    decoded_df = byte_bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), tokenizer)
    expected = [
        (n, text.encode(), len(text), True)
        for n, text in (clean_texts | {202: unique_text}).items()
    ]
    assert (
        sorted(
            collect_results(decoded_df, "doc_id", "decoded", "n_chars", "round_trip")
        )
        == expected
    )
