"""Test byte-level deduplication against a brute-force count of all windows."""

import hashlib
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import bwt, jobs, suffix_dedup
from chainloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same,
    documents,
    generate_text,
    collect_results,
    read_stored_rows,
    tangled,
)

COLUMNS = "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 40)
)
def test_lcp_array_matches_common_prefixes_of_sorted_suffixes(values, limit):
    data = np.array(values, np.uint8)
    suffix_array = bwt.build_suffix_array(data, limit)
    prefixes = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(data))
    )
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert bwt.build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "crowd_bytes"), [(200, 1 << 20), (200, 0), (33, 90), (1, 0)]
)
def test_removes_all_duplicates_regardless_of_skew_threshold(
    spark, length, crowd_bytes
):
    docs = tangled(length)
    deduped_df = remove_repeated_bytes(documents(spark, docs), length, crowd_bytes)
    assert_same(
        collect_results(deduped_df, *COLUMNS), brute_force.repeated_bytes(docs, length)
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    rng = Random(1)
    short, exact, split = (rng.randbytes(100).hex() for _ in range(3))
    texts = [f"<{short[1:]}>", f"[{short[1:]}]", f"<{exact}>", f"[{exact}]"]
    texts += [split, split[:100], split[100:], "a" * 200, "b" * 201]
    deduped_df = remove_repeated_bytes(documents(spark, list(enumerate(texts))))
    removed_counts = [
        count for _, count in sorted(collect_results(deduped_df, "doc_id", "n_removed"))
    ]
    assert removed_counts == [0, 0, 200, 200, 0, 0, 0, 0, 201]


def test_splits_skewed_anchors_of_shared_passage_to_fit_size_limit(spark):
    rng = Random(2)
    processor = suffix_dedup.WindowProcessor(200)
    passage = generate_text(rng, 60)
    docs = [
        (doc_id, f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}")
        for doc_id in range(300)
    ]
    initial_fragments = suffix_dedup._build_fragments(
        documents(spark, docs * 2), processor
    )
    fragments_df, materialized = suffix_dedup._split_skewed_anchors(
        initial_fragments, processor, 5000
    )
    sizes_df = fragments_df.selectExpr(
        "anchor", "digest", "length(content) as size"
    ).distinct()
    assert (
        max(size for _, size in sizes_df.groupBy("anchor").sum("size").collect())
        <= 5000
    )
    assert len(materialized) > 1 and fragments_df.count() < 8 * initial_fragments.rows


def test_sample_report_matches_brute_force(spark, small_dir):
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    reference_rows = brute_force.repeated_bytes(docs, 200)
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_rows
    ]
    assert_same(collect_results(jobs.suffix_dedup(spark, small_dir), "*"), expected)
