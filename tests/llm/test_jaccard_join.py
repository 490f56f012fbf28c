"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import jaccard_join, jobs
from chainloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from chainloom.llm.prefix_tree import PrefixTree
from chainloom.llm.ragged import from_lists
from chainloom.llm.rarity import sort_shared_grams_by_frequency
from tests.builders import frame
from tests.comparing import executed_nodes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same,
    documents,
    apply_random_edits,
    generate_text,
    collect_results,
    read_stored_rows,
    tangled,
)

COLUMNS = "doc_id", "n_shingles", "component_id"


def make_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate variants above and below the threshold, and an edit chain with dissimilar ends."""
    rng = Random(seed)
    base_text = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(90)
    ] + edit_chain
    return list(zip(rng.sample(range(1000, 2000), len(texts)), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 10),
)
def test_prefix_tree_matches_brute_force(sets, threshold_tenths):
    rows = from_lists(pa.array([sorted(grams) for grams in sets]))
    threshold = Fraction(threshold_tenths, 10)
    matches = PrefixTree(rows, rows.lengths).similar(rows, rows.lengths, threshold)
    actual = [(indexed, probe) for indexed, probes in matches for probe in probes]
    assert sorted(actual) == [
        (a, b)
        for a, b in np.ndindex(len(sets), len(sets))
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "seats"), [(4, "0.85", 256), (5, "0.8", 4), (1, "0.3", 16)]
)
def test_components_are_independent_of_group_partitioning(spark, n, threshold, seats):
    docs = tangled(n) + make_near_duplicate_docs(n)
    result_df = jaccard_components(documents(spark, docs), n, float(threshold), seats)
    assert_same(
        collect_results(result_df, *COLUMNS), brute_force.components(docs, n, threshold)
    )


def test_variants_matching_only_the_original_cluster_without_tiling(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    texts = [
        " ".join(
            f"{variant}.{i}" if i % 60 == 5 + variant % 50 else w
            for i, w in enumerate(words)
        )
        for variant in range(200)
    ]
    monkeypatch.delattr(jaccard_join, "_tiles")
    docs_df = documents(spark, list(enumerate([*texts, " ".join(words)])))
    result_df = jaccard_components(docs_df, n=4, threshold=0.872, cell_seats=8)
    assert set(collect_results(result_df, "component_id")) == {(0,)}


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    docs = sorted(make_near_duplicate_docs(7))
    docs += [(5000, docs[0][1]), (5001, None)]
    pairs_df, members_df = find_similar_pairs(documents(spark, docs), cell_seats=16)
    min_doc_ids = {
        brute_force.shingles(text, 5): doc_id for doc_id, text in reversed(docs)
    }
    set_ids = [min_doc_ids[brute_force.shingles(text, 5)] for _, text in docs]
    edges = {(set_ids[a], set_ids[b]) for a, b in brute_force.links(docs, 5, "0.8")}
    expected = {(min(edge), max(edge)) for edge in edges if min(edge) < max(edge)}
    assert_same(collect_results(pairs_df, "*"), list(expected))
    assert [
        set_id for _, set_id in sorted(collect_results(members_df, "doc_id", "set_id"))
    ] == set_ids


def test_drops_near_duplicates_at_or_above_threshold(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    expected = [
        (1, make_text("a", 23)),
        (3, make_text("b", 23)),
        (4, make_text("b", 19)),
        (5, "É x"),
        (7, "é x"),
    ]
    expected += [(8, None), (9, ""), (None, make_text("a", 23))]
    duplicates = [(2, make_text("A", 20)), (6, "É\nX "), expected[0]]
    result_df = drop_near_duplicates(
        documents(spark, expected + duplicates), n=4, threshold=0.85
    )
    assert_same(collect_results(result_df, "*"), expected)


def test_report_matches_brute_force_on_sample_documents(spark, small_dir):
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = brute_force.components(docs, 4, "0.85")
    assert_same(collect_results(jobs.jaccard_join(spark, small_dir), "*"), expected)


def make_overlapping_clusters(cluster_size: int) -> list[list[str]]:
    """Generate six clusters by combining three bodies with two footers.

    Body words are rarer than footer words, so the join groups documents by body.
    """
    rng = Random(9)
    bodies = [[f"body{body}.{i}" for i in range(80)] for body in range(3)]
    footers = [[f"footer{footer}.{i}" for i in range(20)] for footer in range(2)]
    texts = [
        body + footer
        for body in bodies
        for footer in footers
        for _ in range(cluster_size)
    ]
    for doc_id, words in enumerate(texts):
        words.insert(rng.randrange(len(words)), f"own{doc_id}")
    return texts


def get_component_sizes(spark, texts: list[list[str]]) -> list[int]:
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    components_df = jaccard_components(docs_df, n=1, threshold=0.8, cell_seats=12)
    return sorted(Counter(collect_results(components_df, "component_id")).values())


def test_separates_large_clusters_in_one_group_without_tiling(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join, "_tiles")
    assert get_component_sizes(spark, make_overlapping_clusters(60)) == [60] * 6


def test_single_edge_at_threshold_merges_large_clusters(spark):
    texts = make_overlapping_clusters(60)
    for body, extra_word_counts in enumerate([(0, 0), (0, 1)]):
        shared_words = [f"body{body}.{i}" for i in range(80)]
        for footer, num_extra in enumerate(extra_word_counts):
            # Jaccard similarity is 80/100 for the first body's pair and 80/101 for the second's.
            texts.append(
                shared_words + [f"footer{footer}.{i}" for i in range(10 + num_extra)]
            )
    assert get_component_sizes(spark, texts) == [60, 60, 61, 61, 122]


def test_avoids_shuffling_one_row_per_ngram(spark, monkeypatch):
    original_stage = jaccard_join.stage
    shuffle_row_counts = []

    def spy_stage(df, **metrics):
        for exchange in executed_nodes(df, "Exchange"):
            shuffle_row_counts.append(
                exchange.metrics().apply("shuffleRecordsWritten").value()
            )
        return original_stage(df, **metrics)

    monkeypatch.setattr(jaccard_join, "stage", spy_stage)
    bodies = [[f"body{body}.{i}" for i in range(1000)] for body in range(5)]
    texts = [[*body, suffix] for body in bodies for suffix in ("yes", "no")]
    assert get_component_sizes(spark, texts) == [2] * 5
    assert 0 < max(shuffle_row_counts) < sum(map(len, texts)) / 4


def test_sorts_shared_ngrams_by_global_frequency(spark):
    rng = Random(4)
    gram_pool = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    sets = [sorted({7, *rng.sample(gram_pool, 6)}) for _ in range(300)] + [[], [1, 2]]
    counts = Counter(gram for grams in sets for gram in grams)
    sets_df = frame(
        spark, list(enumerate(sets)), "node long, grams array<long>"
    ).repartition(3)
    actual = collect_results(
        sort_shared_grams_by_frequency(sets_df, counts.total()),
        "node",
        "counts",
        "grams",
    )
    assert [list(zip(*arrays)) for _, *arrays in sorted(actual)] == [
        sorted((counts[gram], gram) for gram in grams if counts[gram] > 1)
        for grams in sets
    ]
