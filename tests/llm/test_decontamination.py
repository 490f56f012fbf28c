"""Test benchmark contamination detection against a brute-force n-gram search."""

from random import Random

import pytest

from chainloom.llm.decontamination import FingerprintFilter, find_contamination
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same,
    documents,
    generate_text,
    collect_results,
    tangled,
)

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = "doc_id", "n_words", "hit_words", "item_ids"


@pytest.mark.parametrize(("window", "filter_slots"), [(10, 1 << 21), (10, 1), (3, 4)])
def test_detects_items_of_any_length_regardless_of_filter_saturation(
    spark, monkeypatch, window, filter_slots
):
    monkeypatch.setattr(FingerprintFilter, "MOST_SLOTS", filter_slots)
    rng, docs = Random(window), tangled(window)
    items = [
        (90, None),
        (91, ""),
        (92, "?!"),
        (93, "ab ab"),
        (None, "one"),
        (94, generate_text(rng, 30)),
    ]
    for length in range(1, 25):
        words = rng.choice(docs[12:-2])[1].split()
        start = rng.choice([0, max(len(words) - length, 0), len(words) // 3])
        items.append(
            (length, ", ".join(words[start : start + length]).replace("k", "K"))
        )
    items += [items[-1], (95, items[-1][1])]
    result_df = find_contamination(
        documents(spark, docs), frame(spark, items, ITEMS_SCHEMA), window
    )
    assert_same(
        collect_results(result_df, *COLUMNS),
        brute_force.contamination(docs, items, window),
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    words = [f"w{i}" for i in range(30)]
    spans = [(start, size) for start in range(20) for size in (9, 10)]
    docs = [
        (start * 100 + size, " ".join(words[start : start + size]))
        for start, size in spans
    ]
    result_df = find_contamination(
        documents(spark, docs), frame(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, *((10, True) if doc_id % 100 == 10 else (0, False)))
        for doc_id, _ in docs
    ]
    assert_same(collect_results(result_df, "doc_id", "n_hit", "contaminated"), expected)


def test_repeated_ngrams_on_both_sides_do_not_cause_join_explosion(spark):
    # A many-to-many join on the occurrences would produce two billion rows.
    docs = [(1, "la " * 20_000), (2, "la " * 9)]
    items_df = frame(
        spark, [(item_id, "la " * 10_000) for item_id in range(10)], ITEMS_SCHEMA
    )
    result_df = find_contamination(documents(spark, docs), items_df)
    expected = [(1, 20_000, list(range(10))), (2, 0, [])]
    assert_same(collect_results(result_df, "doc_id", "n_hit", "item_ids"), expected)


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), frame(spark, [], ITEMS_SCHEMA)
    )
    assert collect_results(result_df, *COLUMNS) == [(1, 2, [], [])]
