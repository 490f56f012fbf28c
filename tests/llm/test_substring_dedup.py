"""Test passage deduplication against a reference that tracks each window's first document."""

from random import Random

import pyarrow as pa
import pytest

from chainloom.llm.substring_dedup import (
    AnchorCover,
    difference_cover,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same,
    documents,
    generate_text,
    collect_results,
    tangled,
)


def test_difference_cover_generates_all_residues():
    for period in range(1, 130):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert max(cover) < period and len(cover) <= 2 * period**0.5


def test_only_covered_positions_are_hashed():
    _, anchors = AnchorCover(13).anchors(
        pa.array([generate_text(Random(0), 21)]), pa.array([1])
    )
    assert anchors["position"].tolist() == [0, 1, 3, 7, 8, 10, 14]


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_removes_duplicate_windows_from_later_documents(spark, window):
    docs = tangled(window)
    deduped_df = remove_repeated_passages(documents(spark, docs), window)
    rows = collect_results(
        deduped_df, "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
    )
    actual = [(*row[:4], brute_force.split_words(row[4])) for row in rows]
    assert_same(actual, brute_force.repeated_passages(docs, window))


def test_removes_only_full_windows_at_every_offset(spark):
    docs, expected = [], []
    for case_id in range(49):
        for size in (12, 13):
            shared_words = [f"{case_id}.{size}.{i}" for i in range(size)]
            for is_later, offset in enumerate(divmod(case_id, 7)):
                expected.append((len(docs), 13 if is_later and size == 13 else 0))
                docs.append(
                    (len(docs), " ".join([str(len(docs))] * offset + shared_words))
                )
    deduped_df = remove_repeated_passages(documents(spark, docs))
    assert_same(collect_results(deduped_df, "doc_id", "n_removed"), expected)


def test_preserves_whitespace_of_retained_words(spark):
    docs = [(1, " b c "), (2, "\ta  b\nc\n\nd \n"), (3, "b\tc")]
    deduped_df = remove_repeated_passages(documents(spark, docs), window=2)
    assert dict(collect_results(deduped_df, "doc_id", "kept_text")) == {
        1: " b c ",
        2: "\ta  d \n",
        3: "",
    }
