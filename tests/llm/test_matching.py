"""Test bucket balance under fingerprint skew, word hashing and hash sorting."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import hashing
from chainloom.llm.matching import (
    FingerprintMatcher,
    occurs_twice,
    occurs_under_two_keys,
    make_occurrence_records,
)
from chainloom.llm.ragged import to_utf8_bytes


def whole_texts(texts: pa.Array, keys: pa.Array) -> tuple:
    return make_occurrence_records(
        hashing.split_words(to_utf8_bytes(texts)).hashes().values, keys.to_numpy(), 0
    )


@pytest.mark.parametrize("judge", [occurs_twice, occurs_under_two_keys])
@pytest.mark.parametrize("same_key", [False, True])
def test_hot_fingerprint_does_not_skew_buckets(judge, same_key):
    row_ids = np.arange(30_000)
    skewed_ids = np.where(row_ids % 3 == 0, 0, row_ids)
    batch = pa.record_batch(
        {"text": skewed_ids.astype(str), "key": skewed_ids if same_key else row_ids}
    )
    (combined_batch,) = FingerprintMatcher(whole_texts, judge)._combine(
        20, iter([batch])
    )
    bucket_sizes = pc.binary_length(combined_batch["records"]).to_numpy()
    assert len(bucket_sizes) == 20 and bucket_sizes.max() < 1.2 * bucket_sizes.mean()


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00 ", max_size=40), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.split()]
    hashes = hashing.split_words(to_utf8_bytes(pa.array(texts))).hashes()
    assert hashes.lengths.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_argsort_hashes_matches_numpy_stable_sort(values):
    hashes = np.array(values, np.uint64)
    assert (
        hashing.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
