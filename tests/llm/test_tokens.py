"""Test byte-level BPE against tiktoken, and unigram counts against exhaustive segmentation."""

import base64
import hashlib
import sys
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chainloom.llm import byte_bpe, jobs, token_counts
from chainloom.llm.pretokenizer import find_piece_starts
from chainloom.llm.ragged import Ragged
from chainloom.llm.token_counts import UnigramModel, count_tokens
from tests.comparing import final_plan
from tests.llm.corpora import (
    assert_same,
    documents,
    generate_text,
    collect_results,
    read_stored_rows,
    tangled,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'''  \n\t \x1cstrevmldS1²!é日😀", max_size=25), min_size=1, max_size=6
)
PIECE_SCORES = {
    " ": -3,
    "a": -2,
    "b": -2,
    "ab": -4,
    " a": -4,
    "aab": -7,
    "bab": -3,
    "  ": -1,
    "bé": -9,
}


@cache
def vocabularies() -> tuple[byte_bpe.ByteBpe, tiktoken.Encoding]:
    path = jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "known", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return byte_bpe.ByteBpe.from_file(path), reference


@settings(deadline=None, database=None, max_examples=1500)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_boundaries_match_regex(texts):
    sizes = [
        len(piece.encode())
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert (
        find_piece_starts(pa.array(texts)).tolist()
        == np.cumsum([0, *sizes])[:-1].tolist()
    )


def test_token_ids_match_tiktoken_for_all_scripts_and_long_pieces():
    tokenizer, reference = vocabularies()
    rng = Random(0)
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(characters[:0x20000:3]),
        "a" * 20_001,
        " " * 3000 + "x",
        "<|endoftext|>",
    ]
    texts += [generate_text(rng, size).replace(" ", "") for size in (9, 11, 13, 3000)]
    ids, _ = tokenizer.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == reference.encode_ordinary_batch(texts)


@settings(deadline=None, database=None, max_examples=200)
@given(st.text("aaeehnst日é", min_size=65, max_size=400))
def test_long_pieces_match_tiktoken_and_bypass_cache(piece):
    tokenizer, reference = vocabularies()
    initial_cache_info = tokenizer._cached_merge.cache_info()
    assert tokenizer.encode(pa.array([piece]))[
        0
    ].values.tolist() == reference.encode_ordinary(piece)
    assert tokenizer._cached_merge.cache_info() == initial_cache_info


def test_documents_round_trip_with_token_offsets(spark):
    tokenizer, reference = vocabularies()
    docs, expected = tangled(6), []
    for doc_id, text in docs:
        ids = reference.encode_ordinary(text or "")
        offsets = np.cumsum([0, *map(len, reference.decode_tokens_bytes(ids))])[
            :-1
        ].tolist()
        expected.append((doc_id, ids, offsets, (text or "").encode()))
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, docs), tokenizer), tokenizer
    )
    assert_same(
        collect_results(decoded_df, "doc_id", "token_ids", "token_offsets", "decoded"),
        expected,
    )
    rows_without_offsets = [(1, None), (2, reference.encode("né"))]
    token_ids_df = documents(
        spark, rows_without_offsets, "doc_id long, token_ids array<int>"
    )
    assert sorted(
        collect_results(byte_bpe.decode(token_ids_df, tokenizer), "decoded")
    ) == [(b"",), ("né".encode(),)]


def test_decode_raises_on_unknown_ids_and_invalid_offsets():
    tokenizer, _ = vocabularies()
    ids, offsets = tokenizer.encode(pa.array(["two words"]))
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(Ragged(-ids.values, ids.offsets))
    with pytest.raises(ValueError, match="do not fit"):
        tokenizer.decode(ids, Ragged(2 * offsets.values, offsets.offsets))


def test_sample_report_matches_tiktoken_without_shuffle(spark, small_dir):
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids = np.array(vocabularies()[1].encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    report_df = jobs.byte_bpe_round_trip(spark, small_dir)
    assert_same(collect_results(report_df, "*"), expected)
    assert "Exchange" not in final_plan(report_df)


@cache
def best_segmentation(text: str) -> tuple[int, int]:
    """Return the minimum cost under ``PIECE_SCORES`` and the fewest tokens that achieve it."""
    if not text:
        return 0, 0
    prefix_candidates = [
        (len(piece), -score, 1)
        for piece, score in PIECE_SCORES.items()
        if text.startswith(piece)
    ]
    if text[0] not in PIECE_SCORES:
        prefix_candidates.append((1, 19, len(text[0].encode())))
    return min(
        (
            cost + best_segmentation(text[size:])[0],
            n_tokens + best_segmentation(text[size:])[1],
        )
        for size, cost, n_tokens in prefix_candidates
    )


def test_counts_match_best_segmentation_preferring_fewer_tokens_on_ties(spark):
    rng = Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("aaabbb  é日\n", k=size % 40)) for size in range(400)),
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), UnigramModel(PIECE_SCORES)
    )
    expected = [best_segmentation(f" {text}")[1] if text else 0 for text in texts]
    assert sorted(collect_results(counts_df, "doc_id", "n_tokens")) == list(
        enumerate(expected)
    )


def test_trie_reuses_shared_prefixes_and_resets_when_full(monkeypatch):
    trie = UnigramModel(PIECE_SCORES).trie
    words = [" abab", " abaa", " ab", " abab"]
    counts = [trie[word] for word in words]
    assert trie.nodes == len(" abab") + 2
    monkeypatch.setattr(token_counts, "TRIE_NODES", 3)
    assert trie["b"] == 1 and trie.nodes == 2
    assert [trie[word] for word in words] == counts


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_pretoken_exceeding_trie_depth_is_fully_counted_but_not_cached(
    monkeypatch, depth
):
    monkeypatch.setattr(token_counts, "TRIE_DEPTH", depth)
    rng = Random(depth)
    for size in range(depth + 1, 150):
        trie = UnigramModel(PIECE_SCORES).trie
        pretoken = "".join(rng.choices("aaabbbé日", k=size))
        assert trie[pretoken] == best_segmentation(pretoken)[1]
        assert (trie.nodes, len(trie)) == (depth + 1, 0)


def test_token_counts_approximate_sentencepiece(spark, small_dir):
    model = sentencepiece.SentencePieceProcessor(
        str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE))
    )
    expected = sum(
        len(model.encode(text))
        for (text,) in read_stored_rows(small_dir, "documents", "text")
    )
    actual = jobs.token_counts(spark, small_dir).groupBy().sum("n_tokens").first()[0]
    assert actual == pytest.approx(expected, rel=0.03)
