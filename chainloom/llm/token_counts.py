"""Count tokens per document with a unigram model, without materializing the segmentation.

The best segmentation of a pre-token's prefix does not depend on the characters after it. Distinct
pre-tokens are therefore inserted into a trie whose nodes cache the forward Viterbi score, computed
once per shared prefix. The node at which a pre-token ends gives its token count.
"""

import math
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from chainloom.llm.frames import annotate, sanitized_text
from chainloom.llm.ragged import Ragged, to_utf8_bytes

# A worker resets its trie once it exceeds this many nodes (about 80 MB).
TRIE_NODES = 1 << 19
# Longer prefixes are rarely shared, so their scores are computed but not cached.
TRIE_DEPTH = 256
_BLOCK_BYTES = 1 << 20
_COST_UNITS_PER_NAT = 1 << 16
_UNKNOWN_PENALTY = 10.0
# Scores pack the path cost (high bits) and token count (low bits), so ties go to fewer tokens.
_COUNT_BITS = 32
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class UnigramModel:
    """A vocabulary of pieces with log probabilities. An out-of-vocabulary character counts as one
    token per UTF-8 byte with ``byte_fallback``, and as a single token otherwise."""

    def __init__(self, log_probabilities: dict[str, float], byte_fallback: bool = True):
        self.log_probabilities = log_probabilities
        self.byte_fallback = byte_fallback

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a SentencePiece model.

        BPE models store ranks rather than probabilities, so these are converted using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        if all(score.is_integer() for score in scores):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in normal_ids
        ]
        return cls(dict(zip(pieces, scores)), any(map(model.is_byte, piece_ids)))

    def __reduce__(self) -> tuple:
        return type(self), (self.log_probabilities, self.byte_fallback)

    @cached_property
    def trie(self) -> "ScoreTrie":
        """The per-process trie, reused across tasks."""
        return ScoreTrie(self._matcher())

    def _matcher(self) -> Callable[[str], tuple[str, tuple]]:
        def pack_score(log_probability: float, num_tokens: int) -> int:
            return (
                round(-log_probability * _COST_UNITS_PER_NAT) << _COUNT_BITS
            ) + num_tokens

        scores = {
            piece: pack_score(value, 1)
            for piece, value in self.log_probabilities.items()
        }
        prefixes = {piece[:end] for piece in scores for end in range(len(piece))} | {""}
        unknown_log_prob = (
            min(self.log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        )

        @lru_cache(1 << 16)
        def match_suffixes(tail: str) -> tuple[str, tuple]:
            """Return the longest suffix that can still start a piece, and all suffix matches."""
            suffixes = [tail[start:] for start in range(len(tail) + 1)]
            matches = [
                (-len(suffix), scores[suffix])
                for suffix in suffixes[:-1]
                if suffix in scores
            ]
            if tail[-1] not in scores:
                num_tokens = len(tail[-1].encode()) if self.byte_fallback else 1
                matches.append((-1, pack_score(unknown_log_prob, num_tokens)))
            return next(suffix for suffix in suffixes if suffix in prefixes), tuple(
                matches
            )

        return match_suffixes


class ScoreTrie(dict):
    """A trie-backed cache of token counts by pre-token. Missing entries are computed on lookup."""

    def __init__(self, match_suffixes: Callable[[str], tuple[str, tuple]]):
        self._ending_pieces = match_suffixes
        self._reset()

    @property
    def nodes(self) -> int:
        return len(self._scores)

    def _reset(self) -> None:
        self.clear()
        self._children: dict[int, int] = {}
        self._scores, self._tails = [0], [""]

    def __missing__(self, pretoken: str) -> int:
        if self.nodes > TRIE_NODES:
            self._reset()
        children = self._children
        scores = self._scores
        tails = self._tails
        node, path = 0, [0]
        for character in pretoken[:TRIE_DEPTH]:
            child = children.setdefault(ord(character) << 32 | node, len(scores))
            if child == len(scores):
                tail, matches = self._ending_pieces(tails[node] + character)
                best_score = math.inf
                for offset, score in matches:
                    if (total := path[offset] + score) < best_score:
                        best_score = total
                scores.append(best_score)
                tails.append(tail)
            node = child
            path.append(scores[node])
        if len(pretoken) > TRIE_DEPTH:
            return (
                self._score_beyond(path, tails[node], pretoken[TRIE_DEPTH:])
                & _COUNT_MASK
            )
        self[pretoken] = count = scores[node] & _COUNT_MASK
        return count

    def _score_beyond(self, path: list[int], tail: str, remainder: str) -> int:
        """Score ``remainder`` from ``path``, keeping only the scores later pieces can extend."""
        for character in remainder:
            tail, matches = self._ending_pieces(tail + character)
            path.append(min([path[offset] + score for offset, score in matches]))
            del path[: -len(tail) - 1]
        return path[-1]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens``, the length of the text's most probable segmentation.

    As in SentencePiece, a space is prepended to the text. A pre-token is either a newline, or a run
    of spaces plus the characters up to the next space or newline. Ties between equally probable
    segmentations go to the shorter one. Null and empty texts have no tokens. Pre-tokens of any
    length are counted in full without exceeding the trie's depth limit. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_block_tokens(texts: pa.Array) -> tuple:
        pretokens, offsets = _pretokenize(texts)
        encoded = pretokens.dictionary_encode()
        trie = broadcast_model.value.trie
        token_counts = np.fromiter(
            map(trie.__getitem__, encoded.dictionary.to_numpy(False)), np.int64
        )
        counts_by_text = Ragged(token_counts[encoded.indices.to_numpy()], offsets)
        return counts_by_text.lengths, counts_by_text.sums(counts_by_text.values)

    schema = "n_pretokens long, n_tokens long"
    return annotate(
        docs, count_block_tokens, schema, sanitized_text(), block_bytes=_BLOCK_BYTES
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offset into that array."""
    texts = texts.cast(pa.string())
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data = to_utf8_bytes(pc.binary_join_element_wise(prefix, texts, ""))
    is_space = data.values == ord(" ")
    is_newline = data.values == ord("\n")
    is_start = (is_space & ~np.roll(is_space, 1)) | is_newline | np.roll(is_newline, 1)
    is_start[data.firsts] = True
    starts = np.flatnonzero(is_start)
    pretokens = Ragged(data.values, np.append(starts, len(data.values))).to_binary()
    return pretokens.cast(pa.string()), np.searchsorted(starts, data.offsets)
