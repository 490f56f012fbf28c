r"""Pre-tokenize texts for byte-level BPE without a regular expression.

The resulting pieces are the matches of the GPT-2 split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Encoding the lookahead in each code point's class reduces the pattern to a small finite automaton.
Each class defines a state transition function. Function composition is associative, so a parallel
prefix scan computes the state at every code point in a logarithmic number of array operations.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from chainloom.llm.characters import LETTER, NUMBER, OTHER, WHITE, classes
from chainloom.llm.ragged import Ragged, to_code_points, to_utf8_bytes

# Lookahead symbols: a space or other whitespace directly before a non-whitespace character, and an
# apostrophe before a one- or two-letter contraction suffix.
_LEADING_SPACE, _LAST_WHITE, _SHORT_QUOTE, _LONG_QUOTE = range(4, 8)
_SYMBOLS = range(8)
# States 0-3 represent a run of the character class with the same ID. These are the other states.
_BETWEEN, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_STATES = range(8)

# Contraction suffixes that the pattern splits off together with their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def find_piece_starts(texts: pa.Array) -> np.ndarray:
    """Return the start offset of each piece in the concatenated UTF-8 bytes of ``texts``."""
    code_points = to_code_points(texts)
    symbols = _classify_code_points(code_points)
    transitions, resets, compositions, end_states, starts_piece = (
        _build_transition_tables()
    )
    function_ids = transitions.take(symbols)
    function_ids[code_points.firsts] = resets[symbols[code_points.firsts]]
    prev_states = np.roll(end_states.take(_prefix_scan(function_ids, compositions)), 1)
    prev_states[code_points.firsts] = _BETWEEN
    byte_offsets = np.flatnonzero(to_utf8_bytes(texts).values & 0xC0 != 0x80)
    return byte_offsets.compress(
        starts_piece.take(prev_states * len(_SYMBOLS) + symbols)
    )


def _classify_code_points(code_points: Ragged) -> np.ndarray:
    symbols = classes().take(code_points.values)
    is_whitespace = symbols == WHITE
    run_ends = np.flatnonzero(
        is_whitespace & ~np.roll(is_whitespace, -1) & code_points.fits(2)
    )
    symbols[run_ends] = np.where(
        code_points.values[run_ends] == ord(" "), _LEADING_SPACE, _LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points.values == ord("'"))
    remaining_chars = (
        code_points.offsets[code_points.locate(apostrophes)[0] + 1] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[code_points.values[matches + offset] == ord(letter)]
        symbols[matches] = _SHORT_QUOTE if len(suffix) == 1 else _LONG_QUOTE
    return symbols


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if state in (_ONE_TO_GO, _TWO_TO_GO):
        return _BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO, False
    if symbol in (LETTER, NUMBER, OTHER, WHITE):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol in (_LEADING_SPACE, _LAST_WHITE):
        return _AFTER_SPACE if symbol == _LEADING_SPACE else _BETWEEN, True
    if state in (OTHER, _AFTER_SPACE):
        return OTHER, False
    return _ONE_TO_GO if symbol == _SHORT_QUOTE else _TWO_TO_GO, True


@cache
def _build_transition_tables() -> tuple[np.ndarray, ...]:
    """Assign IDs to all reachable transition functions and build their composition table.

    The first symbol of a text maps to a constant function, which resets the state between texts.
    """

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_transition(state, symbol)[0] for state in _STATES) for symbol in _SYMBOLS
    ]
    resets = [(transition[_BETWEEN],) * len(_STATES) for transition in transitions]
    functions = list(dict.fromkeys(transitions + resets))
    for function in functions:
        functions += {
            compose(function, transition) for transition in transitions
        }.difference(functions)
    function_to_id = {function: index for index, function in enumerate(functions)}
    compositions = [
        [function_to_id[compose(first, second)] for second in functions]
        for first in functions
    ]
    return (
        np.array([function_to_id[transition] for transition in transitions], np.uint16),
        np.array([function_to_id[reset] for reset in resets], np.uint16),
        np.array(compositions, np.uint16),
        np.array([function[_BETWEEN] for function in functions], np.uint8),
        np.array(
            [
                [_transition(state, symbol)[1] for symbol in _SYMBOLS]
                for state in _STATES
            ]
        ),
    )


def _prefix_scan(function_ids: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Compute an inclusive scan: compose adjacent pairs, recurse, then fill in the even indices."""
    if len(function_ids) < 2:
        return function_ids
    evens = function_ids[::2]
    odds = function_ids[1::2]
    pair_prefixes = _prefix_scan(
        compositions.take(evens[: len(odds)] * len(compositions) + odds), compositions
    )
    prefixes = function_ids.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = compositions.take(
        pair_prefixes[: len(evens) - 1] * len(compositions) + evens[1:]
    )
    return prefixes
