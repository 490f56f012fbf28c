"""Normalize common text obfuscations: homoglyphs, leetspeak and invisible characters."""

import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chainloom.llm.characters import LETTER, NUMBER, classes
from chainloom.llm.ragged import Ragged, to_code_points, find_true_runs

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ",
    "abekmhopctyxsijaeopcyxsijhdqwabezhikmnoptyxaikvoptu",
)
# Map leetspeak digits and symbols to the letters they replace.
_SUBSTITUTES = bytes.maketrans(
    b"0134578!$@",
    b"oieastbisa",
)
_SIGNS = [ord(symbol) for symbol in "!$@"]
_SPACE = ord(" ")
_INVISIBLE = 0
# Higher Unicode planes contain ideographs and private-use characters, which need no folding.
_FOLDED_PLANES_END = 0x20000


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces.

    Digits map to letters only in words that contain a letter, and symbols only before a letter or
    digit. ``l`` is folded to ``i`` because 1 can represent either. Accents are preserved.
    """
    code_points = to_code_points(texts)
    folded = _build_folding_table().take(code_points.values)
    code_points = Ragged(folded, code_points.offsets).where(folded != _INVISIBLE)
    values = code_points.values
    substitutes = np.frombuffer(_SUBSTITUTES, np.uint8)

    is_symbol = np.isin(values, _SIGNS, kind="sort")
    next_is_alnum = np.roll(~is_symbol & (values != _SPACE), -1) & code_points.fits(2)
    symbol_indices = np.flatnonzero(is_symbol)
    values[symbol_indices[~next_is_alnum[symbol_indices]]] = _SPACE

    word_starts, _ = find_true_runs(Ragged(values != _SPACE, code_points.offsets))
    has_letter = np.logical_or.reduceat(values > ord("@"), word_starts)
    leet_indices = np.flatnonzero((values != _SPACE) & (values <= ord("@")))
    leet_indices = leet_indices[
        has_letter[np.searchsorted(word_starts, leet_indices, side="right") - 1]
    ]
    values[leet_indices] = substitutes[values[leet_indices]]

    is_space = values == _SPACE
    words = code_points.where(~(is_space & np.roll(is_space, 1)))
    joined = words.values.tobytes().decode("utf-32-le")
    return [
        joined[start:end].strip(" ") for start, end in pairwise(words.offsets.tolist())
    ]


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table of normalized code points, mapping word separators to a space."""
    char_classes = classes()
    table = np.where(
        np.isin(char_classes, (LETTER, NUMBER)), np.arange(len(char_classes)), _SPACE
    ).astype("<u4")
    for code_point in range(_FOLDED_PLANES_END):
        character = chr(code_point)
        normalized = (
            unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS).lower()
        )
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            table[code_point] = _INVISIBLE
        elif len(normalized) == 1 and (
            normalized.isalnum() or category == "Mc" or ord(normalized) in _SIGNS
        ):
            table[code_point] = ord(normalized.replace("l", "i"))
    return table
