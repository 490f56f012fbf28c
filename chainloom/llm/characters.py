"""Character class lookup table for vectorized classification of Unicode code points."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, OTHER, WHITE = range(4)

_SURROGATES = slice(0xD800, 0xE000)
# Arrow treats the four ASCII separator controls as whitespace; Unicode's White_Space does not.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


@cache
def classes() -> np.ndarray:
    """Map code points to ``LETTER`` (L), ``NUMBER`` (N), ``WHITE`` (whitespace) or ``OTHER``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = ord("?")
    characters = pa.array(code_points.view("<U1"), pa.string())
    table = np.full(len(code_points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        table[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    table[_SEPARATOR_CONTROLS] = OTHER
    return table
