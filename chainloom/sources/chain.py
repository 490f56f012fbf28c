"""The blocks available from a source, deduplicated by height."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from chainloom import schemas
from chainloom.functions.heights import in_range
from chainloom.operators import gaps
from chainloom.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Chain:
    """Wide block ``records`` and a narrow ``index`` that selects one record per ``height``.

    Duplicate and conflicting blocks are resolved on the index alone. It has at most ``length``
    rows, so it can be broadcast after a size check to avoid shuffling the blocks.
    """

    records: DataFrame
    index: DataFrame
    length: int
    tip: int | None

    def between(self, start: int | None = None, end: int | None = None) -> Self:
        """Filter the chain to heights in ``[start, end)``."""
        span = self.length if start is None or end is None else max(end - start, 0)
        index = self.index.where(in_range("height", start, end))
        return replace(self, index=index, length=min(self.length, span))

    def absent_from(self, stored_blocks: DataFrame) -> Self:
        """Filter the chain to heights missing from ``stored_blocks``."""
        return replace(self, index=gaps.absent(self.index, stored_blocks))

    def blocks(self) -> DataFrame:
        """Return the records selected by the index as nested blocks."""
        join_keys = [
            name for name in self.index.columns if name in self.records.columns
        ]
        selected = self.records.join(
            broadcast_if_small(self.index, self.length), join_keys
        )
        return selected.select(*schemas.NESTED_BLOCK.names)
