"""Bucket block heights into periods, chunks and bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS_PER_PERIOD = 144
PERIODS_PER_WEEK = 7
BLOCKS_PER_CHUNK = 200

# Start heights of the early, sparse trxs bands. From the last one on, bands have a fixed width.
BAND_STARTS = (0, 200_000, 300_000, 350_000, 380_000)
BAND_WIDTH = 10_000
NO_BAND = -1


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which is exact for large and negative values."""
    return F.expr(f"({column} - pmod({column}, {divisor})) div {divisor}")


def height_to_period(height_col: str) -> Column:
    """Return the index of the period (about one day of blocks) containing a height."""
    return floor_div(height_col, BLOCKS_PER_PERIOD)


def height_to_chunk(height_col: str) -> Column:
    """Return the chunk index for a height; each bulk load chunk succeeds or fails as a unit."""
    return floor_div(height_col, BLOCKS_PER_CHUNK)


def weeks_covering(period_col: str) -> Column:
    """Return an array of the periods whose trailing week includes the given period."""
    return F.expr(f"sequence({period_col}, {period_col} + {PERIODS_PER_WEEK - 1})")


def interval_start(column: str, starts: tuple[int, ...]) -> Column:
    """Return the largest of the ascending ``starts`` at or below a value, else ``NO_BAND``."""
    cases = " ".join(
        f"when {column} >= {start} then {start}L" for start in reversed(starts)
    )
    return F.expr(f"case {cases} else {NO_BAND}L end")


def height_to_band(height_col: str) -> Column:
    """Return the start of a height's band, or ``NO_BAND`` for a null or negative height."""
    fixed_width_band = floor_div(height_col, BAND_WIDTH) * BAND_WIDTH
    early_band = interval_start(height_col, BAND_STARTS)
    return F.when(F.col(height_col) >= BAND_STARTS[-1], fixed_width_band).otherwise(
        early_band
    )


def band_start(height: int) -> int:
    """Return the start of a height's band; the scalar equivalent of ``height_to_band``."""
    if height >= BAND_STARTS[-1]:
        return height // BAND_WIDTH * BAND_WIDTH
    return max((start for start in BAND_STARTS if start <= height), default=NO_BAND)


def in_range(height_col: str, start: int | None, end: int | None) -> Column:
    """Build the predicate ``start <= height < end``; ``None`` leaves that side unbounded."""
    condition = F.col(height_col).isNotNull()
    if start is not None:
        condition &= F.col(height_col) >= start
    if end is not None:
        condition &= F.col(height_col) < end
    return condition
