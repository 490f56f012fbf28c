"""Find the heights missing from a ledger, from 0 up to and including the source tip."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.skew import running_totals, with_height_span

# Sentinel tip for a source without blocks: the range from 0 to this tip is empty.
NO_TIP = -1


@dataclass(frozen=True)
class SyncStatus:
    source_tip: int | None
    block_count: int
    resume_height: int
    missing_count: int


def get_tip_height(source: DataFrame) -> int | None:
    """Return the maximum ``height`` in a source, or ``None`` if it is empty."""
    return source.agg(F.max("height")).first()[0]


def status(blocks: DataFrame, tip: int | None) -> DataFrame:
    """Return one row with the ``SyncStatus`` fields. Missing heights are counted, not listed."""
    max_height = _normalize_tip(tip)
    return blocks.selectExpr(
        f"cast({'null' if tip is None else tip} as bigint) as source_tip",
        "count(*) as block_count",
        "coalesce(max(id) + 1, 0) as resume_height",
        f"{max_height + 1} - count_if(id between 0 and {max_height}) as missing_count",
    )


def read_status(blocks: DataFrame, tip: int | None) -> SyncStatus:
    return SyncStatus(*status(blocks, tip).first())


def count_missing_heights(blocks: DataFrame) -> int:
    """Count the missing heights between 0 and the maximum stored height."""
    return (
        blocks.where("id >= 0")
        .selectExpr("coalesce(max(id) + 1, 0) - count(*)")
        .first()[0]
    )


def absent(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the candidates whose ``height`` is not in ``blocks``."""
    return candidates.join(blocks.selectExpr("id as height"), "height", "left_anti")


def missing(blocks: DataFrame, tip: int | None) -> DataFrame:
    """Return one row per missing ``height``."""
    return absent(
        blocks.sparkSession.range(_normalize_tip(tip) + 1).toDF("height"), blocks
    )


def get_lowest_missing_heights(
    blocks: DataFrame, sync_status: SyncStatus, limit: int
) -> DataFrame:
    """Return the ``limit`` lowest missing heights, with their 1-based rank as ``place``.

    With n blocks stored, only heights below n + limit need checking, regardless of the tip.
    """
    max_height = min(
        _normalize_tip(sync_status.source_tip), sync_status.block_count + limit - 1
    )
    lowest_missing = missing(blocks, max_height).orderBy("height").limit(limit)
    return (
        lowest_missing.agg(F.expr("sort_array(collect_list(height)) as heights"))
        .selectExpr("posexplode(heights) as (position, height)")
        .selectExpr("height", "position + 1 as place")
    )


def missing_ranges(
    blocks: DataFrame, source_heights: DataFrame, tip: int | None
) -> DataFrame:
    """Return contiguous ranges of missing heights, each with the count available at the source.

    Only range boundaries are generated, so the cost does not depend on range length. Missing
    heights are grouped by the number of stored heights below them (gaps and islands).
    """
    max_height = _normalize_tip(tip)
    neighbors = blocks.selectExpr("id", "explode(array(id - 1, id, id + 1)) as height")
    bounds = blocks.sparkSession.range(1).selectExpr(
        f"explode(array(0L, {max_height}L)) as height"
    )
    height_flags = (
        neighbors.selectExpr(
            "height", "cast(height = id as int) as stored", "0 as offered"
        )
        .union(source_heights.selectExpr("height", "0", "1"))
        .union(bounds.selectExpr("height", "0", "0"))
        .where(f"height between 0 and {max_height}")
        .groupBy("height")
        .agg(F.expr("max(stored) as stored"), F.expr("max(offered) as offered"))
    )
    return (
        running_totals(
            with_height_span(height_flags), [], ["height"], stored_below="stored"
        )
        .where("stored = 0")
        .groupBy("stored_below")
        .agg(
            F.expr("min(height) as first_height"),
            F.expr("max(height) as last_height"),
            F.expr("max(height) - min(height) + 1 as missing"),
            F.expr("sum(offered) as available"),
        )
        .drop("stored_below")
    )


def _normalize_tip(tip: int | None) -> int:
    return NO_TIP if tip is None else max(tip, NO_TIP)
