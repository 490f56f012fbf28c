"""Joins, running totals and medians that stay parallel under data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from chainloom.operators.frames import union_by_name
from chainloom.store.scratch import StagedTable, stage

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 << 20
BROADCAST_BYTES_SETTING = "spark.chainloom.broadcastBytes"
HEIGHT_SPAN_BITS = 10

# Estimated bytes beyond a value's 8-byte slot: a hash for binary, the longest valid address for
# strings, and unbounded for arrays and maps.
_VALUE_BYTES = {"binary": 32, "string": 90, "array": math.inf, "map": math.inf}


def can_broadcast(frame: DataFrame, rows: int | None, text_bytes: int = 0) -> bool:
    """Return whether a DataFrame with at most ``rows`` rows is small enough to broadcast.

    Its size, estimated from the schema and any measured ``text_bytes``, must not exceed the
    session's ``spark.chainloom.broadcastBytes``. Always false if the row count is unknown, the
    schema contains arrays or maps, or broadcast joins are disabled in the session.
    """
    if rows is None or rows > BROADCAST_ROWS:
        return False
    conf = frame.sparkSession.conf
    size = max(max(rows, 1) * _estimate_type_bytes(frame.schema), text_bytes)
    is_disabled = conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not is_disabled and size <= int(
        conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def _estimate_type_bytes(kind: DataType) -> float:
    if isinstance(kind, StructType):
        return 8 + sum(_estimate_type_bytes(field.dataType) for field in kind)
    return 8 + _VALUE_BYTES.get(kind.typeName(), 0)


def broadcast_if_small(
    frame: DataFrame, rows: int | None, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows it; otherwise return ``frame`` unchanged."""
    return F.broadcast(frame) if can_broadcast(frame, rows, text_bytes) else frame


def broadcast_staged_if_small(staged: StagedTable) -> DataFrame:
    """Return a staged table's DataFrame, with a broadcast hint if its measured size allows."""
    return broadcast_if_small(staged.frame, staged.rows, staged.text_bytes)


def attach(
    rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to per-key ``facts`` so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides were shuffled for that join
    alone, which is not the case if ``facts`` was just grouped by the join key or the result is
    about to be. A null-safe comparison forces dedicated shuffles; null keys are filtered out of
    ``facts`` so that they never match.
    """
    aliases = {key: f"_{key}_of_fact" for key in keys}
    valid_facts = facts.where(" and ".join(f"`{key}` is not null" for key in keys))
    condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(valid_facts.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def attach_in_place(
    rows: DataFrame, facts: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join like ``attach``, for co-bucketed inputs with evenly sized buckets and so no hot key.

    No shuffle is needed if the session allows co-partitioning on a subset of the join keys, as
    ``session.SETTINGS`` does.
    """
    return rows.join(facts, list(keys), how)


def semi_join(rows: DataFrame, keys: DataFrame, max_keys: int | None) -> DataFrame:
    """Return the rows with a match in ``keys``, which has at most ``max_keys`` rows.

    Small key sets are broadcast to avoid shuffling a large table. Large ones are deduplicated and
    use a shuffle join in which skewed partitions can be split.
    """
    lookup = F.broadcast(keys) if can_broadcast(keys, max_keys) else keys.distinct()
    return attach(rows, lookup, *keys.columns, how="left_semi")


def with_height_span(rows: DataFrame) -> DataFrame:
    """Add the ``span`` for running totals over rows that are unique by key and ``height``."""
    return rows.withColumn("span", F.shiftright("height", HEIGHT_SPAN_BITS))


def with_range_span(
    rows: DataFrame, *order: Column | str, **metrics: Column
) -> StagedTable:
    """Range-partition by ``order`` into roughly equal parts and add the partition ID as ``span``.

    The boundaries are sampled, so the rows are staged to ensure all readers see the same spans.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "span", F.spark_partition_id()
    )
    return stage(partitioned, **metrics)


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **totals: str
) -> DataFrame:
    """Add cumulative sums per key, given as ``new_column="summed_column"``.

    ``rows`` needs a ``span`` column that is non-decreasing along ``order``. Each span is summed
    independently, starting from an offset row with the total of the key's preceding spans. For any
    key, a window partition therefore holds at most one span, or one row per span.
    """
    sum_cols = list(dict.fromkeys(totals.values()))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys, "span")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "span",
            *[F.sum(name).over(offset_window).alias(name) for name in sum_cols],
        )
        .dropna(how="all", subset=sum_cols)
        .withColumn("carried", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "span")
        .orderBy(F.desc_nulls_last("carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(rows, offsets)
        .withColumns(
            {total: F.sum(name).over(running_window) for total, name in totals.items()}
        )
        .where("carried is null")
        .drop("carried", "span")
    )


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the ``median`` of non-null values per key, averaging the middle two for even counts.

    Spark's built-in median holds all of a group's values in memory. Here a bounded-size quantile
    sketch gives lower and upper bounds, and values are clamped to them. This preserves the median
    and leaves only about 0.2% of the values to be sorted. ``rows`` is read twice.
    """
    values = rows.select(key, F.col(value).alias("value")).where("value is not null")
    bounds = values.groupBy(key).agg(
        F.expr("percentile_approx(value, array(0.499, 0.501), 10000) as bracket")
    )
    counts = (
        attach(values, bounds, key)
        .groupBy(key, F.expr("greatest(bracket[0], least(value, bracket[1])) as value"))
        .count()
    )
    ranked = counts.selectExpr(
        "*",
        f"sum(count) over (partition by {key} order by value) as up_to",
        f"sum(count) over (partition by {key}) as total",
    )
    lower = F.expr("min(value) filter (where 2 * up_to >= total)")
    upper = F.expr("min(value) filter (where 2 * up_to > total)")
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias("median"))
