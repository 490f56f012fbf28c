"""Mergeable column statistics, so that each load profiles only the rows it added."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom import schemas

PROFILE_SCHEMA = schemas.columns(
    table_name="string",
    load_name="string",
    column_name="string",
    row_count="long",
    null_count="long",
    sketch="binary",
)


def profile_loads(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row count, null count and a HyperLogLog sketch per load and column in one scan."""
    stats_sql = ", ".join(
        f"""struct(
            '{name}' as column_name,
            count(*) as row_count,
            count_if(`{name}` is null) as null_count,
            hll_sketch_agg(if(`{name}` is null, null, xxhash64(`{name}`))) as sketch)"""
        for name in columns
    )
    return (
        df.groupBy("load")
        .agg(F.expr(f"array({stats_sql}) as figures"))
        .selectExpr(
            f"'{table_name}' as table_name", "load as load_name", "inline(figures)"
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Aggregate ``row_count``, ``null_count`` and ``distinct_estimate`` per table and column."""
    return profiles.groupBy("table_name", "column_name").agg(
        F.expr("coalesce(sum(row_count), 0) as row_count"),
        F.expr("coalesce(sum(null_count), 0) as null_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) as distinct_estimate"),
    )
