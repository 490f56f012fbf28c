"""Small helpers for combining DataFrames."""

from functools import partial, reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union by a shared key replaces outer joins with a single shuffle, and hot keys
    are partially aggregated before that shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
