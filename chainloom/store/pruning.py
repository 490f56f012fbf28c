"""Prune buckets and row groups by pushing key filters down to the scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Larger key sets match nearly every bucket and row group, so pushing them down has no benefit.
MAX_PUSHED_KEYS = 10_000


def bloom_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet Bloom filter options tuned to stay selective for thousands of lookup keys."""
    options = {
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.00001"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "9"
    return options


def prune_by_keys(
    rows: DataFrame, column: str, keys_df: DataFrame, max_key_rows: int | None = None
) -> DataFrame:
    """Filter ``rows`` to the ``column`` values in ``keys_df``, allowing predicate pushdown.

    No filter is applied if there are too many distinct keys, so callers must still join afterwards.
    ``max_key_rows`` is a known upper bound on the row count of ``keys_df``; if it is small enough,
    the keys are collected without a shuffle.
    """
    max_rows = rows._jdf.queryExecution().analyzed().maxRows()
    if max_rows.isDefined() and max_rows.get() == 0:
        return rows
    values_df = keys_df.select(column).dropna()
    if max_key_rows is None or max_key_rows > MAX_PUSHED_KEYS:
        values_df = values_df.distinct().limit(MAX_PUSHED_KEYS + 1)
    keys = sorted(set(values_df.toArrow()[0].to_pylist()))
    if len(keys) > MAX_PUSHED_KEYS:
        return rows
    return rows.where(
        f"`{column}` in ({', '.join(map(_to_sql_literal, keys))})" if keys else "false"
    )


def _to_sql_literal(key: bytes | str | int) -> str:
    """Format a key as a SQL literal. Strings are also hex-encoded to prevent SQL injection."""
    if isinstance(key, str):
        return f"string({_to_sql_literal(key.encode())})"
    return f"X'{key.hex()}'" if isinstance(key, bytes) else str(key)
