"""Compare Spark results with SQL run by DuckDB over the same Parquet files."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.ledger import Ledger
from chainloom.sources.dataset import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, _ in TABLES.values():
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return _to_sorted_rows(df.toArrow())


def collect_ledger_contents(ledger: Ledger) -> dict[str, list[tuple]]:
    """Collect the rows of every user-facing ledger view, keyed by view name."""
    return {name: collect_sorted_rows(df) for name, df in ledger.views().items()}


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def executed_nodes(df: DataFrame, name_prefix: str) -> list:
    """Execute a DataFrame and return physical plan nodes whose names start with ``name_prefix``."""
    (df := df.select("*")).collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def shuffled_columns(df: DataFrame) -> set[str]:
    exchanges = executed_nodes(df, "Exchange")
    return {name for exchange in exchanges for name in exchange.schema().fieldNames()}


def rows_scanned(df: DataFrame, table: str) -> int:
    """Execute a DataFrame and count the rows scanned from a table's Parquet files."""
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in executed_nodes(df, "Scan parquet")
        if f"/{table}" in scan.relation().location().rootPaths().toString()
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return [
        (value is not None, str(type(value)), value) for value in non_floats
    ], floats


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
