"""Format results for display."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DecimalType, StructField


def _display_expr(field: StructField) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, BinaryType):
        return f"hex({name}) as {name}"
    if isinstance(field.dataType, DecimalType):
        return f"cast({name} as bigint) as {name}"
    return name


def format_for_display(df: DataFrame, *columns: str) -> DataFrame:
    """Format hashes as upper-case hex and amounts as 64-bit integers.

    ``columns`` are the SQL expressions to select; all columns are selected by default.
    """
    selected = df.selectExpr(*columns) if columns else df
    return selected.selectExpr(*map(_display_expr, selected.schema))
