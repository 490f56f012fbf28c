"""Export tables as delimited text files for a database's ``COPY ... FROM`` command."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from chainloom.store.files import (
    CommitLog,
    ManagedFolder,
    ensure_folder,
    exists,
    rename,
)
from chainloom.store.tables import run_concurrently

# Delimiter and column order for each table.
FORMATS = {
    "blocks": ("\t", ["id", "hash", "coinbase", "blksize"]),
    "trxs": ("\t", ["hash", "ins", "outs", "txsize", "block_id", "coinbase"]),
    "outputs": ("|", ["value", "index", "address", "tx_hash"]),
    "inputs": ("|", ["tx_hash", "index", "in_hash", "in_index"]),
}

# Null marker, binary prefix and string escape sequences of the COPY text format.
NULL_TEXT = "\\N"
BINARY_PREFIX = "\\\\x"
ESCAPES = {"\\": "\\\\", "|": "\\|", "\n": "\\n", "\r": "\\r"}

# Table directories exported by this process, keyed by (export name, table name).
_own_exports: dict[tuple[str, str], ManagedFolder] = {}


def lines(name: str, rows: DataFrame) -> DataFrame:
    """Serialize each row of the named table into a delimited ``line`` column."""
    delimiter, fields = FORMATS[name]
    formatted_columns = [_format_field(rows.schema[field]) for field in fields]
    return rows.select(F.concat_ws(delimiter, *formatted_columns).alias("line"))


def export(
    spark: SparkSession, tables: dict[str, DataFrame], target: str
) -> dict[str, str]:
    """Write each table as text files under ``<target>/<table>`` and return the paths.

    A directory only ever holds one complete export: all tables are staged first and then replace
    the previous export. The previous export is deleted if this process wrote it. Otherwise it is
    archived under ``_replaced``, which readers skip, for a retention policy to clean up.
    """
    log = CommitLog(spark, target)
    last_commit = log.latest() or {"version": 0}
    exports = last_commit.get("exports", {})
    for name in tables.keys() - exports.keys():
        if exists(spark, f"{target}/{name}"):
            raise FileExistsError(f"{target}/{name} exists and is not an export")
    staging_dir = ManagedFolder(spark, target, "_export")
    table_dirs = {name: ManagedFolder(spark, staging_dir.path, name) for name in tables}
    writes = {
        name: partial(lines(name, df).write.text, table_dirs[name].path)
        for name, df in tables.items()
    }
    try:
        run_concurrently(spark, writes)
        log.publish(
            last_commit["version"] + 1,
            {"exports": exports | dict.fromkeys(tables, staging_dir.name)},
        )
        for name, table_dir in table_dirs.items():
            _prepare_export_path(spark, target, name, exports.get(name))
            table_dir.move(f"{target}/{name}")
            _own_exports[staging_dir.name, name] = table_dir
    finally:
        staging_dir.remove()
    return {name: table_dir.path for name, table_dir in table_dirs.items()}


def get_current_export_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Return the path of each table exported to ``target``."""
    last_commit = CommitLog(spark, target).latest() or {}
    return {name: f"{target}/{name}" for name in last_commit.get("exports", {})}


def _prepare_export_path(
    spark: SparkSession, target: str, name: str, last_export: str | None
) -> None:
    if owned_dir := _own_exports.pop((last_export, name), None):
        owned_dir.remove()
    elif exists(spark, f"{target}/{name}"):
        archive_dir = ensure_folder(spark, f"{target}/_replaced/{last_export}")
        rename(spark, f"{target}/{name}", f"{archive_dir}/{name}")


def _format_field(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, BinaryType):
        column = F.concat(F.lit(BINARY_PREFIX), F.hex(column))
    elif isinstance(field.dataType, StringType):
        for character, escaped in ESCAPES.items():
            column = F.replace(column, F.lit(character), F.lit(escaped))
    return F.coalesce(column.cast("string"), F.lit(NULL_TEXT))
