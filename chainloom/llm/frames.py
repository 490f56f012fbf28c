"""Helpers to run NumPy code on blocks of documents and join the results to the source rows."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import chainloom
from chainloom.llm.ragged import lengths_to_offsets, iter_chunk_ranges
from chainloom.operators.skew import broadcast_staged_if_small
from chainloom.session import changed_settings
from chainloom.store import scratch
from chainloom.store.files import ManagedFolder, write_bytes

# Process texts in blocks of this many bytes so that temporary arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_STAGING_SETTINGS = {
    # A staged table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Task output depends on row order. If a retry produces different output, retry downstream too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _ARROW_BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(chainloom.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = ManagedFolder(spark, scratch.get_shared_folder(spark), "package")
    path = f"{folder.path}/{folder.name}.zip"
    write_bytes(spark, path, archive.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def stage(frame: DataFrame, **measures: Column) -> scratch.StagedTable:
    """Materialize a DataFrame in the shared folder and clean up its shuffle files."""
    with changed_settings(frame.sparkSession, _STAGING_SETTINGS):
        return scratch.stage(frame, **measures)


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")


def _doc_key() -> Column:
    return F.xxhash64(_doc_id(), F.col("text").cast("string"))


def keyed(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the sanitized ``text``, ``doc_id``, a hash ``key`` and any ``extra_columns``.

    The key distinguishes texts whose ``doc_id`` is duplicated or null.
    """
    columns = (
        sanitized_text().alias("text"),
        _doc_id().alias("doc_id"),
        _doc_key().alias("key"),
    )
    return docs.select(*columns, *extra_columns)


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def join_annotations(
    docs: DataFrame, results: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Left join ``results``, which must be unique by ``doc_id``, ``key`` and ``extra_keys``.

    The join keys are computed up front, so texts are shuffled only if they are used downstream.
    """
    keys = {"key": _doc_key(), "doc_id": _doc_id()} | extra_keys
    left = _unique_column_name(docs, "own")
    right = _unique_column_name(docs, "fact")
    conditions = [F.col(left)[name].eqNullSafe(F.col(right)[name]) for name in keys]
    return (
        docs.withColumn(
            left, F.struct(*(column.alias(name) for name, column in keys.items()))
        )
        .join(results.select(F.struct("*").alias(right)), conditions, "left")
        .withColumns(
            {name: F.col(right)[name] for name in results.columns if name not in keys}
        )
        .drop(left, right)
    )


def exclude_docs(docs: DataFrame, excluded: scratch.StagedTable) -> DataFrame:
    """Anti join on ``doc_id`` and ``key``, broadcasting a small ``excluded`` to avoid a shuffle."""
    name = _unique_column_name(docs, "unwanted")
    excluded_keys = broadcast_staged_if_small(
        excluded.select(f"struct(doc_id, key) as {name}")
    )
    conditions = [
        _doc_key() == F.col(name)["key"],
        _doc_id().eqNullSafe(F.col(name)["doc_id"]),
    ]
    return docs.join(excluded_keys, conditions, "left_anti")


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema_ddl: str,
    *inputs: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to each block of ``inputs``.

    Only the inputs are serialized to Python, and Spark prunes the UDF if its output is unused.
    """
    prepare_workers(docs.sparkSession)
    struct = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(struct)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(*block), schema)
            for block in _split_into_blocks(arrays, block_bytes)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    batch_udf = F.arrow_udf(process_batch, struct).asNondeterministic()
    name = _unique_column_name(docs, "result")
    new_columns = {column: F.col(name)[column] for column in struct.names}
    return docs.withColumn(name, batch_udf(*inputs)).withColumns(new_columns).drop(name)


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block, producing any number of rows that match ``schema_ddl``."""
    prepare_workers(df.sparkSession)
    struct = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(struct)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(func(*block), schema)
            for block in iter_blocks(batches, block_bytes)
        )

    return df.mapInArrow(process_batches, struct)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split batches into blocks by the size of the first column and yield each block's columns."""
    for batch in batches:
        yield from _split_into_blocks(batch.columns, block_bytes)


def _split_into_blocks(
    arrays: Sequence[pa.Array], size: int
) -> Iterator[list[pa.Array]]:
    length_func = (
        pc.list_value_length if pa.types.is_list(arrays[0].type) else pc.binary_length
    )
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(length_func(arrays[0]).fill_null(0).to_numpy()), size
    ):
        yield [array[start:end] for array in arrays]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
