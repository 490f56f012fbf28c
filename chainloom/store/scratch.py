"""Work folders and intermediate tables, under the shared folder ``spark.checkpoint.dir``.

Intermediate results are written as Parquet. They survive the loss of any executor, cut the
lineage of iterative jobs, and give the planner their true size.
"""

import tempfile
from dataclasses import dataclass, replace
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainloom.store.files import WRITE_OPTIONS, ManagedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='chainloom-')}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job with no explicit target. The user must clean it up."""
    return ManagedFolder(spark, get_shared_folder(spark), prefix).path


@dataclass(frozen=True)
class StagedTable:
    """An intermediate table and the metrics collected while writing it.

    ``text_bytes`` is the total size of all values in its string and binary columns.
    """

    frame: DataFrame
    rows: int
    text_bytes: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def select(self, *expressions: str) -> Self:
        """Return a copy with ``frame`` projected using the given SQL expressions."""
        return replace(self, frame=self.frame.selectExpr(*expressions))

    def discard(self) -> None:
        """Delete the table's files early. ``frame`` must not be read afterwards."""
        self.folder.remove()


def _scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, get_shared_folder(spark), "scratch")


def _write(
    spark: SparkSession,
    frame: DataFrame,
    folder: ManagedFolder,
    measures: dict[str, Column],
) -> StagedTable:
    observation = Observation()
    custom_metrics = [measure.alias(name) for name, measure in measures.items()]
    text_cols = [
        name.replace("`", "``")
        for name, dtype in frame.dtypes
        if dtype in ("string", "binary")
    ]
    size_expr = " + ".join(
        ["0", *(f"coalesce(sum(octet_length(`{name}`)), 0)" for name in text_cols)]
    )
    builtin_metrics = F.expr("count(*) as rows"), F.expr(f"{size_expr} as text_bytes")
    observed_df = frame.observe(observation, *builtin_metrics, *custom_metrics)
    observed_df.write.options(**WRITE_OPTIONS).parquet(folder.path)
    metrics = dict(observation.get)
    staged_df = spark.read.schema(frame.schema).parquet(folder.path)
    return StagedTable(
        staged_df, metrics.pop("rows"), metrics.pop("text_bytes"), metrics, folder
    )


def stage(frame: DataFrame, **measures: Column) -> StagedTable:
    """Materialize a DataFrame and compute the aggregate ``measures`` in the same pass.

    The staged files are deleted when the application exits.
    """
    spark = frame.sparkSession
    staged = _write(spark, frame, _scratch_folder(spark), measures)
    staged.folder.remove_at_exit()
    return staged


def materialize(frame: DataFrame) -> DataFrame:
    """Call ``stage`` and return only the materialized DataFrame."""
    return stage(frame).frame


class Scratch:
    """A context manager that deletes its intermediate tables on exit, for long-running jobs."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ManagedFolder] = []

    def stage(self, frame: DataFrame, **measures: Column) -> StagedTable:
        return _write(self._spark, frame, self._new_folder(), measures)

    def folder(self) -> str:
        """Return a new, unused scratch path."""
        return self._new_folder().path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        for folder in self._folders:
            folder.remove()

    def _new_folder(self) -> ManagedFolder:
        folder = _scratch_folder(self._spark)
        self._folders.append(folder)
        return folder
