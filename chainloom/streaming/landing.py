"""Read landing folders as streams and replay archived tables through them."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainloom import schemas
from chainloom.functions.heights import in_range
from chainloom.store.scratch import Scratch
from chainloom.streaming.job import StreamJob

REPLAY_PARTS = 2


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = schemas.FEED,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream. Files must arrive in row order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def split_by_range(df: DataFrame, column: str, num_chunks: int) -> list[DataFrame]:
    """Split a DataFrame into chunks of roughly equal size by ranges of an integer column."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    quantiles = df.approxQuantile(column, probabilities, 0.001) if probabilities else []
    boundaries = [int(quantile) + 1 for quantile in quantiles] or [0] * len(
        probabilities
    )
    return [
        df.where(in_range(column, *bounds))
        for bounds in pairwise([None, *boundaries, None])
    ]


def replay_feed(
    job: StreamJob, deliveries: DataFrame, num_chunks: int = REPLAY_PARTS
) -> None:
    """Run a job over archived deliveries in arrival order.

    Chunks are written to a landing folder sequentially. After each write, the job resumes from its
    checkpoint, processes all available data and stops, simulating a scheduled run.
    """
    spark = job.store.spark
    with Scratch(spark) as scratch:
        landing = scratch.folder()
        for chunk in split_by_range(deliveries, "arrival_id", num_chunks):
            chunk.write.mode("append").parquet(landing)
            job.start(
                read_landing_stream(spark, landing), until_drained=True
            ).awaitTermination()
