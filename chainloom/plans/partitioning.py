"""Migrate stored tables to the partitioned layout: height ranges and aligned hash buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.ledger import DEFAULT_BUCKETS
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.plans.ingest import import_tables, rebuild_spent
from chainloom.plans.workspace import create_empty_ledger
from chainloom.sources.dataset import Dataset
from chainloom.store.layouts import file_bucket


def write_range_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``trxs`` partitioned by height range and summarize each written partition.

    Rows without a valid height go to partition ``band=-1``. ``Ledger.trxs_between`` uses partition
    pruning to read a height range.
    """
    ledger = create_empty_ledger(spark, partition=True)
    import_tables(ledger, Dataset(spark, data_dir).paths("trxs"))
    return (
        ledger.snapshot()
        .scan("trxs")
        .groupBy(F.expr("band as band_start"))
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("min(block_id) as min_height"),
            F.expr("max(block_id) as max_height"),
            F.expr("sum(outs) as outs_total"),
        )
    )


def write_hash_bucketed(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write outputs, inputs and spent in aligned buckets and count rows per hash and bucket."""
    ledger = create_empty_ledger(spark, partition=True, buckets=buckets)
    import_tables(ledger, Dataset(spark, data_dir).paths("outputs", "inputs"))
    rebuild_spent(ledger)
    snapshot = ledger.snapshot()
    bucket_dfs = [
        snapshot.scan(name).select(
            F.col(snapshot.tables[name].layout.hash).alias("hash"),
            file_bucket().alias("bucket"),
            F.lit(name).alias("table_name"),
        )
        for name in ("outputs", "inputs", "spent")
    ]
    counts = (
        union_by_name(*bucket_dfs)
        .where("hash is not null")
        .groupBy("hash", "bucket")
        .agg(
            F.expr("count_if(table_name = 'outputs') as output_rows"),
            F.expr("count_if(table_name = 'inputs') as input_rows"),
            F.expr("count_if(table_name = 'spent') as spent_rows"),
        )
    )
    return format_for_display(counts)
