"""Physical table layouts: plain, partitioned by height band, or bucketed by hash.

Each write goes to a ``load=<name>`` partition under the table's folder, and scans expose that name
as the ``load`` column.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom import schemas
from chainloom.functions.heights import height_to_band
from chainloom.store.files import WRITE_OPTIONS, ensure_folder, glob_names
from chainloom.store.pruning import bloom_options


@dataclass(frozen=True)
class Plain:
    """A layout that keeps the DataFrame's existing partitioning, so writes need no shuffle."""

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for writing, if the layout requires it."""
        return rows

    def write(
        self, rows: DataFrame, folder: str, load: str, indexed: Sequence[str]
    ) -> None:
        """Write one load, with a Bloom filter on each ``indexed`` column."""
        options = WRITE_OPTIONS | bloom_options(indexed)
        rows.write.options(**options).parquet(f"{folder}/load={load}")

    def scan(
        self, spark: SparkSession, folder: str, schema: StructType, loads: list[str]
    ) -> DataFrame:
        reader = spark.read.schema(schemas.columns(schema, load="string"))
        return reader.option("basePath", folder).parquet(
            *[f"{folder}/load={load}" for load in loads]
        )

    def register(
        self, spark: SparkSession, folder: str, schema: StructType, loads: list[str]
    ) -> str:
        """Register a folder and its load partitions as an external table and return its name."""
        table_name = self.catalog_name(spark, folder, schema)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({_schema_to_ddl(schema)}) USING parquet
            {self._definition()} LOCATION {sql_text(ensure_folder(spark, folder))}""")
        partition_specs = [
            spec for load in loads for spec in self._partitions(spark, folder, load)
        ]
        if partition_specs:
            partition_clauses = " ".join(
                f"PARTITION ({spec})" for spec in partition_specs
            )
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")
        return table_name

    def catalog_name(self, spark: SparkSession, folder: str, schema: StructType) -> str:
        signature = f"{ensure_folder(spark, folder)} {_schema_to_ddl(schema)} {self}"
        fingerprint = hashlib.sha256(signature.encode()).hexdigest()[:16]
        return f"default.chainloom_{folder.rpartition('/')[2]}_{fingerprint}"

    def _definition(self) -> str:
        return "PARTITIONED BY (load string)"

    def _partitions(self, spark: SparkSession, folder: str, load: str) -> list[str]:
        return [f"load = '{load}'"]


@dataclass(frozen=True)
class Banded(Plain):
    """A layout partitioned by height band. Large bands are split across multiple write tasks."""

    height: str

    def arrange(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("band", height_to_band(self.height)).hint(
            "rebalance", "band"
        )

    def write(
        self, rows: DataFrame, folder: str, load: str, indexed: Sequence[str]
    ) -> None:
        writer = rows.sortWithinPartitions("band", self.height).write.partitionBy(
            "band"
        )
        writer.options(**WRITE_OPTIONS, **bloom_options(indexed)).parquet(
            f"{folder}/load={load}"
        )

    def scan(
        self, spark: SparkSession, folder: str, schema: StructType, loads: list[str]
    ) -> DataFrame:
        return super().scan(spark, folder, schemas.columns(schema, band="long"), loads)

    def _definition(self) -> str:
        return "PARTITIONED BY (load string, band bigint)"

    def _partitions(self, spark: SparkSession, folder: str, load: str) -> list[str]:
        bands = glob_names(spark, f"{folder}/load={load}/band=*")
        return [
            f"load = '{load}', band = '{band.removeprefix('band=')}'" for band in bands
        ]


@dataclass(frozen=True)
class Bucketed(Plain):
    """A layout bucketed and sorted by ``hash``, with Bloom filters on ``hash`` and ``lookup``.

    A lookup by ``hash`` reads a single bucket, and a lookup by either column skips most Parquet row
    groups. Spark stores bucketing metadata in its catalog, so the folder is registered as an
    external table.
    """

    hash: str
    lookup: str
    buckets: int

    def arrange(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.buckets, self.hash)

    def write(
        self, rows: DataFrame, folder: str, load: str, indexed: Sequence[str]
    ) -> None:
        table_name = self.register(rows.sparkSession, folder, rows.schema, [])
        rows.withColumn("load", F.lit(load)).write.insertInto(table_name)

    def scan(
        self, spark: SparkSession, folder: str, schema: StructType, loads: list[str]
    ) -> DataFrame:
        table_name = self.register(spark, folder, schema, loads)
        return spark.table(table_name).where(F.col("load").isin(loads))

    def _definition(self) -> str:
        options = bloom_options([self.hash, self.lookup])
        return f"""
            OPTIONS ({", ".join(f"'{key}' = '{value}'" for key, value in options.items())})
            PARTITIONED BY (load string)
            CLUSTERED BY ({self.hash}) SORTED BY ({self.hash}) INTO {self.buckets} BUCKETS"""


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


_LAYOUT_TYPES = {cls.__name__: cls for cls in (Plain, Banded, Bucketed)}


def to_json(layout: Plain) -> dict:
    return {"kind": type(layout).__name__, "settings": asdict(layout)}


def from_json(record: dict) -> Plain:
    return _LAYOUT_TYPES[record["kind"]](**record["settings"])


def file_bucket() -> Column:
    """Return each row's bucket ID in a bucketed scan, parsed from its input file name."""
    suffix = F.substring_index(F.input_file_name(), "_", -1)
    return F.substring_index(suffix, ".", 1).cast("int")
