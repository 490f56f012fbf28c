"""Read a stopped node's raw block files: unordered, with duplicate, stale and corrupt records."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.functions.hashes import (
    double_sha256,
    decode_little_endian,
    reverse_bytes,
)
from chainloom.operators import main_chain
from chainloom.operators.skew import semi_join
from chainloom.sources import wire
from chainloom.sources.chain import Chain
from chainloom.store import files
from chainloom.store.scratch import StagedTable, stage

FILE_NAMES = "blk[0-9]*.dat"
KEY_FILE = "xor.dat"
LOCATION = ["file_no", "byte_offset"]


def read_records(
    spark: SparkSession, source: str, headers_only: bool = False
) -> DataFrame:
    """Read records from a node's block directory or a Parquet archive with one row per file.

    A node's files are evenly sized, so each is parsed by the task that reads it, with no shuffle.
    With ``headers_only``, transactions are length-checked but not deserialized.
    """
    xor_key = b""
    if files.last_match(spark, f"{source}/{FILE_NAMES}"):
        binary_files = spark.read.format("binaryFile").load(
            source, pathGlobFilter=FILE_NAMES
        )
        file_no_expr = (
            r"cast(regexp_extract(path, r'(\d+)\.dat$', 1) as bigint) as file_no"
        )
        contents = binary_files.selectExpr(file_no_expr, "content")
        if key_file := files.last_match(spark, f"{source}/{KEY_FILE}"):
            xor_key = files.read_bytes(spark, key_file)
    else:
        contents = spark.read.schema(schemas.BLOCK_FILES).parquet(source)
    parse = partial(wire.parse_files, key=xor_key, headers_only=headers_only)
    return contents.mapInArrow(
        parse, wire.HEADER_RECORD_SCHEMA if headers_only else wire.RECORD_SCHEMA
    )


def decode(records: DataFrame) -> DataFrame:
    """Decode records into nested blocks whose outputs include scripts.

    Records without a valid block have ``fault`` set to ``torn`` or ``damaged``.
    """
    blocks = records.withColumns(
        {
            "hash": reverse_bytes(double_sha256("header")),
            "prev_hash": reverse_bytes(F.substring("header", 5, 32)),
            "header_time": decode_little_endian(F.substring("header", 69, 4)),
        }
    )
    txs = (
        [F.transform("raw", _build_transaction_struct).alias("txs")]
        if "raw" in records.columns
        else []
    )
    return blocks.select(
        *LOCATION, "fault", "hash", "prev_hash", "header_time", "size", *txs
    )


def _build_transaction_struct(raw: Column) -> Column:
    return F.struct(
        reverse_bytes(double_sha256(raw["body"])).alias("txid"),
        raw["size"].alias("size"),
        F.length(raw["body"]).alias("base_size"),
        raw["vin"].alias("vin"),
        raw["vout"].alias("vout"),
    )


@dataclass
class DecodedFiles:
    """Views over the ``records`` returned by ``decode``, which should be materialized first."""

    records: DataFrame

    def faults(self) -> DataFrame:
        """Return the file number and byte offset of every truncated or corrupt record."""
        return self.records.where("fault is not null").select(*LOCATION, "fault")

    def headers(self) -> DataFrame:
        """Return one row per block hash, with the location of its first record."""
        return self._headers.frame

    def blocks(self) -> DataFrame:
        """Deduplicate records by block hash, keeping the first. Stale blocks are included."""
        return semi_join(
            self.records, self.headers().select(*LOCATION), self._headers.rows
        )

    @cached_property
    def main_chain(self) -> Chain:
        index = stage(
            main_chain.assign_main_chain_heights(self._headers), tip=F.max("height")
        )
        return Chain(self.records, index.frame, index.rows, index.measures["tip"])

    def chain_to_load(self) -> Chain:
        """Return ``main_chain`` with the two hashes in its index replaced by a checksum.

        The index is rebroadcast for each table write, and the hashes would dominate its size.
        """
        chain = self.main_chain
        checksum = F.hash("hash").alias("checksum")
        index = chain.index.select("height", *LOCATION, checksum)
        return replace(chain, records=self.records.select("*", checksum), index=index)

    def side_branches(self) -> DataFrame:
        """Return the blocks off the main chain, with their fork points."""
        return main_chain.side_branches(self.headers(), self.main_chain.index)

    @cached_property
    def _headers(self) -> StagedTable:
        return stage(
            self.records.where("fault is null")
            .groupBy("hash", "prev_hash")
            .agg(F.min(F.struct(*LOCATION)).alias("first"))
            .select("hash", "prev_hash", "first.*")
        )
