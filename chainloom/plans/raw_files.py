"""Jobs that decode, inspect and bulk load a stopped node's raw block files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.hashes import reverse_bytes
from chainloom.ledger import DEFAULT_BUCKETS, Ledger
from chainloom.operators import flatten
from chainloom.operators.display import format_for_display
from chainloom.operators.skew import semi_join, attach, broadcast_staged_if_small
from chainloom.plans.loader import load_chain
from chainloom.plans.statistics import refresh_statistics
from chainloom.plans.workspace import create_store
from chainloom.rules import Rules
from chainloom.sources.block_files import LOCATION, DecodedFiles, decode, read_records
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import Scratch, materialize, stage, new_work_folder


def load_block_files(
    spark: SparkSession,
    source: str,
    target: str,
    start: int | None = None,
    end: int | None = None,
    wipe: bool = False,
    partition: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    rules: Rules = Rules.BULK,
) -> Ledger:
    """Load the main chain from the block files at ``source`` into the ledger at ``target``.

    Loads every height in ``[start, end)`` that is missing from the ledger. The files are decoded
    once. Skipped records are reported in the ``damaged_records`` and ``side_branches`` tables.
    """
    with Scratch(spark) as scratch:
        files = DecodedFiles(scratch.stage(decode(read_records(spark, source))).frame)
        reports = {
            "damaged_records": files.faults(),
            "side_branches": files.side_branches(),
        }
        ledger = Ledger(spark, target)
        if wipe:
            ledger.wipe()
        ledger.create(rules, partition, buckets)
        with ledger.transaction() as transaction:
            transaction.publish(**reports)
        load_chain(ledger, files.chain_to_load().between(start, end))
    refresh_statistics(ledger)
    ledger.register_views()
    return ledger


def bulk_load_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw block files into an empty ledger and return its ``accounts`` view."""
    source = Dataset(spark, data_dir).path("block_files")
    return load_block_files(spark, source, new_work_folder(spark, "ledger")).views()[
        "accounts"
    ]


def decode_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records as nested blocks, report corrupt records and summarize each block."""
    store = create_store(spark, "decoded-blocks")
    files = DecodedFiles(
        store.publish("records", _read_decoded_records(spark, data_dir))
    )
    store.publish("damaged_records", files.faults())
    return format_for_display(
        files.records.where("fault is null"),
        *LOCATION,
        "hash as block_hash",
        "prev_hash",
        "header_time",
        "size as blksize",
        "cast(size(txs.size) as bigint) as tx_count",
        "cast(size(flatten(txs.vin)) as bigint) as input_count",
        "cast(size(flatten(txs.vout)) as bigint) as output_count",
        "aggregate(flatten(txs.vout), 0L, (total, output) -> total + output.value) as value_total",
    )


def assign_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign heights to the main-chain blocks in unordered block files."""
    main_chain = _materialize_decoded_files(spark, data_dir).main_chain
    return format_for_display(
        main_chain.index, "height", "hash as block_hash", "prev_hash"
    )


def stale_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stale block's fork point and count of transactions not on the main chain."""
    files = _materialize_decoded_files(spark, data_dir, "txid")
    branches = stage(files.side_branches())
    stale_blocks = broadcast_staged_if_small(branches)
    txids = flatten.explode_transactions(files.blocks(), "txid", block="hash")
    stale_txs = stage(txids.join(stale_blocks, "hash"))
    main_chain_txids = txids.join(stale_blocks, "hash", "left_anti").selectExpr(
        "txid", "true as kept"
    )
    matched_txids = semi_join(
        main_chain_txids, stale_txs.frame.select("txid"), stale_txs.rows
    ).distinct()
    tx_counts = (
        attach(stale_txs.frame, matched_txids, "txid", how="left")
        .groupBy(*branches.frame.columns)
        .agg(
            F.expr("count(*) as tx_count"), F.expr("count_if(kept is null) as lost_txs")
        )
    )
    return format_for_display(tx_counts.withColumnRenamed("hash", "block_hash"))


def content_ids_and_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest, txid and sizes of every transaction in the block files."""
    fields = ("txid", "size", "base_size")
    transactions = flatten.explode_transactions(
        _materialize_decoded_files(spark, data_dir, *fields).blocks(),
        *fields,
        block="hash",
    )
    return format_for_display(
        transactions.withColumn("digest", reverse_bytes("txid")),
        "hash as block_hash",
        "tx_pos",
        "digest",
        "txid",
        "size as txsize",
        "base_size",
    )


def extract_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the script type and addresses of every output in the block files."""
    blocks = _materialize_decoded_files(spark, data_dir, "txid", "vout").blocks()
    return format_for_display(
        flatten.explode_outputs(blocks, block="hash").select(
            "*", F.posexplode_outer("addresses")
        ),
        "hash as block_hash",
        "tx_pos",
        "index as out_index",
        "coalesce(pos, 0) as address_pos",
        "script_kind",
        "col as address",
        "value",
    )


def _read_decoded_records(
    spark: SparkSession, data_dir: str, headers_only: bool = False
) -> DataFrame:
    return decode(
        read_records(spark, Dataset(spark, data_dir).path("block_files"), headers_only)
    )


def _materialize_decoded_files(
    spark: SparkSession, data_dir: str, *tx_fields: str
) -> DecodedFiles:
    """Decode the files once, pruning each transaction to ``tx_fields``."""
    columns = [*LOCATION, "fault", "hash", "prev_hash"]
    if tx_fields:
        columns.append(
            F.arrays_zip(*[f"txs.{field}" for field in tx_fields]).alias("txs")
        )
    records = _read_decoded_records(spark, data_dir, headers_only=not tx_fields)
    return DecodedFiles(materialize(records.select(*columns)))
