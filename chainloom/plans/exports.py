"""Export the ledger to the Spark catalog, a relational database or bulk-copy text files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.ledger import CONTROL_COLUMNS, LOADED_TABLES, compute_control_totals
from chainloom.operators import flatten, spends
from chainloom.operators.frames import union_by_name
from chainloom.plans import ingest
from chainloom.plans.loader import load_chain
from chainloom.plans.workspace import create_empty_ledger
from chainloom.rules import Rules
from chainloom.sinks import copy_text, jdbc
from chainloom.sources.chain import Chain
from chainloom.sources.dataset import Dataset
from chainloom.sources.feed import get_first_valid_deliveries
from chainloom.store.scratch import Scratch, materialize, new_work_folder

URL_SETTING = "spark.chainloom.jdbc.url"


def resolve_target_database(
    spark: SparkSession, url: str | None = None, connections: int = jdbc.DEFAULT_WRITERS
) -> jdbc.Database:
    """Return the database at ``url``, falling back to the session's ``spark.chainloom.jdbc.url``
    and then to a new embedded database, which is only accessible in local mode."""
    url = url or spark.conf.get(URL_SETTING, None) or jdbc.embedded_url(spark)
    return jdbc.Database(spark, url, writers=connections)


def read_stored_tables(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the four loaded tables, plus ``spent`` derived under the bulk rules."""
    tables = {name: dataset[name] for name in LOADED_TABLES}
    return tables | {
        "spent": materialize(spends.pairs(tables["outputs"], tables["inputs"]))
    }


def export_missing_blocks(database: jdbc.Database, chain: Chain) -> dict[str, int]:
    """Append blocks at heights missing from the database, and their spends, under the bulk rules.

    Progress is derived solely from the database and all tables are updated atomically, so a failed
    run is safe to retry. Returns the number of rows written to each table.
    """
    spark = chain.records.sparkSession
    missing_tables = [name for name in schemas.LEDGER if not database.has_table(name)]
    database.append(
        {
            name: spark.createDataFrame([], schemas.LEDGER[name])
            for name in missing_tables
        }
    )
    with Scratch(spark) as scratch:
        blocks = scratch.stage(chain.absent_from(database.read("blocks")).blocks())
        if not blocks.rows:
            return dict.fromkeys(schemas.LEDGER, 0)
        tables = flatten.tables(blocks.frame, Rules.BULK)
        increments = []
        for name in ("outputs", "inputs"):
            staged = scratch.stage(tables[name].to(schemas.LEDGER[name].toNullable()))
            increments.append(
                spends.Increment(database.read(name), staged.frame, staged.rows)
            )
        return database.append(
            tables
            | {"spent": scratch.stage(spends.join_incremental_pairs(*increments)).frame}
        )


def export_jdbc(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    writers: int = jdbc.DEFAULT_WRITERS,
) -> DataFrame:
    """Export the five tables over JDBC, index them and create the ``accounts`` view.

    The target is chosen by ``resolve_target_database``. Returns the tables' control totals as read
    back from the database.
    """
    tables = read_stored_tables(Dataset(spark, data_dir))
    database = resolve_target_database(spark, url, writers)
    database.export(tables)
    database.prepare_for_queries()
    hash_count_exprs = {
        name: (
            "count(distinct hash)"
            if "hash" in df.columns
            else "count(distinct tx_hash)"
        )
        for name, df in tables.items()
    }
    return compute_control_totals(
        {name: database.read(name) for name in tables}, hash_count=hash_count_exprs
    )


def provision_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    writers: int = jdbc.DEFAULT_WRITERS,
) -> DataFrame:
    """Provision a database with partitions, buckets, indexes, statistics and ``accounts``.

    The target is chosen by ``resolve_target_database``. Returns the control totals, partition
    count and indexed columns that the database reports for each table or view.
    """
    database = resolve_target_database(spark, url, writers)
    database.provision(read_stored_tables(Dataset(spark, data_dir)))
    rows = []
    for name in CONTROL_COLUMNS:
        partition_count, indexed_columns = database.layout(name)
        rows.append(
            (
                name,
                *database.control_total(name),
                partition_count,
                ",".join(indexed_columns),
            )
        )
    schema = "table_name string, row_count long, total long, parts int, indexed_columns string"
    return spark.createDataFrame(rows, schema)


def publish_sql_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the stored tables as persistent views, then load the feed's new blocks.

    Returns the control totals that another session reads from the views before and after the load.
    The views are created in the catalog database ``database``, which defaults to a new one.
    """
    dataset = Dataset(spark, data_dir)
    database = database or f"ledger_{uuid.uuid4().hex[:12]}"
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    with ledger.transaction() as transaction:
        transaction.carry_over(**{name: dataset[name] for name in LOADED_TABLES})
        ingest.update_derived_tables(transaction, before=None)
    ledger.publish_views(database)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)

    def read_control_totals(stage: str) -> DataFrame:
        totals = compute_control_totals(
            {name: reader_session.table(name) for name in CONTROL_COLUMNS}
        )
        return spark.createDataFrame(
            totals.select(F.lit(stage).alias("stage"), "*").toArrow()
        )

    totals_before = read_control_totals("before")
    load_chain(ledger, get_first_valid_deliveries(dataset["feed"]))
    return totals_before.union(read_control_totals("after"))


def export_copy_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the four loaded tables as bulk-copy text and return the lines as read back."""
    dataset = Dataset(spark, data_dir)
    target = target or new_work_folder(spark, "copy-text")
    folders = copy_text.export(
        spark, {name: dataset[name] for name in LOADED_TABLES}, target
    )
    line_dfs = [
        spark.read.text(folder, lineSep="\n").selectExpr(
            f"'{name}' as table_name", "value as line"
        )
        for name, folder in folders.items()
    ]
    return union_by_name(*line_dfs)
