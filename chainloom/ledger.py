"""Ledger storage: the blocks, trxs, outputs, inputs and spent tables, and the accounts view."""

from pyspark.sql import DataFrame

from chainloom import schemas
from chainloom.functions.heights import band_start, in_range
from chainloom.operators import accounts
from chainloom.operators.frames import union_by_name
from chainloom.rules import Rules
from chainloom.store.files import ensure_folder
from chainloom.store.layouts import Banded, Bucketed, Plain, sql_text
from chainloom.store.tables import Snapshot, Table, TableStore

LOADED_TABLES = ("blocks", "trxs", "outputs", "inputs")
DEFAULT_BUCKETS = 8
CHECK_CONSTRAINTS = {"trxs": ("txsize > 0",)}
# Hash columns used as search keys by loads and lookups.
INDEXED_COLUMNS = {"trxs": ("hash",), "outputs": ("tx_hash",), "inputs": ("in_hash",)}

# The column summed for each table's control total, reported alongside the row count.
CONTROL_COLUMNS = {
    "blocks": "blksize",
    "trxs": "outs",
    "outputs": "value",
    "inputs": "in_index",
    "spent": "value",
    "accounts": "value",
}

# Internal lineage columns of spent, hidden from views: which side of an output/input pair the
# load added, or which output an input row references.
_SPENT_ORIGIN_COLUMNS = {
    Rules.BULK: {"output_is_new": "boolean", "input_is_new": "boolean"},
    Rules.FOLLOW: {"in_hash": "binary", "in_index": "integer"},
}

_SQL_DATABASE = "sql_database"
_ACCOUNTS_SQL = """
    SELECT address, coalesce(sum(credit), 0) - sum(debit) AS value
    FROM (SELECT address, bigint(value) AS credit, NULL AS debit FROM ({outputs})
          UNION ALL
          SELECT address, NULL, bigint(value) FROM ({spent}))
    WHERE address IS NOT NULL
    GROUP BY address
    HAVING count(debit) > 0"""


def get_snapshot_rules(snapshot: Snapshot) -> Rules:
    return Rules(snapshot.properties["rules"])


def _build_table_definitions(
    rules: Rules, partition: bool, buckets: int
) -> dict[str, Table]:
    layouts = {
        "trxs": Banded("block_id"),
        "outputs": Bucketed("tx_hash", "address", buckets),
        "inputs": Bucketed("in_hash", "tx_hash", buckets),
        "spent": Bucketed("tx_hash", "address", buckets),
    }
    table_schemas = schemas.LEDGER | {
        "spent": schemas.columns(schemas.SPENT, **_SPENT_ORIGIN_COLUMNS[rules])
    }
    if rules is Rules.FOLLOW:
        table_schemas["pending"] = schemas.INPUTS
    return {
        name: Table(
            schema,
            layouts.get(name, Plain()) if partition else Plain(),
            checks=CHECK_CONSTRAINTS.get(name, ()),
            indexed=INDEXED_COLUMNS.get(name, ()),
        )
        for name, schema in table_schemas.items()
    }


class Ledger(TableStore):
    """A store for the ledger tables and the auxiliary tables of the jobs that load them."""

    def create(
        self,
        rules: Rules = Rules.BULK,
        partition: bool = False,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        """Create any missing tables. An existing ledger keeps its rules and layout.

        With ``partition``, ``trxs`` is partitioned by height band, and ``outputs``, ``inputs`` and
        ``spent`` use ``buckets`` buckets to co-locate each output with the inputs that spend it.
        """
        with self.transaction() as transaction:
            transaction.properties.setdefault("rules", rules.value)
            transaction.create(
                **_build_table_definitions(
                    get_snapshot_rules(transaction), partition, buckets
                )
            )

    def wipe(self) -> None:
        """Drop all views, tables and their catalog entries; ``expire`` deletes the files later.

        This is a no-op if the ledger does not exist. Recreating it restores the published views.
        """
        for name in CONTROL_COLUMNS:
            self.spark.catalog.dropTempView(name)
        with self.transaction() as transaction:
            dropped = transaction.mark()
            transaction.drop_all()
            if database := dropped.properties.get(_SQL_DATABASE):
                transaction.properties[_SQL_DATABASE] = database
        for name in CONTROL_COLUMNS if database else ():
            self.spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
        for name, table in dropped.tables.items():
            catalog_name = table.layout.catalog_name(
                self.spark, dropped.folder(name), table.file_schema
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")

    def publish_views(self, database: str) -> None:
        """Publish the five tables and ``accounts`` as persistent views in a catalog database.

        The database name is stored in the ledger. Commits from any job refresh the views, so all
        sessions sharing the catalog automatically see each completed load and never a partial one.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name for a database")
        with self.transaction() as transaction:
            is_new = transaction.properties.get(_SQL_DATABASE) != database
            transaction.properties[_SQL_DATABASE] = database
        if not is_new:
            self._define_views(transaction, database)

    def _committed(self, previous: Snapshot, current: Snapshot) -> None:
        def get_view_state(snapshot: Snapshot) -> list:
            tables = map(snapshot.tables.get, schemas.LEDGER)
            return [snapshot.properties.get(_SQL_DATABASE), *tables]

        if all(get_view_state(current)) and get_view_state(current) != get_view_state(
            previous
        ):
            self._define_views(current, current.properties[_SQL_DATABASE])

    def _define_views(self, snapshot: Snapshot, database: str) -> None:
        location = sql_text(ensure_folder(self.spark, f"{self.path}/_catalog"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        queries = {
            name: snapshot.query(name, schema.names)
            for name, schema in schemas.LEDGER.items()
        }
        queries["accounts"] = _ACCOUNTS_SQL.format(**queries)
        # Update blocks last so that any visible block already has its rows in all other views.
        for name, query in reversed(queries.items()):
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {query}")
            self.spark.sql(f"ALTER VIEW {database}.{name} AS {query}")

    def views(self) -> dict[str, DataFrame]:
        """Return the five tables and ``accounts``, all as of the latest commit."""
        snapshot = self.snapshot()
        views = {
            name: snapshot.scan(name).select(*schema.names)
            for name, schema in schemas.LEDGER.items()
        }
        views["accounts"] = accounts.balances(
            accounts.totals(views["outputs"], views["spent"])
        )
        return views

    def register_views(self) -> dict[str, DataFrame]:
        """Register ``views`` as temporary views for ``spark.sql`` and return them."""
        views = self.views()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def trxs_between(
        self, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        """Return transactions at heights in ``[start, end)``, pruning all other partitions."""
        snapshot = self.snapshot()
        df = snapshot.scan("trxs").where(in_range("block_id", start, end))
        if isinstance(snapshot.tables["trxs"].layout, Banded):
            lower_bound = None if start is None else band_start(start)
            upper_bound = None if end is None else band_start(end - 1) + 1
            df = df.where(in_range("band", lower_bound, upper_bound))
        return df.select(*schemas.TRXS.names)


def compute_control_totals(
    tables: dict[str, DataFrame], **metrics: dict[str, str | int]
) -> DataFrame:
    """Compute ``row_count`` and ``total`` per table, for reconciling copies of a ledger.

    Each entry in ``metrics`` adds an integer column and maps tables to a SQL aggregate or value.
    """
    summaries = [
        df.selectExpr(
            f"'{name}' as table_name",
            "count(*) as row_count",
            f"coalesce(sum(cast({CONTROL_COLUMNS[name]} as bigint)), 0) as total",
            *[
                f"cast({values[name]} as bigint) as {metric}"
                for metric, values in metrics.items()
            ],
        )
        for name, df in tables.items()
    ]
    return union_by_name(*summaries)
