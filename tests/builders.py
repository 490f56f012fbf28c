"""Builders for small test tables and blocks. All hashes, addresses and amounts are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainloom.functions.hashes import NULL_HASH
from chainloom.sources.dataset import TABLES

NULL_INPUT = {"prev_txid": NULL_HASH, "prev_index": 2**32 - 1}
START = datetime(2024, 3, 1, tzinfo=UTC)


def digest(name: object) -> bytes:
    return hashlib.sha256(str(name).encode()).digest()


def tx(
    name: str, inputs: list[tuple[str, int]], outputs: list[tuple[int, str]]
) -> dict:
    """Build a transaction, or a coinbase transaction if ``inputs`` is empty.

    Each character of an output's address string is a separate address.
    """
    vin = [
        {"prev_txid": digest(prev_tx), "prev_index": index} for prev_tx, index in inputs
    ]
    vout = [
        {"value": value, "addresses": list(addresses)} for value, addresses in outputs
    ]
    return {"txid": digest(name), "size": 100, "vin": vin or [NULL_INPUT], "vout": vout}


def block(height: int, *txs: dict, name: str = "") -> dict:
    block_hash = digest(f"block {height}{name}")
    return {"height": height, "hash": block_hash, "size": 500, "txs": list(txs)}


def deliveries(*blocks: dict, first_id: int = 1) -> list[dict]:
    return [
        {
            "arrival_id": arrival_id,
            "sent_at": START + timedelta(minutes=25 * arrival_id),
            **block_data,
        }
        for arrival_id, block_data in enumerate(blocks, first_id)
    ]


def three_blocks() -> list[dict]:
    """Build blocks with a multi-address output, an addressless output and a same-block spend."""
    return [
        block(0, tx("t0", [], [(50, "A")])),
        block(
            1,
            tx("t1", [], [(50, "B")]),
            tx("t2", [("t0", 0)], [(30, "CD"), (0, ""), (20, "A")]),
        ),
        block(
            2,
            tx("t3", [], [(50, "E")]),
            tx("t4", [("t2", 0)], [(30, "F")]),
            tx("t5", [("t4", 0)], [(30, "B")]),
        ),
    ]


def summary_body(block_data: dict) -> dict:
    txids = [tx_data["txid"].hex() for tx_data in block_data["txs"]]
    return {"hash": block_data["hash"].hex(), "size": block_data["size"], "tx": txids}


def tx_body(block_data: dict, tx_data: dict) -> dict:
    vin = [
        {**tx_input, "prev_txid": tx_input["prev_txid"].hex()}
        for tx_input in tx_data["vin"]
    ]
    return {
        **tx_data,
        "block_hash": block_data["hash"].hex(),
        "txid": tx_data["txid"].hex(),
        "vin": vin,
    }


def reply(reply_id: int, body: dict | str | None, height: int | None = None) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    fetched_at = START + timedelta(seconds=reply_id * 37 % 1000)
    return {
        "reply_id": reply_id,
        "fetched_at": fetched_at,
        "height": height,
        "body": text,
    }


def build_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(build_arrow_table(rows, schema))


def write_landing_file(landing_dir: Path, rows: list, schema: StructType) -> str:
    """Add one Parquet file to the landing directory."""
    landing_dir.mkdir(exist_ok=True)
    part_number = len(list(landing_dir.glob("*.parquet")))
    temp_path = landing_dir / f".part-{part_number}"
    pq.write_table(build_arrow_table(rows, schema), temp_path)
    temp_path.rename(landing_dir / f"part-{part_number:03d}.parquet")
    return str(landing_dir)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write the given tables to ``data_dir`` as Parquet; all other tables are written empty."""
    for name, (file_stem, schema) in TABLES.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema),
            data_dir / f"{file_stem}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{TABLES[name][0]}.parquet").to_pylist()
