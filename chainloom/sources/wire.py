"""Parse record and transaction boundaries from raw block files.

Each length depends on the preceding bytes, which column expressions cannot handle. The task that
reads a file therefore parses it sequentially; hashing and all later steps are left to Spark.
"""

import sys
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from chainloom import schemas

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block file format: record magic bytes, fixed field lengths, the SegWit marker, and a mapping
# from each CompactSize prefix to the byte width of the integer that follows it.
MAGIC_BYTES = bytes.fromhex("F9BEB4D9")
FRAME_BYTES = 8
HEADER_BYTES = 80
WITNESS_MARKER = bytes.fromhex("0001")
COMPACT_SIZE_WIDTHS = {0xFD: 2, 0xFE: 4, 0xFF: 8}

RAW_TRANSACTION_SCHEMA = schemas.columns(
    body="binary",
    size="integer",
    vin=ArrayType(schemas.TX_INPUT),
    vout=ArrayType(schemas.columns(value="long", script="binary")),
)
HEADER_RECORD_SCHEMA = schemas.columns(
    file_no="long", byte_offset="long", fault="string", header="binary", size="integer"
)
RECORD_SCHEMA = schemas.columns(
    HEADER_RECORD_SCHEMA, raw=ArrayType(RAW_TRANSACTION_SCHEMA)
)
_ARROW_HEADER_RECORD_SCHEMA = to_arrow_schema(HEADER_RECORD_SCHEMA)
_BYTES_PER_BATCH = 1 << 22

# Byte offsets of a transaction: its start, the start and end of its input/output section, its end,
# the start of each input, and (output start, script start, script end) for each output.
_Layout = tuple[int, int, int, int, list[int], list[tuple[int, int, int]]]


def parse_files(
    files: Iterator[pa.RecordBatch], key: bytes = b"", headers_only: bool = False
) -> Iterator[pa.RecordBatch]:
    """Parse files into ``RECORD_SCHEMA`` rows, or ``HEADER_RECORD_SCHEMA`` if ``headers_only``.

    A record that is not exactly one block is flagged as ``damaged``. Trailing bytes after the last
    record are flagged as ``torn`` unless they are padding. ``key`` reverses the XOR obfuscation
    that newer nodes apply to their files.
    """
    for batch in files:
        for file_no, content_scalar in zip(
            batch["file_no"].to_pylist(), batch["content"]
        ):
            raw = content_scalar.as_py()
            content = _unmask(raw, key)
            records, blocks = [], []
            for offset, end in _iter_record_bounds(raw, content):
                start = offset + FRAME_BYTES
                layouts = _parse_block_layouts(content, start, end) if end else []
                fault = None if layouts else "damaged" if end else "torn"
                header = (
                    content[start : min(start + HEADER_BYTES, end)] if end else None
                )
                records.append((file_no, offset, fault, header, end and end - start))
                if not headers_only:
                    blocks.append(layouts)
                if offset - records[0][1] > _BYTES_PER_BATCH:
                    yield _build_record_batch(content, records, blocks)
                    records, blocks = [], []
            if records:
                yield _build_record_batch(content, records, blocks)


def _iter_record_bounds(raw: bytes, content: bytes) -> Iterator[tuple[int, int | None]]:
    """Yield the start and end offsets of each record; the end is ``None`` for a torn record."""
    offset = 0
    while content.startswith(MAGIC_BYTES, offset):
        start = offset + FRAME_BYTES
        end = start + int.from_bytes(
            content[offset + len(MAGIC_BYTES) : start], "little"
        )
        if end > len(content):
            break
        yield offset, end
        offset = end
    if raw[offset:].strip(b"\x00") and content[offset:].strip(b"\x00"):
        yield offset, None


def _unmask(content: bytes, key: bytes) -> bytes:
    if not any(key):
        return content
    mask = np.frombuffer(key * (len(content) // len(key) + 1), np.uint8, len(content))
    return (np.frombuffer(content, np.uint8) ^ mask).tobytes()


def _parse_block_layouts(content: bytes, start: int, end: int) -> list[_Layout]:
    """Return the byte offsets of a block's transactions, or an empty list if it is malformed."""
    block, layouts = memoryview(content)[:end], []
    try:
        num_transactions, offset = _read_compact_size(block, start + HEADER_BYTES)
        for _ in range(num_transactions):
            layouts.append(_parse_transaction_layout(block, offset))
            offset = layouts[-1][3]
    except IndexError:
        return []
    return layouts if offset == end else []


def _parse_transaction_layout(block: memoryview, start: int) -> _Layout:
    has_witness = block[start + 4 : start + 6] == WITNESS_MARKER
    io_start = start + 4 + has_witness * len(WITNESS_MARKER)
    input_offsets, output_offsets = [], []
    count, offset = _read_compact_size(block, io_start)
    for _ in range(count):
        input_offsets.append(offset)
        length, script_start = _read_compact_size(block, offset + 36)
        offset = script_start + length + 4
    count, offset = _read_compact_size(block, offset)
    for _ in range(count):
        length, script_start = _read_compact_size(block, offset + 8)
        output_offsets.append((offset, script_start, script_start + length))
        offset = script_start + length
    io_end = offset
    for _ in input_offsets if has_witness else ():
        count, offset = _read_compact_size(block, offset)
        for _ in range(count):
            length, item_start = _read_compact_size(block, offset)
            offset = item_start + length
    return start, io_start, io_end, offset + 4, input_offsets, output_offsets


def _read_compact_size(block: memoryview, offset: int) -> tuple[int, int]:
    """Decode the CompactSize integer at ``offset`` and return it with the next offset."""
    prefix = block[offset]
    if prefix not in COMPACT_SIZE_WIDTHS:
        return prefix, offset + 1
    end = offset + 1 + COMPACT_SIZE_WIDTHS[prefix]
    return int.from_bytes(block[offset + 1 : end], "little"), end


def _build_record_batch(
    content: bytes, records: list, blocks: list[list[_Layout]]
) -> pa.RecordBatch:
    batch = pa.record_batch(list(zip(*records)), schema=_ARROW_HEADER_RECORD_SCHEMA)
    return (
        batch.append_column("raw", _build_transaction_array(content, blocks))
        if blocks
        else batch
    )


def _build_transaction_array(content: bytes, blocks: list[list[_Layout]]) -> pa.Array:
    """Build an Arrow array of transactions per block from one flat column per field.

    ``body`` is the serialized transaction without its witness data.
    """
    data = np.frombuffer(content, np.uint8)

    def read_integers(starts: list[int], field_offset: int, dtype: str) -> np.ndarray:
        indices = (
            np.array(starts, np.int64)[:, None]
            + field_offset
            + np.arange(np.dtype(dtype).itemsize)
        )
        return data[indices].view(dtype).ravel().astype(np.int64)

    def build_list_array(rows: list[list], **fields) -> pa.Array:
        offsets = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    layouts = list(chain.from_iterable(blocks))
    vins = [layout[4] for layout in layouts]
    vouts = [layout[5] for layout in layouts]
    inputs = list(chain.from_iterable(vins))
    outputs = list(chain.from_iterable(vouts))
    bodies = [
        content[start : start + 4] + content[io_start:io_end] + content[end - 4 : end]
        for start, io_start, io_end, end, _, _ in layouts
    ]
    return build_list_array(
        blocks,
        body=pa.array(bodies, pa.binary()),
        size=pa.array([layout[3] - layout[0] for layout in layouts], pa.int32()),
        vin=build_list_array(
            vins,
            prev_txid=pa.array(
                [content[offset + 31 : offset - 1 : -1] for offset in inputs],
                pa.binary(),
            ),
            prev_index=read_integers(inputs, 32, "<u4"),
        ),
        vout=build_list_array(
            vouts,
            value=read_integers([output[0] for output in outputs], 0, "<i8"),
            script=pa.array(
                [content[start:end] for _, start, end in outputs], pa.binary()
            ),
        ),
    )
