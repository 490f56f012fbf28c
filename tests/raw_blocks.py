"""Serialize synthetic blocks with known contents for decoder tests."""

import hashlib
from dataclasses import dataclass

from chainloom.functions.hashes import NULL_HASH

NULL_OUTPOINT = (NULL_HASH, 2**32 - 1)


def double_sha256(content: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(content).digest()).digest()[::-1]


def number(value: int, width: int) -> bytes:
    return value.to_bytes(width, "little")


def count(value: int) -> bytes:
    if value < 0xFD:
        return bytes([value])
    return b"\xfd" + number(value, 2) if value < 2**16 else b"\xfe" + number(value, 4)


def serialize_vector(items: list[bytes]) -> bytes:
    return count(len(items)) + b"".join(items)


def sized(content: bytes) -> bytes:
    return count(len(content)) + content


def record(payload: bytes) -> bytes:
    return bytes.fromhex("F9BEB4D9") + number(len(payload), 4) + payload


@dataclass
class RawTx:
    spends: list[tuple[bytes, int]]
    pays: list[tuple[int, bytes]]
    witness: list[bytes] | None = None
    signature: bytes = b""

    def serialized(self, with_witness: bool = True) -> bytes:
        input_suffix = sized(self.signature) + bytes(4)
        body = serialize_vector(
            [
                txid[::-1] + number(index, 4) + input_suffix
                for txid, index in self.spends
            ]
        )
        body += serialize_vector(
            [number(value, 8) + sized(script) for value, script in self.pays]
        )
        if with_witness and self.witness is not None:
            body = (
                b"\x00\x01"
                + body
                + serialize_vector([*map(sized, self.witness)]) * len(self.spends)
            )
        return number(2, 4) + body + bytes(4)

    @property
    def txid(self) -> bytes:
        return double_sha256(self.serialized(with_witness=False))


@dataclass
class RawBlock:
    prev_hash: bytes
    txs: list[RawTx]
    time: int = 0

    @property
    def header(self) -> bytes:
        return (
            number(1, 4)
            + self.prev_hash[::-1]
            + bytes(32)
            + number(self.time, 4)
            + bytes(8)
        )

    @property
    def hash(self) -> bytes:
        return double_sha256(self.header)

    def serialized(self) -> bytes:
        return self.header + serialize_vector([tx.serialized() for tx in self.txs])


def build_branch(
    parent_hash: bytes, length: int, name: str, script: bytes = b""
) -> list[RawBlock]:
    """Build a chain of blocks extending ``parent_hash``, each with a unique coinbase."""
    blocks = []
    for position in range(length):
        coinbase = RawTx(
            [NULL_OUTPOINT], [(50, script)], signature=f"{name}{position}".encode()
        )
        blocks.append(
            RawBlock(parent_hash, [coinbase], int.from_bytes(coinbase.txid[:4]))
        )
        parent_hash = blocks[-1].hash
    return blocks


def serialize_block_file(*blocks: RawBlock) -> bytes:
    return b"".join(record(block.serialized()) for block in blocks)
