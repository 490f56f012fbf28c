"""Content hashes and their two representations: bytes in display order and hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_HASH = bytes(32)
HEX_HASH_PATTERN = r"\A[0-9a-fA-F]{64}\z"


def double_sha256(content: Column | str) -> Column:
    """Compute the double SHA-256 digest that identifies a block header or transaction."""
    return F.unhex(F.sha2(F.unhex(F.sha2(content, 256)), 256))


def reverse_bytes(content: Column | str) -> Column:
    """Convert between block file byte order and display order.

    ``reverse`` reads binary as UTF-8, so the bytes are round-tripped through a single-byte charset.
    """
    return F.encode(F.reverse(F.decode(content, "ISO-8859-1")), "ISO-8859-1")


def decode_little_endian(content: Column | str) -> Column:
    """Decode up to seven little-endian bytes as an unsigned integer."""
    return F.conv(F.hex(reverse_bytes(content)), 16, 10).cast("long")


def parse_hash(hex_hash: Column) -> Column:
    """Parse exactly 64 hex digits (case-insensitive) to bytes; return null for other input."""
    return F.when(hex_hash.rlike(HEX_HASH_PATTERN), F.unhex(hex_hash))
