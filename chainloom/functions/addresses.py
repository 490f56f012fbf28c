"""Address encoding. Uses an Arrow UDF because Spark has no Base58, Bech32 or RIPEMD-160."""

import hashlib
import sys
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Base58Check alphabet and the version bytes of key-hash and script-hash addresses.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
KEY_HASH_VERSION = b"\x00"
SCRIPT_HASH_VERSION = b"\x05"

# The prefix, alphabet, checksum generator and final constants of BIP 173 and BIP 350.
BECH32_PREFIX = "bc"
BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
BECH32_CONSTANT = 1
BECH32M_CONSTANT = 0x2BC830A3


def _digits_to_strings(digits: np.ndarray, alphabet: str) -> list[str]:
    """Convert each row of digits to a string using ``alphabet``."""
    chars = np.array(list(alphabet))[np.ascontiguousarray(digits)]
    return chars.view(f"U{digits.shape[1]}").ravel().tolist()


def _encode_base58check(version: bytes, hashes: list[bytes]) -> list[str]:
    payloads = [version + digest for digest in hashes]
    raw_addresses = [
        payload + sha256(sha256(payload).digest()).digest()[:4] for payload in payloads
    ]
    # Treat each 25-byte address as a big integer: seven 32-bit limbs, or 35 Base58 digits.
    padded = b"".join(raw.rjust(28, b"\x00") for raw in raw_addresses)
    limbs = np.frombuffer(padded, ">u4").reshape(-1, 7).T.astype(np.uint64, order="C")
    digits = []
    for _ in range(35):
        remainder = 0
        for limb in limbs:
            limb[:], remainder = np.divmod(remainder << 32 | limb, 58)
        digits.insert(0, remainder)
    zero_char = BASE58_ALPHABET[0]
    encoded = _digits_to_strings(np.column_stack(digits), BASE58_ALPHABET)
    leading_zeros = [len(raw) - len(raw.lstrip(b"\x00")) for raw in raw_addresses]
    return [
        zero_char * count + text.lstrip(zero_char)
        for count, text in zip(leading_zeros, encoded)
    ]


def _encode_bech32(version: int, programs: list[bytes]) -> list[str]:
    count = len(programs)
    bits = np.unpackbits(
        np.frombuffer(b"".join(programs), np.uint8).reshape(count, -1), axis=1
    )
    bit_groups = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 5)]).reshape(count, -1, 5)
    digits = [np.full(count, version), *(bit_groups @ [16, 8, 4, 2, 1]).T]

    # Lookup table of XOR feedback terms, indexed by the five bits shifted out of the checksum.
    feedback = np.zeros(1, int)
    for term in BECH32_GENERATOR:
        feedback = np.append(feedback, feedback ^ term)
    prefix = np.array(list(BECH32_PREFIX.encode()))
    checksum = np.ones(count, int)
    for digit in [*prefix >> 5, 0, *prefix & 31, *digits, *[0] * 6]:
        checksum = ((checksum & 0x1FFFFFF) << 5 | digit) ^ feedback[checksum >> 25]
    checksum ^= BECH32M_CONSTANT if version else BECH32_CONSTANT
    digits += [checksum >> shift & 31 for shift in range(25, -1, -5)]
    return [
        f"{BECH32_PREFIX}1{text}"
        for text in _digits_to_strings(np.column_stack(digits), BECH32_ALPHABET)
    ]


def _encode_address_batch(
    kind: str, witness_version: int, payloads: list[bytes]
) -> list[str]:
    if kind.startswith("witness"):
        return _encode_bech32(witness_version, payloads)
    if kind == "p2sh":
        return _encode_base58check(SCRIPT_HASH_VERSION, payloads)
    if kind != "p2pkh":
        payloads = [
            hashlib.new("ripemd160", sha256(key).digest()).digest() for key in payloads
        ]
    return _encode_base58check(KEY_HASH_VERSION, payloads)


@F.arrow_udf(ArrayType(StringType()))
def encode_addresses(
    kinds: pa.Array, witness_versions: pa.Array, payloads: pa.Array
) -> pa.Array:
    """Encode each public key, hash or witness program as an address for its script kind.

    Payloads are deduplicated and batched by kind, witness version and length for vectorised
    encoding with NumPy.
    """
    columns = (kinds, witness_versions, payloads)
    rows = list(
        zip(*[column.to_numpy(zero_copy_only=False).tolist() for column in columns])
    )
    batches: dict[tuple, dict[bytes, str]] = defaultdict(dict)
    for kind, version, row_payloads in rows:
        for payload in row_payloads:
            batches[kind, version, len(payload)][payload] = ""
    for (kind, version, _), batch in batches.items():
        batch.update(
            zip(list(batch), _encode_address_batch(kind, version, list(batch)))
        )
    addresses = [
        [batches[kind, version, len(payload)][payload] for payload in row_payloads]
        for kind, version, row_payloads in rows
    ]
    return pa.array(addresses, pa.list_(pa.string()))
