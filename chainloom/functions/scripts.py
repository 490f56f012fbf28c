"""Classify output scripts and extract the public keys and hashes that they pay to."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions.addresses import encode_addresses

# Regexes for the standard output scripts, matched against the whole script in upper-case hex.
_PUBKEY_PATTERN = "(?:21.{66}|41.{130})"
_OP_N_PATTERN = "(?:5[1-9A-F]|60)"
SCRIPT_PATTERNS = {
    "p2pkh": "76A914.{40}88AC",
    "p2sh": "A914.{40}87",
    "p2pk": f"{_PUBKEY_PATTERN}AC",
    "multisig": f"{_OP_N_PATTERN}{_PUBKEY_PATTERN}{{1,16}}{_OP_N_PATTERN}AE",
    "witness_v0": "00(?:14.{40}|20.{64})",
    "witness_later": f"{_OP_N_PATTERN}.{{6,82}}",
}
NO_KIND = "none"

# Opcodes OP_1 to OP_16 are encoded as this base value plus N.
_OP_N_BASE = 0x50


def _byte_at(script_col: str, position: int) -> str:
    return f"cast(conv(hex(substring({script_col}, {position}, 1)), 16, 10) as int)"


def _extract_multisig_keys(script_col: str) -> str:
    pushes = f"regexp_extract_all(hex(substring({script_col}, 2, length({script_col}) - 3)), '{_PUBKEY_PATTERN}', 0)"
    return f"transform({pushes}, push -> unhex(substring(push, 3)))"


def script_kind(script_col: str) -> Column:
    """Return the ``SCRIPT_PATTERNS`` key that matches a binary script, or ``NO_KIND``."""
    size_checks = {
        "multisig": f"""{_byte_at(script_col, 1)} <= {_byte_at(script_col, -2)}
            and {_byte_at(script_col, -2)} - {_OP_N_BASE} = size({_extract_multisig_keys(script_col)})""",
        "witness_later": f"{_byte_at(script_col, 2)} = length({script_col}) - 2",
    }
    cases = " ".join(
        f"when hex({script_col}) rlike '^{pattern}$' and {size_checks.get(kind, 'true')} then '{kind}'"
        for kind, pattern in SCRIPT_PATTERNS.items()
    )
    return F.expr(f"case {cases} else '{NO_KIND}' end")


def extract_script_addresses(script_col: str, kind_col: str) -> Column:
    """Extract the addresses that a script pays, in order, using the kind in ``kind_col``."""
    payloads = F.expr(f"""
        case {kind_col}
            when 'p2pkh' then array(substring({script_col}, 4, 20))
            when 'p2sh' then array(substring({script_col}, 3, 20))
            when 'p2pk' then array(substring({script_col}, 2, length({script_col}) - 2))
            when 'multisig' then {_extract_multisig_keys(script_col)}
            when '{NO_KIND}' then array()
            else array(substring({script_col}, 3))
        end""")
    version_sql = f"{_byte_at(script_col, 1)} - {_OP_N_BASE}"
    witness_version = F.expr(f"if({kind_col} = 'witness_later', {version_sql}, 0)")
    return encode_addresses(kind_col, witness_version, payloads)
