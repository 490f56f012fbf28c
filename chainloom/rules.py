"""The two rule sets for transforming blocks into table rows."""

from enum import StrEnum


class Rules(StrEnum):
    """How a ledger records inputs, coinbases, sizes and spends. Each ledger uses one rule set.

    ``BULK`` drops null inputs, treats a transaction with no other inputs as a coinbase and records
    every size as 1. ``spent`` contains each output row once per input that references it.

    ``FOLLOW`` keeps null inputs, treats a block's first transaction as its coinbase and records
    actual sizes. ``spent`` has one row per matched input, with the minimum address of its output.
    """

    BULK = "bulk"
    FOLLOW = "follow"
