"""Validation rules that a delivered block must pass before it is loaded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VALUE = 10**16 - 1
MAX_POSITION = 2**32 - 1

# Each predicate is true when a nested block violates the rule. Nulls trigger only the first rule.
VALIDATION_RULES = {
    "null_field": """
        arrival_id is null or sent_at is null or height is null or hash is null or size is null
        or txs is null
        or exists(txs, tx ->
            tx.txid is null or tx.size is null or tx.vin is null or tx.vout is null
            or exists(tx.vin, i -> i.prev_txid is null or i.prev_index is null)
            or exists(tx.vout, o ->
                o.value is null or o.addresses is null or exists(o.addresses, a -> a is null)))
    """,
    "no_transactions": "array_size(txs) = 0",
    "size_not_positive": "array_min(txs.size) <= 0",
    "out_of_range": f"""
        height < 0
        or exists(txs, tx ->
            exists(tx.vout, o -> o.value < 0 or o.value > {MAX_VALUE})
            or exists(tx.vin, i -> i.prev_index < 0 or i.prev_index > {MAX_POSITION}))
    """,
}


def get_violated_rules() -> Column:
    """Return an array with the names of the rules that a delivery violates."""
    violations_sql = ", ".join(
        f"if({predicate}, '{name}', null)"
        for name, predicate in VALIDATION_RULES.items()
    )
    return F.expr(f"array_compact(array({violations_sql}))")


def is_valid_delivery() -> Column:
    """Return whether a delivery passes every validation rule; never null."""
    has_violation = " or ".join(
        f"({predicate})" for predicate in VALIDATION_RULES.values()
    )
    return F.expr(f"not coalesce({has_violation}, true)")
