"""Match inputs to the outputs that they spend.

An *outpoint* identifies an output and is the join key: ``(tx_hash, index)`` on the output,
``(in_hash, in_index)`` on the input. Output rows containing nulls are excluded from matching.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach, broadcast_if_small
from chainloom.store.pruning import prune_by_keys
from chainloom.store.scratch import stage

OUTPOINT = ["tx_hash", "index"]
NAMED_OUTPOINT = ["in_hash", "in_index"]
IS_COMPLETE = "tx_hash is not null and address is not null and value is not null"


@dataclass(frozen=True)
class Increment:
    """A table split into ``old`` and ``new`` rows; ``new_rows`` bounds the new count, if known."""

    old: DataFrame
    new: DataFrame
    new_rows: int | None

    def probe(self) -> DataFrame:
        """Return the new rows, broadcast if small to avoid shuffling historical rows in a join."""
        return broadcast_if_small(self.new, self.new_rows)


def complete(outputs: DataFrame) -> DataFrame:
    """Return the output rows with non-null ``tx_hash``, ``address`` and ``value``."""
    return outputs.where(IS_COMPLETE)


def select_referenced_outpoints(inputs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select each input's outpoint under the output column names, plus extra SQL expressions."""
    return inputs.selectExpr("in_hash as tx_hash", "in_index as index", *extra_exprs)


def with_input_join_keys(outputs: DataFrame) -> DataFrame:
    """Rename the outpoint columns of ``outputs`` to match the input join keys."""
    return outputs.withColumnsRenamed(dict(zip(OUTPOINT, NAMED_OUTPOINT)))


def pairs(outputs: DataFrame, inputs: DataFrame, *input_exprs: str) -> DataFrame:
    """Derive ``spent`` under the bulk rules: join each output row to every input referencing it.

    ``input_exprs`` are SQL expressions over the input to add to each pair.
    """
    return complete(outputs).join(
        select_referenced_outpoints(inputs, *input_exprs), OUTPOINT
    )


def join_incremental_pairs(
    outputs: Increment, inputs: Increment, *input_exprs: str
) -> DataFrame:
    """Return the ``pairs`` where either side is new, with ``output_is_new`` and ``input_is_new``.

    Combined with the old pairs, these cover every pair exactly once, regardless of block arrival
    order. The new rows' hashes are pushed down to the scans of the old rows.
    """
    old_inputs = prune_by_keys(
        inputs.old, "in_hash", with_input_join_keys(outputs.new), outputs.new_rows
    )
    old_outputs = prune_by_keys(
        outputs.old, "tx_hash", select_referenced_outpoints(inputs.new), inputs.new_rows
    )
    pairs_by_flags = {
        (True, True): pairs(outputs.new, inputs.new, *input_exprs),
        (True, False): pairs(outputs.probe(), old_inputs, *input_exprs),
        (False, True): pairs(old_outputs, inputs.probe(), *input_exprs),
    }
    flagged_pairs = [
        df.selectExpr(
            "*", f"{output_is_new} as output_is_new", f"{input_is_new} as input_is_new"
        )
        for (output_is_new, input_is_new), df in pairs_by_flags.items()
    ]
    return union_by_name(*flagged_pairs)


def incomplete_matches(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return the referenced output rows excluded from ``spent`` by a null address or value."""
    incomplete = stage(outputs.where("address is null or value is null"))
    referenced = semi_join(
        select_referenced_outpoints(inputs),
        incomplete.frame.select(*OUTPOINT),
        incomplete.rows,
    )
    return semi_join(incomplete.frame, referenced.distinct(), incomplete.rows)


def get_min_per_outpoint(outputs: DataFrame) -> DataFrame:
    """Return the minimum ``(address, value)`` pair for each outpoint."""
    min_expr = F.expr("min(struct(address, value)) as lowest")
    return (
        complete(outputs).groupBy(*OUTPOINT).agg(min_expr).select(*OUTPOINT, "lowest.*")
    )


def derive_spent_by_input(
    outputs: DataFrame, inputs: DataFrame, join_fn: Callable = attach
) -> DataFrame:
    """Derive ``spent`` under the follow rules: the minimum (address, value) per matched input."""
    return join_fn(
        inputs, with_input_join_keys(get_min_per_outpoint(outputs)), *NAMED_OUTPOINT
    )


def get_affected_matches(outputs: Increment, inputs: Increment) -> DataFrame:
    """Return the minimum (address, value) for each outpoint in the new inputs or new outputs.

    ``revised`` flags outpoints where a duplicate txid added a row below the previous minimum.
    """
    affected = select_referenced_outpoints(inputs.new).union(
        outputs.new.select(*OUTPOINT)
    )
    row_counts = [outputs.new_rows, inputs.new_rows]
    max_keys = None if None in row_counts else sum(row_counts)
    old_outputs = semi_join(
        complete(prune_by_keys(outputs.old, "tx_hash", affected, max_keys)),
        affected,
        max_keys,
    )
    match_expr = "struct(address, cast(value as bigint) as value) as match"
    return (
        old_outputs.selectExpr(*OUTPOINT, match_expr, "true as old")
        .union(complete(outputs.new).selectExpr(*OUTPOINT, match_expr, "false"))
        .groupBy(*OUTPOINT)
        .agg(
            F.expr("min(match) as lowest"),
            F.expr("min(match) filter (where old) as before"),
        )
        .selectExpr(
            *OUTPOINT, "lowest.*", "coalesce(lowest < before, false) as revised"
        )
    )


def filter_pending_inputs(joined: DataFrame) -> DataFrame:
    """Filter inputs left-joined to outputs down to the unmatched ones that may match later.

    Null inputs are never pending, because no output can match their negative index.
    """
    return joined.where("address is null and in_index >= 0").drop("address", "value")


def spend_counts(inputs: DataFrame) -> DataFrame:
    """Count the input rows that reference each outpoint, as ``spends``."""
    return (
        select_referenced_outpoints(inputs)
        .groupBy(*OUTPOINT)
        .agg(F.expr("count(*) as spends"))
    )
