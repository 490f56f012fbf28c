"""Cross-table integrity checks, since the loaded tables have no foreign key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.hashes import NULL_HASH
from chainloom.operators import spends
from chainloom.operators.coins import with_height
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach, running_totals, with_range_span
from chainloom.operators.spends import NAMED_OUTPOINT, OUTPOINT
from chainloom.plans.workspace import publish_result
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import stage

# Issue name -> (failure condition, expected value, actual value), evaluated per transaction hash.
AUDIT_CHECKS = {
    "repeated_txid": ("trxs_rows > 1", "1", "trxs_rows"),
    "input_count": ("ins != input_positions", "ins", "input_positions"),
    "output_count": ("outs != output_positions", "outs", "output_positions"),
    "no_block": ("trxs_rows > 0 and not in_block", "1", "0"),
    "no_transaction": ("trxs_rows = 0", "1", "0"),
}


def find_double_spends(inputs: DataFrame, trxs: DataFrame) -> DataFrame:
    """Find transactions that spend the same output, ranked by height within each outpoint."""
    spend_refs = _exclude_coinbase_inputs(inputs).select(*NAMED_OUTPOINT, "tx_hash")
    is_double_spent = F.expr("min(tx_hash) != max(tx_hash) as contested")
    outpoints = spend_refs.groupBy(*NAMED_OUTPOINT).agg(is_double_spent)
    double_spent = stage(outpoints.where("contested").drop("contested"))
    conflicts = stage(
        semi_join(spend_refs, double_spent.frame, double_spent.rows).distinct()
    )
    counts = conflicts.frame.groupBy(*NAMED_OUTPOINT).agg(
        F.expr("count(*) as spenders")
    )
    conflicting_trxs = semi_join(
        trxs, conflicts.frame.selectExpr("tx_hash as hash"), conflicts.rows
    )
    spenders = with_height(
        attach(conflicts.frame, counts, *NAMED_OUTPOINT), conflicting_trxs, how="left"
    )
    order_by = [F.asc_nulls_last("height"), "tx_hash"]
    spans = with_range_span(
        spenders.withColumn("one", F.lit(1)), *NAMED_OUTPOINT, *order_by
    )
    return running_totals(
        spans.frame, NAMED_OUTPOINT, order_by, place="one"
    ).selectExpr(
        *NAMED_OUTPOINT,
        "tx_hash",
        "height",
        "spenders",
        "cast(place as int) as spend_order",
    )


def find_unmatched_inputs(
    inputs: DataFrame, outputs: DataFrame, trxs: DataFrame
) -> DataFrame:
    """Return the distinct inputs that match no complete output row, each with a ``reason``."""
    outpoints = outputs.groupBy(*OUTPOINT).agg(
        F.expr(f"any({spends.IS_COMPLETE}) as matched")
    )
    unmatched = (
        attach(
            _exclude_coinbase_inputs(inputs),
            spends.with_input_join_keys(outpoints),
            *NAMED_OUTPOINT,
            how="left",
        )
        .where("matched is not true")
        .distinct()
    )
    funding_trxs = trxs.groupBy(F.expr("hash as in_hash")).agg(
        F.expr("max(outs) as outs")
    )
    return attach(unmatched, funding_trxs, "in_hash", how="left").selectExpr(
        *inputs.columns,
        """case when outs is null then 'unknown_transaction'
                when in_index < 0 or in_index >= outs then 'no_such_output'
                when not matched then 'incomplete_row'
                else 'no_address' end as reason""",
    )


def findings(
    blocks: DataFrame, trxs: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return one row per transaction hash and failed check in ``AUDIT_CHECKS``."""
    flagged_trxs = trxs.join(
        blocks.selectExpr("id as block_id", "true as in_block"), "block_id", "left"
    )
    positions = union_by_name(
        inputs.selectExpr("tx_hash", "index as input_position"),
        outputs.where("tx_hash is not null").selectExpr(
            "tx_hash", "index as output_position"
        ),
    )
    combined = union_by_name(
        flagged_trxs.selectExpr("hash as tx_hash", "ins", "outs", "in_block"),
        positions.distinct(),
        blocks.selectExpr("coinbase as tx_hash"),
    )
    tx_stats = combined.groupBy("tx_hash").agg(
        F.expr("count(ins) as trxs_rows"),
        F.expr("max(ins) as ins"),
        F.expr("max(outs) as outs"),
        F.expr("count(in_block) > 0 as in_block"),
        F.expr("count(input_position) as input_positions"),
        F.expr("count(output_position) as output_positions"),
    )
    issues_sql = ", ".join(f"""if({condition},
               struct('{name}' as issue, bigint({expected}) as expected, bigint({actual}) as found),
               null)""" for name, (condition, expected, actual) in AUDIT_CHECKS.items())
    return tx_stats.selectExpr("tx_hash", f"inline(array_compact(array({issues_sql})))")


def _exclude_coinbase_inputs(inputs: DataFrame) -> DataFrame:
    return inputs.where(F.col("in_hash") != NULL_HASH)


def double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report double-spent outputs, a sign of stale blocks left in the tables after a reorg."""
    data = Dataset(spark, data_dir)
    return format_for_display(find_double_spends(data["inputs"], data["trxs"]))


def unresolved_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inputs that produce no row in the ``spent`` table, with the reason for each."""
    data = Dataset(spark, data_dir)
    return format_for_display(
        find_unmatched_inputs(data["inputs"], data["outputs"], data["trxs"])
    )


def reconcile_store(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Audit the four loaded tables against each other and write the findings as a table."""
    data = Dataset(spark, data_dir)
    audit_findings = findings(
        data["blocks"], data["trxs"], data["outputs"], data["inputs"]
    )
    return format_for_display(publish_result("findings", audit_findings, target))
