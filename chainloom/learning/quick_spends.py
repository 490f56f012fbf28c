"""Predict whether a new coin will be spent within a few blocks."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.learning.models import (
    ModelStore,
    build_feature_vector,
    fit_random_forest,
    last_training_height,
    trailing_zeros,
    with_predictions,
)
from chainloom.operators.coins import aggregate_coins, with_coin_lifespans
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach, running_totals, with_height_span
from chainloom.operators.spends import OUTPOINT
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

QUICK_SPEND_BLOCKS = 6

# To avoid data leakage, features use only the coin's own transaction or earlier blocks.
FEATURES = {
    "value": "value",
    "roundness": trailing_zeros("value"),
    "position": "index",
    "share_of_transaction": "try_divide(value, tx_value)",
    "transaction_value": "tx_value",
    "transaction_coins": "tx_coins",
    "transaction_inputs": "tx_inputs",
    "roundest_in_transaction": "tx_roundness",
    "owner_coins": "coins_before",
    "owner_spent_share": "try_divide(spends_before, coins_before)",
    "owner_quick_share": "try_divide(quick_before, coins_before)",
}


def compute_owner_history(coin_lifespans: DataFrame) -> DataFrame:
    """Count coins, spends and quick spends in earlier blocks, per owner and creation height."""
    creations = coin_lifespans.selectExpr("address", "born as height")
    spends = coin_lifespans.selectExpr("address", "spent_at as height", "quick")
    events = union_by_name(creations, spends.where("height is not null"))
    counts = events.groupBy("address", "height").agg(
        F.expr("count_if(quick is null) as coins"),
        F.expr("count(quick) as spends"),
        F.expr("count_if(quick) as quick"),
    )
    names = ("coins", "spends", "quick")
    totals = {f"all_{name}": name for name in names}
    return (
        running_totals(with_height_span(counts), ["address"], ["height"], **totals)
        .where("coins > 0")
        .selectExpr(
            "address",
            "height as born",
            *[f"all_{n} - {n} as {n}_before" for n in names],
        )
    )


def build_examples(trxs: DataFrame, outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Build one example per coin with its ``height``, ``features`` and ``quick`` label."""
    is_quick = F.expr(f"coalesce(spent_at - born <= {QUICK_SPEND_BLOCKS}, false)")
    coins = materialize(
        with_coin_lifespans(aggregate_coins(outputs), inputs, trxs).withColumn(
            "quick", is_quick
        )
    )
    tx_records = union_by_name(
        coins.select("tx_hash", "value"),
        trxs.selectExpr("hash as tx_hash", "ins", "block_id"),
    )
    tx_features = tx_records.groupBy("tx_hash").agg(
        F.expr("sum(value) as tx_value"),
        F.expr("count(value) as tx_coins"),
        F.expr(f"max({trailing_zeros('value')}) as tx_roundness"),
        F.expr(
            "min(if(block_id is null, null, struct(block_id, ins))).ins as tx_inputs"
        ),
    )
    return (
        coins.transform(attach, tx_features, "tx_hash")
        .transform(attach, compute_owner_history(coins), "address", "born")
        .select(
            *OUTPOINT, F.expr("born as height"), "quick", build_feature_vector(FEATURES)
        )
    )


def predict(examples: DataFrame, tip: int | None, store: ModelStore) -> DataFrame:
    """Train on older rows from ``build_examples`` and predict a ``probability`` for newer ones.

    The last few blocks of each split are excluded because their labels are not fully observed.
    """
    tip_height = F.lit(tip).cast("long")
    cutoff = last_training_height(tip)
    height = F.col("height")
    split = stage(
        examples.withColumn("is_train", height <= cutoff - QUICK_SPEND_BLOCKS),
        train=F.expr("count_if(is_train)"),
    )
    test = split.frame.where(
        (height > cutoff) & (height <= tip_height - QUICK_SPEND_BLOCKS)
    )
    if split.measures["train"]:
        train = split.frame.where("is_train").withColumn("target", F.col("quick"))
        model = fit_random_forest(
            train, split.measures["train"], OUTPOINT, numTrees=16, maxDepth=7
        )
        saved_model = store.save(model, features=list(FEATURES))
        test = with_predictions(saved_model, test).withColumn(
            "probability", F.expr("chances[1]")
        )
    else:
        test = test.withColumn("probability", F.lit(0.5))

    predictions = test.select(*OUTPOINT, "height", "quick", "probability")
    scored = stage(predictions, quick=F.count_if("quick"))
    if 0 < scored.measures["quick"] < scored.rows:
        eval_df = scored.frame.selectExpr(
            "probability as rawPrediction", "double(quick) as label"
        )
        store.record(area_under_roc=BinaryClassificationEvaluator().evaluate(eval_df))
    return scored.frame


def predict_quick_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the quick-spend probability of coins created in the latest 20% of the chain.

    The model and its ROC AUC are saved to the store at ``target``.
    """
    data = Dataset(spark, data_dir)
    store = ModelStore.at(spark, target, "quick-spend-model")
    examples = build_examples(data["trxs"], data["outputs"], data["inputs"])
    return format_for_display(predict(examples, data.highest_block(), store))
