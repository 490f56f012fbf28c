"""Train a classifier to detect which output of a payment returns change to the sender.

There are no ground-truth labels, so they are inferred from wallet clustering: an output is change
if its address is co-spent with the sender's. The model is trained on payments with exactly one
such output and classifies the payments that have none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.wallets import find_wallet_roots, with_cluster_id
from chainloom.learning.models import (
    ModelStore,
    build_feature_vector,
    fit_random_forest,
    is_held_out,
    trailing_zeros,
    with_predictions,
)
from chainloom.operators.coins import aggregate_coins, spent_coins
from chainloom.operators.display import format_for_display
from chainloom.operators.skew import attach
from chainloom.operators.spends import OUTPOINT
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

# Labels are derived from addresses, so address features are excluded to avoid label leakage.
FEATURES = {
    "value": "value",
    "roundness": "roundness",
    "less_round_than_others": "most_round - roundness",
    "share_of_transaction": "try_divide(value, tx_value)",
    "is_largest": "value = largest",
    "relative_position": "try_divide(index, last_index)",
    "over_smallest_input": "try_divide(value, smallest_input)",
    "transaction_coins": "tx_coins",
    "transaction_inputs": "tx_inputs",
}


def candidates(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Build features for the coins of each transaction that spends a coin and creates at least two.

    ``returns`` flags a coin sent to the sender's wallet; ``tx_returns`` counts them per transaction.
    """
    spent = materialize(
        spent_coins(coins, inputs).select("spender", "address", "value")
    )
    roots = find_wallet_roots(spent)
    senders = spent.groupBy(F.expr("spender as tx_hash")).agg(
        F.expr("min(address) as address"),
        F.expr("min(value) as smallest_input"),
        F.expr("count(*) as tx_inputs"),
    )
    senders = (
        with_cluster_id(senders, roots)
        .drop("address")
        .withColumnRenamed("cluster_id", "sender")
    )
    outputs = materialize(
        attach(with_cluster_id(coins, roots), senders, "tx_hash").selectExpr(
            "* except (cluster_id, sender)",
            "cluster_id = sender as returns",
            f"{trailing_zeros('value')} as roundness",
        )
    )
    tx_stats = outputs.groupBy("tx_hash").agg(
        F.expr("count(*) as tx_coins"),
        F.expr("count_if(returns) as tx_returns"),
        F.expr("sum(value) as tx_value"),
        F.expr("max(value) as largest"),
        F.expr("max(roundness) as most_round"),
        F.expr("max(index) as last_index"),
    )
    return attach(outputs, tx_stats.where("tx_coins > 1"), "tx_hash").select(
        *OUTPOINT,
        "address",
        "value",
        "returns",
        "tx_returns",
        build_feature_vector(FEATURES),
    )


def predict_change_outputs(outputs: DataFrame, store: ModelStore) -> DataFrame:
    """Train on ``candidates`` rows and return their ``probability``, ``is_change`` and ``basis``."""
    is_train = (F.col("tx_returns") == 1) & ~is_held_out("tx_hash")
    examples = stage(
        outputs.withColumn("is_train", is_train), train=F.count_if("is_train")
    )
    if examples.measures["train"]:
        train = examples.frame.where("is_train").withColumn("target", F.col("returns"))
        model = fit_random_forest(
            train, examples.measures["train"], OUTPOINT, numTrees=16, maxDepth=7
        )
        saved_model = store.save(model, features=list(FEATURES))
        scored = with_predictions(saved_model, examples.frame).withColumn(
            "probability", F.expr("chances[1]")
        )
    else:
        scored = examples.frame.withColumn("probability", F.lit(0.5))
    passthrough_columns = [
        name for name in examples.frame.columns if name != "features"
    ]
    scored = materialize(scored.select(*passthrough_columns, "probability"))

    top_candidates = scored.groupBy("tx_hash").agg(
        F.expr("max_by(index, struct(probability, index)) pick")
    )
    eval_condition = "index = pick and tx_returns = 1 and not is_train"
    evaluated = stage(
        attach(scored, top_candidates, "tx_hash"),
        held_out_payments=F.expr(f"count_if({eval_condition})"),
        held_out_accuracy=F.expr(f"avg(if({eval_condition}, int(returns), null))"),
    )
    store.record(**evaluated.measures)
    return evaluated.frame.selectExpr(
        *OUTPOINT,
        "address",
        "value",
        "probability",
        "if(tx_returns > 0, returns, index = pick and probability > 0.5) as is_change",
        "if(tx_returns > 0, 'wallet', 'model') as basis",
    )


def detect_change_outputs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Classify each payment output as change or not, using wallet clusters or the model.

    The model and its accuracy on held-out payments are saved to the store at ``target``.
    """
    dataset = Dataset(spark, data_dir)
    outputs = candidates(aggregate_coins(dataset["outputs"]), dataset["inputs"])
    return format_for_display(
        predict_change_outputs(outputs, ModelStore.at(spark, target, "change-model"))
    )
