"""Train a classifier on labelled addresses to predict the holder type of every address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.learning.models import (
    ModelStore,
    build_feature_vector,
    fit_random_forest,
    is_held_out,
    trailing_zeros,
    with_predictions,
)
from chainloom.operators import spends
from chainloom.operators.skew import attach
from chainloom.operators.spends import OUTPOINT
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize

# Aggregates over an address's output rows, joined to the transactions that created (``maker``)
# and spent (``spender``) each one.
FEATURES = {
    "receipts": "count(*)",
    "typical_value": "avg(log1p(greatest(value, 0)))",
    "value_range": "log1p(max(value) - min(value))",
    "roundness": f"avg({trailing_zeros('value')})",
    "position": "avg(log1p(greatest(index, 0)))",
    "mined_share": "avg(int(maker.coinbase))",
    "maker_inputs": "avg(log1p(maker.ins))",
    "maker_outputs": "avg(log1p(maker.outs))",
    "most_maker_outputs": "max(maker.outs)",
    "spent_share": "count(spender) / count(*)",
    "spender_inputs": "avg(log1p(spender.ins))",
    "spender_outputs": "avg(log1p(spender.outs))",
    "holding_time": "avg(log1p(spender.height - maker.height))",
    "lifetime": "max(maker.height) - min(maker.height)",
}


def build_address_features(
    transactions: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Build the ``features`` vector for every address that has an output row."""
    tx_stats = transactions.groupBy(F.expr("hash as tx_hash")).agg(F.expr("""struct(
            min(block_id) as height, max(ins) as ins, max(outs) as outs, any(coinbase) as coinbase
        ) as maker"""))
    spenders = (
        spends.select_referenced_outpoints(attach(inputs, tx_stats, "tx_hash"), "maker")
        .groupBy(*OUTPOINT)
        .agg(F.expr("min(maker) as spender"))
    )
    return (
        outputs.where("address is not null")
        .transform(attach, tx_stats, "tx_hash", how="left")
        .transform(attach, spenders, *OUTPOINT, how="left")
        .groupBy("address")
        .agg(build_feature_vector(FEATURES))
    )


def with_label(addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each address's ``label`` (null if missing or conflicting) and its dataset ``split``."""
    unique_label = F.expr("if(min(label) = max(label), min(label), null) as label")
    resolved_labels = labels.groupBy("address").agg(unique_label)
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(is_held_out("address"), "test")
        .otherwise("train")
    )
    return addresses.join(resolved_labels, "address", "left").withColumn("split", split)


def train_and_classify(examples: DataFrame, store: ModelStore) -> DataFrame:
    """Train on the train split, save the model, and score every address with the saved model."""
    passthrough_columns = ["address", "label", "split"]
    train = examples.where("split = 'train'")
    label_counts = dict(
        train.groupBy("label").count().orderBy(F.desc("count"), "label").collect()
    )
    if not label_counts:
        null_prediction_exprs = [
            "string(null) as predicted",
            "double(null) as confidence",
        ]
        return examples.selectExpr(*passthrough_columns, *null_prediction_exprs)
    labels = F.lit(list(label_counts))
    indexed_train = train.withColumn(
        "target", F.array_position(labels, F.col("label")) - 1
    )
    model = fit_random_forest(
        indexed_train,
        sum(label_counts.values()),
        ["address"],
        classes=len(label_counts),
        numTrees=30,
        maxDepth=8,
    )
    saved_model = store.save(model, labels=list(label_counts), features=list(FEATURES))
    return with_predictions(saved_model, examples).select(
        *passthrough_columns,
        F.get(labels, F.col("prediction").cast("int")).alias("predicted"),
        F.array_max("chances").alias("confidence"),
    )


def accuracy_by_label(scored: DataFrame) -> DataFrame:
    """Return the address count and prediction accuracy per label on the test split."""
    return (
        scored.where("split = 'test'")
        .groupBy("label")
        .agg(
            F.expr("count(*) as addresses"),
            F.expr("avg(int(predicted <=> label)) as accuracy"),
        )
    )


def classify_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each address's holder type from its receiving and spending patterns.

    The model and the ``accuracy_by_label`` table are saved to the store at ``target``.
    """
    dataset = Dataset(spark, data_dir)
    store = ModelStore.at(spark, target, "holder-model")
    address_features = build_address_features(
        dataset["trxs"], dataset["outputs"], dataset["inputs"]
    )
    scored = train_and_classify(
        materialize(with_label(address_features, dataset["labels"])), store
    )
    store.publish("accuracy_by_label", accuracy_by_label(scored))
    return scored
