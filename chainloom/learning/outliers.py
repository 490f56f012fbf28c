"""Score transactions as outliers based on their input/output counts and amounts."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.learning.models import ModelStore
from chainloom.operators.coins import aggregate_coins
from chainloom.operators.display import format_for_display
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import stage

FEATURE_COLUMNS = ("ins", "outs", "total", "smallest")
# 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47
# Smaller eigenvalues are floating-point noise from a singular covariance matrix.
_MIN_VARIANCE = 1e-12


def build_transaction_features(trxs: DataFrame, coins: DataFrame) -> DataFrame:
    """Return log-transformed ``FEATURE_COLUMNS`` for each stored transaction that has a coin."""
    io_counts = trxs.groupBy(F.expr("hash as tx_hash")).agg(
        F.expr("max(ins) as ins"), F.expr("max(outs) as outs")
    )
    amounts = coins.groupBy("tx_hash").agg(
        F.expr("sum(value) as total"), F.expr("min(value) as smallest")
    )
    log_exprs = [f"log1p(greatest({name}, 0)) as {name}" for name in FEATURE_COLUMNS]
    return io_counts.join(amounts, "tx_hash").selectExpr("tx_hash", *log_exprs)


def compute_mahalanobis_scores(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Return each row's squared Mahalanobis distance as ``score``, with an ``outlier`` flag."""
    pairs = list(combinations_with_replacement(sorted(FEATURE_COLUMNS), 2))
    moments = {name: F.avg(name) for name in FEATURE_COLUMNS}
    moments |= {f"{a}_{b}": F.covar_pop(a, b) for a, b in pairs}
    staged = stage(features_df, **moments)
    stats = {name: value or 0.0 for name, value in staged.measures.items()}
    mean = [stats[name] for name in FEATURE_COLUMNS]
    covariance = [
        [stats["_".join(sorted([a, b]))] for b in FEATURE_COLUMNS]
        for a in FEATURE_COLUMNS
    ]
    store.record(figures=FEATURE_COLUMNS, mean=mean, covariance=covariance)

    # Summing over the principal axes with nonzero variance applies the pseudo-inverse.
    variances, axes = np.linalg.eigh(covariance)
    terms = ["0D"]
    for variance, axis in zip(variances, axes.T):
        if variance > _MIN_VARIANCE:
            projection = " + ".join(
                f"{w}D * ({x} - {m}D)" for w, x, m in zip(axis, FEATURE_COLUMNS, mean)
            )
            terms.append(f"pow({projection}, 2) / {variance}D")
    scored = staged.frame.selectExpr("tx_hash", f"{' + '.join(terms)} as score")
    return scored.withColumn("outlier", F.col("score") > OUTLIER_THRESHOLD)


def unusual_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score every transaction and save the fitted mean and covariance to ``target``."""
    data = Dataset(spark, data_dir)
    features_df = build_transaction_features(
        data["trxs"], aggregate_coins(data["outputs"])
    )
    return format_for_display(
        compute_mahalanobis_scores(
            features_df, ModelStore.at(spark, target, "outlier-model")
        )
    )
