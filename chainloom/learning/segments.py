"""Cluster owners by receiving, spending and holding behaviour using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.learning.models import SEED, ModelStore, build_feature_vector
from chainloom.operators.coins import aggregate_coins, aggregate_holdings
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import stage

NUM_SEGMENTS = 8
FEATURE_COLUMNS = ("coins", "received", "spent_coins", "balance")
# Convergence tolerance for centroid movement, in standard deviations.
TOLERANCE = 0.01
# A smaller standard deviation is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def segment(
    owners: DataFrame, store: ModelStore, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each owner a ``segment`` from its standardized log ``FEATURE_COLUMNS``."""
    log_exprs = {name: f"log1p(greatest({name}, 0))" for name in FEATURE_COLUMNS}
    moments = {
        f"{name}_mean": F.expr(f"avg({expr})") for name, expr in log_exprs.items()
    }
    moments |= {
        f"{name}_deviation": F.expr(f"stddev_pop({expr})")
        for name, expr in log_exprs.items()
    }
    staged = stage(owners, **moments)
    if not staged.rows:
        return staged.frame.withColumn("segment", F.lit(0))

    def standardize(name: str) -> str:
        mean = staged.measures[f"{name}_mean"]
        stddev = staged.measures[f"{name}_deviation"]
        return (
            f"({log_exprs[name]} - {mean}D) / {stddev}D"
            if stddev > _MIN_STDDEV
            else "0"
        )

    features = build_feature_vector(
        {name: standardize(name) for name in FEATURE_COLUMNS}
    )
    features_df = staged.frame.select("*", features)
    model = KMeans(
        k=num_segments, seed=SEED, tol=TOLERANCE, predictionCol="segment"
    ).fit(features_df)
    return (
        store.save(model, scaling=staged.measures)
        .transform(features_df)
        .drop("features")
    )


def segment_addresses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster owners into eight segments and save the scaling and centroids to ``target``."""
    data = Dataset(spark, data_dir)
    owners = aggregate_holdings(aggregate_coins(data["outputs"]), data["inputs"])
    return segment(owners, ModelStore.at(spark, target, "segment-model"))
