"""Shared ML utilities: model persistence, train/test splits and reproducible training."""

import logging
import math
from collections.abc import Mapping
from typing import Any, TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.store.files import ManagedFolder
from chainloom.store.scratch import new_work_folder
from chainloom.store.tables import TableStore

log = logging.getLogger(__name__)

M = TypeVar("M", bound=Model)

SEED = 17
TRAINING_ROWS_PER_TASK = 20_000
MAX_TRAINING_TASKS = 20_000


class ModelStore(TableStore):
    """A table store that also persists the current model, with its metadata as store properties."""

    @classmethod
    def at(cls, spark: SparkSession, target: str | None, purpose: str) -> "ModelStore":
        """Open the store at ``target``, or create one in the shared folder if no target is given."""
        return cls(spark, target or new_work_folder(spark, purpose))

    def save(self, model: M, **metadata: Any) -> M:
        """Save ``model`` as the current model and return a copy reloaded from storage."""
        folder = ManagedFolder(self.spark, self.path, "model")
        model.save(folder.path)
        self.record(model=folder.name, **metadata)
        return self.load(type(model))

    def load(self, model_class: type[M]) -> M:
        return model_class.load(f"{self.path}/{self.snapshot().properties['model']}")

    def record(self, **metadata: Any) -> None:
        """Log and persist model metadata, such as fitted parameters and test metrics."""
        log.info("%s: %s", self.path, metadata)
        with self.transaction() as transaction:
            transaction.properties.update(metadata)


def is_held_out(key: str) -> Column:
    """Flag a deterministic 25% holdout: keys whose SHA-256 starts with a byte below 64."""
    return F.sha2(key, 256) < "40"


def last_training_height(tip: int | None) -> Column:
    """Return the time-series training cutoff at 80% of the chain height; null for an empty chain."""
    return F.lit(None if tip is None else 4 * tip // 5).cast("long")


def trailing_zeros(amount: str) -> str:
    """Return a SQL expression that counts the trailing zeros of an amount.

    Payments tend to be round amounts, while change usually is not.
    """
    return (
        f"length(string({amount})) - length(trim(trailing '0' from string({amount})))"
    )


def build_feature_vector(features: Mapping[str, str]) -> Column:
    """Build the ``features`` vector column from named SQL expressions, replacing nulls with -1.

    Casting to single precision masks floating-point differences in sums caused by row order.
    """
    features_sql = ", ".join(
        f"coalesce(float({feature}), -1F)" for feature in features.values()
    )
    return array_to_vector(F.expr(f"array({features_sql})")).alias("features")


def fit_random_forest(
    examples: DataFrame,
    row_count: int,
    key: list[str],
    classes: int = 2,
    **hyperparams: int,
) -> RandomForestClassificationModel:
    """Train a random forest on all ``row_count`` examples, which have ``features`` and ``target``.

    Sampling depends on row position, so the examples are partitioned and sorted by their unique
    ``key``. The same examples then produce the same model, regardless of other rows in the tables.
    """
    num_partitions = min(
        math.ceil(row_count / TRAINING_ROWS_PER_TASK), MAX_TRAINING_TASKS
    )
    sorted_examples = examples.repartition(num_partitions, *key).sortWithinPartitions(
        *key
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(classes, 2)}}
    target = F.col("target").cast("double").alias("target", metadata=label_metadata)
    classifier = RandomForestClassifier(
        labelCol="target",
        probabilityCol="votes",
        rawPredictionCol="",
        seed=SEED,
        **hyperparams,
    )
    return classifier.fit(sorted_examples.select("features", target))


def with_predictions(
    model: RandomForestClassificationModel, df: DataFrame
) -> DataFrame:
    """Add the most likely class as ``prediction`` and the class probability array as ``chances``."""
    return model.transform(df).withColumn("chances", vector_to_array("votes"))
