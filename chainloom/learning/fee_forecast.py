"""Forecast each block's median fee rate from the preceding blocks."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.analytics.fees import compute_transaction_values
from chainloom.functions.heights import BLOCKS_PER_PERIOD
from chainloom.learning.models import (
    ModelStore,
    build_feature_vector,
    last_training_height,
)
from chainloom.operators.skew import HEIGHT_SPAN_BITS, exact_median
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

# Window sizes, in blocks, for the rolling means of the log rate used as features.
LOOKBACKS = (1, 3, 6, 24, 72, BLOCKS_PER_PERIOD)
RIDGE_PENALTY = 0.001
# Cap the predicted log rate to keep forecasts finite; e^44 exceeds any fee that fits in 64 bits.
_MAX_LEVEL = 44


def compute_median_fee_rates(tx_values: DataFrame) -> DataFrame:
    """Aggregate ``compute_transaction_values`` rows to a median fee rate, ``actual``, per height."""
    fee_rates = tx_values.select("height", "fee_rate").dropna()
    return exact_median(materialize(fee_rates), "height", "fee_rate").toDF(
        "height", "actual"
    )


def with_rolling_means(rates: DataFrame) -> DataFrame:
    """Add the log rate as ``level``, and its rolling means ``mean_<n>`` over n preceding heights.

    Windows are partitioned by height span. Rows near the end of a span are replicated into the
    next one, so lookbacks can cross partition boundaries.
    """
    current_span_expr = f"shiftright(height, {HEIGHT_SPAN_BITS})"
    next_span_expr = f"shiftright(height + {max(LOOKBACKS)}, {HEIGHT_SPAN_BITS})"
    mean_exprs = [f"""avg(level) over (
            partition by span order by height range between {n} preceding and 1 preceding
        ) as mean_{n}""" for n in LOOKBACKS]
    return (
        rates.selectExpr(
            "*",
            "log1p(greatest(actual, 0D)) as level",
            f"explode(sequence({current_span_expr}, {next_span_expr})) as span",
        )
        .selectExpr("*", *mean_exprs)
        .where(f"span = {current_span_expr}")
    )


def forecast(rates: DataFrame, tip: int | None, store: ModelStore) -> DataFrame:
    """Fit an autoregressive model on older heights and return a ``forecast`` for each newer one."""
    history = stage(
        with_rolling_means(rates).withColumn(
            "is_train", F.col("height") <= last_training_height(tip)
        ),
        usual=F.expr("float(avg(if(is_train, level, null)))"),
    )
    train_mean = history.measures["usual"]
    if train_mean is None:
        return history.frame.where("not is_train").selectExpr(
            "height",
            "actual",
            f"expm1(coalesce(mean_{max(LOOKBACKS)}, 0D)) as forecast",
        )

    # Missing rates are not zeros: impute empty windows from longer ones, then the training mean.
    mean_columns = [f"mean_{n}" for n in LOOKBACKS]
    features = {
        name: f"coalesce({', '.join(mean_columns[i:])}, {train_mean}D)"
        for i, name in enumerate(mean_columns)
    }
    examples = history.frame.select("*", build_feature_vector(features))
    regression = LinearRegression(
        labelCol="level", regParam=RIDGE_PENALTY, solver="normal"
    )
    saved_model = store.save(
        regression.fit(examples.where("is_train")), features=features
    )
    forecasts = saved_model.transform(examples.where("not is_train")).selectExpr(
        "height",
        "actual",
        f"expm1(least(greatest(prediction, 0D), {_MAX_LEVEL}D)) as forecast",
    )
    _record_errors(forecasts, history.frame.where("is_train"), store)
    return forecasts


def _record_errors(forecasts: DataFrame, train: DataFrame, store: ModelStore) -> None:
    baseline = exact_median(train, "is_train", "actual").first()["median"]
    errors = forecasts.selectExpr(
        f"""stack(2, 'model', abs(forecast - actual), 'constant', abs({baseline}D - actual))
            as (method, error)"""
    )
    store.record(
        median_absolute_error=dict(exact_median(errors, "method", "error").take(2))
    )


def forecast_fee_rate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast the median fee rate of each block in the most recent 20% of the chain.

    The model, its error and the error of a constant baseline are saved to the store at ``target``.
    """
    dataset = Dataset(spark, data_dir)
    rates = compute_median_fee_rates(
        compute_transaction_values(
            dataset["trxs"], dataset["outputs"], dataset["inputs"]
        )
    )
    return forecast(
        rates, dataset.highest_block(), ModelStore.at(spark, target, "fee-model")
    )
