"""Models are accurate on held-out data and free of data leakage."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from chainloom import sqlfiles
from chainloom.learning.change import detect_change_outputs
from chainloom.learning.fee_forecast import forecast_fee_rate, with_rolling_means
from chainloom.learning.holders import train_and_classify, classify_addresses
from chainloom.learning.models import ModelStore, build_feature_vector
from chainloom.learning.outliers import unusual_transactions
from chainloom.learning.quick_spends import predict_quick_spend
from chainloom.learning.segments import FEATURE_COLUMNS, segment_addresses
from tests import by_hand
from tests.builders import digest, frame, read_table, write_dataset
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "model"))


def read_stored_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: read_table(data_dir, name)
        for name in ("blocks", "trxs", "outputs", "inputs")
    }


def copy_tables_up_to_height(data_dir: str, target_dir, max_height: int) -> str:
    """Copy the stored tables, dropping transactions above `max_height` but keeping all blocks."""
    tables = read_stored_tables(data_dir)
    trxs = [row for row in tables["trxs"] if (row["block_id"] or 0) <= max_height]
    future_hashes = {row["hash"] for row in tables["trxs"]} - {
        row["hash"] for row in trxs
    }
    for name in ("outputs", "inputs"):
        tables[name] = [
            row for row in tables[name] if row["tx_hash"] not in future_hashes
        ]
    return write_dataset(target_dir, **tables | {"trxs": trxs})


def is_test_address(address: str | None) -> bool:
    return address is not None and hashlib.sha256(address.encode()).digest()[0] < 64


def test_address_classifier_meets_accuracy_threshold(spark, large_dir, store):
    test_pdf = (
        classify_addresses(spark, large_dir, store.path)
        .where("split = 'test'")
        .toPandas()
    )
    correct = test_pdf.predicted == test_pdf.label
    assert len(test_pdf) >= 500 and correct.mean() >= 0.75
    expected = [
        (label, len(group), group.mean())
        for label, group in correct.groupby(test_pdf.label)
    ]
    assert_same_rows(collect_sorted_rows(store.read("accuracy_by_label")), expected)


def test_every_address_is_assigned_label_and_split(spark, tangled_dir):
    labels = defaultdict(set)
    for label_row in read_table(tangled_dir, "labels"):
        labels[label_row["address"]] |= {label_row["label"]} - {None}
    rows = classify_addresses(spark, tangled_dir).collect()
    addresses = {row["address"] for row in read_table(tangled_dir, "outputs")} - {None}
    assert sorted(row.address for row in rows) == sorted(addresses)
    train_labels = {row.label for row in rows if row.split == "train"}
    for row in rows:
        split = "test" if is_test_address(row.address) else "train"
        expected = (
            (*labels[row.address], split)
            if len(labels[row.address]) == 1
            else (None, "unlabeled")
        )
        assert (row.label, row.split) == expected
        assert row.predicted in train_labels and 0 <= row.confidence <= 1


def test_held_out_labels_do_not_change_predictions(spark, medium_dir, tmp_path):
    labels = [
        {**row, "label": "other"} if is_test_address(row["address"]) else row
        for row in read_table(medium_dir, "labels")
    ]
    relabeled_dir = write_dataset(
        tmp_path, **read_stored_tables(medium_dir), labels=labels[::-1]
    )
    before_df, after_df = (
        classify_addresses(spark, path) for path in (medium_dir, relabeled_dir)
    )
    assert collect_sorted_rows(before_df.drop("label", "split")) == collect_sorted_rows(
        after_df.drop("label", "split")
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], None), ([("a", "only")], "only")]
)
def test_classifier_handles_zero_or_one_label(spark, tmp_path, labels, predicted):
    data_dir = write_dataset(
        tmp_path, outputs=[(5, 0, "a", None), (None, 0, "b", None)], labels=labels
    )
    rows = classify_addresses(spark, data_dir).collect()
    assert [(row.predicted, row.confidence) for row in rows] == [
        (predicted, predicted and 1)
    ] * 2


def test_quick_spend_model_meets_auc_threshold(spark, large_dir, store):
    pdf = predict_quick_spend(spark, large_dir, store.path).toPandas()
    n_pos, n_neg = pdf.quick.sum(), (~pdf.quick).sum()
    auc = (pdf.probability.rank()[pdf.quick].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert len(pdf) >= 5000 and auc >= 0.75 and pdf.probability.between(0, 1).all()
    assert store.snapshot().properties["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_quick_spend_outcomes_match_sql(spark, data_dir):
    sql = """-- uses: coin_lives
        SELECT hex(tx_hash) AS tx_hash, index, born AS height,
               coalesce(spent_at <= born + 6, false) AS quick
        FROM coin_lives, (SELECT max(id) AS tip FROM stored_blocks)
        WHERE born > floor(4 * tip / 5) AND born <= tip - 6"""
    outcomes_df = predict_quick_spend(spark, data_dir).drop("probability")
    assert_matches_sql(outcomes_df, sqlfiles.expand_dependencies(sql), data_dir)


def test_fee_forecast_beats_constant_baseline(spark, large_dir, store):
    forecast_df = forecast_fee_rate(spark, large_dir, store.path)
    sql = """-- uses: transaction_fees
        SELECT height, median(fee_rate) AS actual FROM transaction_fees
        WHERE fee_rate IS NOT NULL AND height > (SELECT floor(4 * max(id) / 5) FROM stored_blocks)
        GROUP BY height"""
    assert_matches_sql(
        forecast_df.drop("forecast"), sqlfiles.expand_dependencies(sql), large_dir
    )
    pdf = forecast_df.toPandas()
    errors = store.snapshot().properties["median_absolute_error"]
    assert errors["model"] == pytest.approx((pdf.forecast - pdf.actual).abs().median())
    assert len(pdf) >= 300 and errors["model"] <= 0.5 * errors["constant"]


def test_rolling_means_cross_span_boundaries_and_skip_gaps(spark):
    rates_df = frame(
        spark,
        [(1022, np.e - 1), (1024, 0.0), (5000, 3.0)],
        "height long, actual double",
    )
    actual = collect_sorted_rows(
        with_rolling_means(rates_df).select("height", "mean_1", "mean_3")
    )
    assert_same_rows(
        actual, [(1022, None, None), (1024, None, 1.0), (5000, None, None)]
    )


@pytest.mark.parametrize(
    ("job", "outcome"), [(predict_quick_spend, "quick"), (forecast_fee_rate, "actual")]
)
def test_future_data_does_not_leak_into_predictions(
    spark, medium_dir, tmp_path, job, outcome
):
    max_height = max(row["id"] for row in read_table(medium_dir, "blocks")) * 9 // 10
    truncated_dir = copy_tables_up_to_height(medium_dir, tmp_path, max_height)
    before, after = (
        collect_sorted_rows(
            job(spark, path).where(f"height <= {max_height}").drop(outcome)
        )
        for path in (medium_dir, truncated_dir)
    )
    assert before
    assert_same_rows(after, before)


def test_segments_explain_most_of_the_variance(spark, medium_dir, store):
    segments_pdf = segment_addresses(spark, medium_dir, store.path).toPandas()
    log_features = np.log1p(segments_pdf[list(FEATURE_COLUMNS)].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert (
        set(segments_pdf.segment) == set(range(8))
        and inertia <= 0.2 * (scaled**2).sum().sum()
    )
    assert segments_pdf.groupby(list(FEATURE_COLUMNS)).segment.nunique().max() == 1
    assert len(store.load(KMeansModel).clusterCenters()) == 8
    assert store.snapshot().properties["scaling"]["coins_mean"] == pytest.approx(
        log_features.coins.mean()
    )


def test_segment_features_match_sql(spark, tangled_dir):
    sql = """-- uses: coins, unspent_coins
        SELECT c.address, count(*) AS coins, sum(c.value)::BIGINT AS received,
               count(*) - count(u.value) AS spent_coins,
               coalesce(sum(u.value), 0)::BIGINT AS balance
        FROM coins c LEFT JOIN unspent_coins u USING (tx_hash, index) GROUP BY c.address"""
    features_df = segment_addresses(spark, tangled_dir).drop("segment")
    assert_matches_sql(features_df, sqlfiles.expand_dependencies(sql), tangled_dir)


def test_outlier_scores_match_squared_mahalanobis_distance(spark, data_dir, store):
    io_counts = (
        pd.DataFrame(read_table(data_dir, "trxs"))
        .groupby("hash")[["ins", "outs"]]
        .max()
    )
    amounts = (
        pd.DataFrame(by_hand.coins(data_dir))
        .groupby("tx_hash")
        .value.agg(["sum", "min"])
    )
    features = np.log1p(io_counts.join(amounts, how="inner").clip(lower=0))
    centered = (features - features.mean()).to_numpy()
    covariance = np.cov(features.T, ddof=0)
    scores = ((centered @ np.linalg.pinv(covariance)) * centered).sum(axis=1).tolist()
    expected = [
        (h.hex().upper(), score, score > 18.47)
        for h, score in zip(features.index, scores)
    ]
    assert_same_rows(
        collect_sorted_rows(unusual_transactions(spark, data_dir, store.path)), expected
    )
    assert np.allclose(store.snapshot().properties["covariance"], covariance)


@pytest.mark.parametrize(
    ("values", "rank"), [([3, 3, 3], 0), ([1, 20, 300, 10**12], 1)]
)
def test_mean_outlier_score_equals_rank_of_singular_covariance(
    spark, tmp_path, values, rank
):
    data_dir = write_dataset(
        tmp_path,
        trxs=[(digest(n), 1, 1, 1, False, None, 0) for n in range(len(values))],
        outputs=[(value, 0, "a", digest(n)) for n, value in enumerate(values)],
    )
    assert unusual_transactions(
        spark, data_dir
    ).toPandas().score.mean() == pytest.approx(rank)


def test_change_model_generalizes_from_wallet_labeled_payments(spark, tmp_path, store):
    outputs, inputs, expected_change = [], [], set()
    for n in range(400):
        funding_hash = digest(f"f{n}")
        payment_hash = digest(f"p{n}")
        change_index = n // 2 % 2
        change_address = f"sender{n}" if n % 2 else f"fresh{n}"
        inputs.append((payment_hash, 0, funding_hash, 0))
        outputs.append((10**6, 0, f"sender{n}", funding_hash))
        outputs.append(
            ((n * 37 % 900 + 1) * 1000, 1 - change_index, "shop", payment_hash)
        )
        outputs.append(
            (10**6 - outputs[-1][0] - 13, change_index, change_address, payment_hash)
        )
        expected_change.add((payment_hash.hex().upper(), change_index))
    data_dir = write_dataset(tmp_path, outputs=outputs, inputs=inputs)
    rows = detect_change_outputs(spark, data_dir, store.path).collect()
    assert Counter(row.basis for row in rows) == {"wallet": 400, "model": 400}
    assert {
        (row.tx_hash, row["index"]) for row in rows if row.is_change
    } == expected_change
    assert store.snapshot().properties["held_out_accuracy"] == 1


def test_change_model_flags_at_most_one_output_per_transaction(spark, tangled_dir):
    pdf = detect_change_outputs(spark, tangled_dir).toPandas()
    assert (
        not pdf.duplicated(["tx_hash", "index"]).any()
        and pdf.probability.between(0, 1).all()
    )
    assert pdf[pdf.basis == "model"].groupby("tx_hash").is_change.sum().max() <= 1


def test_classifier_learns_rarest_of_many_labels(spark, store):
    range_df = spark.range(64 * 12 + 11).selectExpr("id", "id div 12 as kind")
    train_df = range_df.select(
        "*", build_feature_vector({"is_rare": "kind = 64"})
    ).selectExpr(
        "string(id) as address", "string(kind) as label", "'train' as split", "features"
    )
    scored_df = train_and_classify(train_df, store).where("label = '64'")
    assert {row.predicted for row in scored_df.collect()} == {"64"}
