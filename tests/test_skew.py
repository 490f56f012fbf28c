"""Skew-handling operators return correct results and distribute hot keys across tasks."""

import statistics
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from chainloom.operators import flatten, gaps, spends
from chainloom.operators.skew import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS,
    attach,
    broadcast_if_small,
    exact_median,
    can_broadcast,
    running_totals,
    with_height_span,
    with_range_span,
)
from chainloom.plans import ingest
from chainloom.plans.workspace import create_empty_ledger
from chainloom.rules import Rules
from chainloom.sources.dataset import Dataset
from chainloom.sources.feed import get_first_valid_deliveries
from chainloom.store.scratch import materialize, stage
from tests.builders import digest, frame, write_dataset
from tests.comparing import assert_same_rows, final_plan, collect_sorted_rows

# A one-byte threshold prevents automatic broadcast joins, simulating very large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def test_attach_uses_skew_join_between_two_aggregations(spark, settings):
    settings(NO_BROADCAST_CONF)
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    range_df = spark.range(0, 100_000, numPartitions=8)
    skewed_df = materialize(
        range_df.selectExpr("if(id % 10 > 0, 0, id) as k", "xxhash64(id) as v")
    )
    min_df = skewed_df.groupBy("k").agg(F.min("v").alias("lowest"))
    joined_df = (
        attach(skewed_df, min_df, "k").groupBy("k").agg(F.expr("count_if(v > lowest)"))
    )
    assert "skew=true" in final_plan(joined_df)


def test_attach_never_matches_null_keys(spark):
    df = frame(spark, [(None,), (0,), (1,)], "k int")
    lookup_df = frame(spark, [(None, "null"), (0, "zero")], "k int, name string")
    assert collect_sorted_rows(attach(df, lookup_df, "k", how="left")) == [
        (None, None),
        (0, "zero"),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("rows", "broadcast"), [(5, True), (BROADCAST_ROWS + 1, False), (None, False)]
)
def test_broadcasts_only_when_row_count_is_known_and_small(
    spark, settings, rows, broadcast
):
    settings(NO_BROADCAST_CONF)
    joined_df = spark.range(50).join(broadcast_if_small(spark.range(5), rows), "id")
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == broadcast


def test_running_totals_carry_across_spans(spark):
    rng = Random(5)
    heights_by_key = {"hot": range(-3000, 9000, 7), "rare": [5, 10**15], "single": [0]}
    rows, expected = [], []
    for key, heights in heights_by_key.items():
        group = [(key, height, rng.randrange(-50, 50)) for height in heights]
        rows += group
        expected += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
    df = frame(spark, rng.sample(rows, len(rows)), "key string, height long, net long")
    for spanned_df in (
        with_height_span(df),
        with_range_span(df, "key", "height").frame,
    ):
        assert (
            collect_sorted_rows(
                running_totals(spanned_df, ["key"], ["height"], total="net")
            )
            == expected
        )


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = Random(6)
    groups = {
        size: [rng.gauss(0, 9) for _ in range(size)]
        for size in [1, 2, 3, 4, 501, 60_000]
    }
    groups[0] = [1.0] * 5000 + [2.0] * 5000
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = frame(spark, rows, "key int, rate double").repartition(5)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(collect_sorted_rows(exact_median(df, "key", "rate")), expected)


def test_gap_detection_cost_is_independent_of_gap_length(spark):
    tip = 10**15
    blocks_df = frame(spark, [(-4,), (0,), (2,), (tip + 5,)], "id long")
    available_df = frame(spark, [(2,), (9,), (tip,)], "height long")
    ranges_df = gaps.missing_ranges(blocks_df, available_df, tip)
    assert collect_sorted_rows(ranges_df) == [(1, 1, 1, 0), (3, tip, tip - 2, 2)]
    sync_status = gaps.read_status(blocks_df, tip)
    assert sync_status.missing_count == tip - 1
    assert collect_sorted_rows(
        gaps.get_lowest_missing_heights(blocks_df, sync_status, 3)
    ) == [(1, 1), (3, 2), (4, 3)]


def test_feed_flattening_avoids_shuffle_and_prunes_unused_fields(
    spark, small_dir, settings
):
    settings(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"})
    chain = get_first_valid_deliveries(Dataset(spark, small_dir)["feed"]).between(
        25, 30
    )
    plan = final_plan(flatten.inputs(chain.blocks(), Rules.BULK))
    (scan,) = [line for line in plan.splitlines() if "chain_feed" in line]
    assert "Exchange hashpartitioning" not in plan
    assert "GreaterThanOrEqual(height,25)" in scan and "vout" not in scan


def test_small_load_does_not_shuffle_history(spark, small_dir, settings):
    settings(NO_BROADCAST_CONF)
    dataset = Dataset(spark, small_dir)
    outputs, inputs = (
        spends.Increment(dataset[n], dataset[n], 1000) for n in ("outputs", "inputs")
    )
    history_pairs_df = spends.join_incremental_pairs(outputs, inputs).where(
        "output_is_new != input_is_new"
    )
    assert "Exchange hashpartitioning" not in final_plan(history_pairs_df)


@pytest.mark.parametrize("hot", [False, True])
def test_bucketed_join_shuffles_only_when_skewed(
    spark, tmp_path, settings, monkeypatch, hot
):
    settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(ingest, "BROADCAST_ROWS", 0)
    funding_hashes = [digest(0 if hot and n % 3 == 0 else n) for n in range(9000)]
    data_dir = write_dataset(
        tmp_path,
        outputs=[(1, n, "a", tx_hash) for n, tx_hash in enumerate(funding_hashes)],
        inputs=[
            (digest("spender"), n, tx_hash, n)
            for n, tx_hash in enumerate(funding_hashes)
        ],
    )
    num_buckets = max(8, spark.sparkContext.defaultParallelism)
    ledger = create_empty_ledger(spark, partition=True, buckets=num_buckets)
    ingest.import_tables(ledger, Dataset(spark, data_dir).paths("outputs", "inputs"))
    snapshot = ledger.snapshot()
    increments = [
        ingest.get_increment(snapshot, None, name) for name in ("outputs", "inputs")
    ]
    with ingest.bucketed_join_context(snapshot, *increments):
        assert (
            "Exchange" in final_plan(spends.join_incremental_pairs(*increments))
        ) == hot


def test_can_broadcast_checks_byte_size_as_well_as_row_count(spark, settings):
    settings({BROADCAST_BYTES_SETTING: "10000"})
    range_df = spark.range(10)
    staged_wide = stage(range_df.selectExpr("repeat('x', 2000) as address"))
    assert can_broadcast(range_df, 10) and not can_broadcast(range_df, 1000)
    assert not can_broadcast(range_df.selectExpr("array(id)"), 10)
    assert not can_broadcast(
        staged_wide.frame, staged_wide.rows, staged_wide.text_bytes
    )
