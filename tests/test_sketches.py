"""Sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from chainloom import sqlfiles
from chainloom.analytics import sketches
from tests.builders import frame, read_table
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "tangled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_period(sql: str, column: str, data_dir: str) -> dict[int, list]:
    groups = defaultdict(list)
    for row in run_sql(sqlfiles.expand_dependencies(sql), data_dir).to_pylist():
        groups[row["period"]].append(row[column])
    groups.pop(None, None)
    return dict(groups)


def get_paid_addresses_by_period(data_dir: str) -> dict[int, list[str]]:
    return group_by_period(
        "-- uses: payments_by_period\nFROM payments_by_period", "address", data_dir
    )


def test_active_address_counts_are_within_error_bounds(spark, data_dir):
    payees = get_paid_addresses_by_period(data_dir)
    rows = sketches.approx_active_addresses(spark, data_dir).collect()
    assert sorted(row.period for row in rows) == sorted(payees)
    for row in rows:
        week_payees = {
            a
            for period in range(row.period - 6, row.period + 1)
            for a in payees.get(period, [])
        }
        assert row.row_count == len(payees[row.period])
        assert row.addresses == pytest.approx(len(set(payees[row.period])), rel=0.03)
        assert row.week_addresses == pytest.approx(len(week_payees), rel=0.03)


def test_value_quantiles_are_within_error_bounds(spark, data_dir):
    sql = "-- uses: coins, tx_heights\nFROM coins JOIN tx_heights USING (tx_hash)"
    values_by_period = group_by_period(sql, "value", data_dir)
    rows = sketches.approx_value_quantiles(spark, data_dir).collect()
    assert sorted((row.period, row.coins) for row in rows) == sorted(
        (period, len(values)) for period, values in values_by_period.items()
    )
    for row in rows:
        values = values_by_period[row.period]
        for name, fraction in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (fraction + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (fraction - 0.002) * len(values) - 1
            )


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    counts = Counter(row["address"] for row in read_table(data_dir, "outputs"))
    del counts[None]
    total = counts.total()
    rows = sketches.approx_heavy_addresses(spark, data_dir).collect()
    assert {row.address for row in rows} >= {
        a for a, n in counts.items() if n >= 0.003 * total
    }
    for row in rows:
        assert row.total_rows == total and counts[row.address] >= 0.002 * total
        assert abs(row.estimated_rows - counts[row.address]) <= 0.0005 * total


def test_bloom_filters_have_no_false_negatives(spark, data_dir):
    payees = get_paid_addresses_by_period(data_dir)
    watchlist = {row["address"] for row in read_table(data_dir, "watchlist")} - {None}
    expected = {
        (address, period)
        for period, addresses in payees.items()
        for address in watchlist & set(addresses)
    }
    actual = collect_sorted_rows(sketches.address_period_filters(spark, data_dir))
    assert set(actual) >= expected
    assert len(actual) - len(expected) <= 1 + 0.01 * (
        len(watchlist) * len(payees) - len(expected)
    )


def test_bloom_filters_have_bounded_size_and_false_positive_rate(spark):
    payments_df = spark.range(40_000).selectExpr(
        "string(id) as address", "id div 30000 as period"
    )
    filters_df = sketches.period_filters(payments_df)
    assert filters_df.count() * 64 <= 2 * sketches.BLOOM_BITS_PER_ADDRESS * 40_000
    unseen_df = frame(spark, [(f"out{n}",) for n in range(10_000)], "address string")
    assert (
        sketches.find_candidate_periods(filters_df, unseen_df).count()
        <= 0.003 * 2 * 10_000
    )
