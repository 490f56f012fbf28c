"""Batched lookup keys are pushed down to the table scans without changing the results."""

import re

import pytest

from chainloom import catalog, sqlfiles
from chainloom.operators import lookups
from chainloom.plans.ingest import import_tables
from chainloom.plans.workspace import create_empty_ledger
from chainloom.schemas import LOOKUPS
from chainloom.sources.dataset import Dataset
from chainloom.store import pruning
from tests.builders import digest, frame
from tests.comparing import assert_matches_sql, final_plan, collect_sorted_rows

JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if name.startswith("lookup_")
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_exceeding_pushdown_limit_does_not_change_results(
    spark, tangled_dir, monkeypatch, name
):
    for max_keys in (pruning.MAX_PUSHED_KEYS, 2):
        monkeypatch.setattr(pruning, "MAX_PUSHED_KEYS", max_keys)
        assert_matches_sql(
            JOBS[name](spark, tangled_dir), sqlfiles.load_statement(name), tangled_dir
        )


def test_single_lookup_scans_one_bucket(spark, tangled_dir):
    ledger = create_empty_ledger(spark, partition=True)
    import_tables(ledger, Dataset(spark, tangled_dir).paths("outputs"))
    request_df = frame(spark, [(1, digest("p3").hex(), 1, None, None)], LOOKUPS)
    result_df = lookups.lookup_outpoints(request_df, ledger.read("outputs"))
    assert collect_sorted_rows(result_df.drop("value")) == [(1, "found", "keeper p3")]
    assert re.search(r"SelectedBucketsCount: 1 out of 8", final_plan(result_df))
