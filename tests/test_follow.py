"""Tests for incremental ingestion of node replies from landing directories."""

from chainloom import sqlfiles
from chainloom.operators.display import format_for_display
from chainloom.plans import follow
from chainloom.plans.follow import CycleResult, Follower
from chainloom.plans.workspace import create_empty_ledger, create_imported_ledger
from chainloom.rules import Rules
from chainloom.schemas import BLOCK_REPLIES, TX_REPLIES
from chainloom.sources import replies
from chainloom.sources.dataset import Dataset
from tests.builders import (
    frame,
    write_landing_file,
    reply,
    summary_body,
    three_blocks,
    tx_body,
)
from tests.comparing import (
    assert_matches_sql,
    collect_ledger_contents,
    collect_sorted_rows,
)
from tests.tangled import REPLY_CORRUPTIONS


def test_only_well_formed_replies_are_readable(spark):
    block = three_blocks()[1]
    for parse, body in [
        (replies.parse_summaries, summary_body(block)),
        (replies.parse_transactions, tx_body(block, block["txs"][1])),
    ]:
        bodies = [
            body,
            {"more": [None], **body},
            *[corrupt(body) for corrupt in REPLY_CORRUPTIONS],
        ]
        replies_df = frame(
            spark,
            [reply(n, payload, 1) for n, payload in enumerate(bodies)],
            BLOCK_REPLIES,
        )
        assert collect_sorted_rows(
            parse(replies_df).where("readable").select("reply_id")
        ) == [(0,), (1,)]


def test_incomplete_block_is_deferred_to_later_cycle(spark, tmp_path, monkeypatch):
    blocks = three_blocks()
    tx_bodies = [tx_body(block, tx) for block in blocks for tx in block["txs"]]
    late_body = tx_bodies.pop(2)
    summaries = [
        reply(n, summary_body(block), block["height"]) for n, block in enumerate(blocks)
    ]
    block_dir = write_landing_file(tmp_path / "blocks", summaries, BLOCK_REPLIES)
    tx_replies = [reply(n, body) for n, body in enumerate([*tx_bodies, "timed out"])]
    tx_dir = write_landing_file(tmp_path / "txs", tx_replies, TX_REPLIES)
    ledger = create_empty_ledger(spark, Rules.FOLLOW)

    sleep_durations = []
    monkeypatch.setattr(follow, "sleep", sleep_durations.append)
    last_result = Follower(ledger, block_dir, tx_dir).run(
        blocks_per_cycle=2, until_caught_up=True
    )
    assert (last_result, sleep_durations) == (
        CycleResult(tip=2, appended=0, missing=1),
        [15],
    )
    assert collect_sorted_rows(ledger.read("missing_ranges")) == [(1, 1, 1, 1)]
    assert ledger.read("pending").count() == 1

    write_landing_file(tmp_path / "txs", [reply(99, late_body)], TX_REPLIES)
    assert Follower(ledger, block_dir, tx_dir).cycle() == CycleResult(
        tip=2, appended=1, missing=0
    )
    assert collect_ledger_contents(ledger)["accounts"] == [
        ("A", 20),
        ("C", 0),
        ("F", 0),
    ]
    assert ledger.read("pending").isEmpty()
    unreadable_df = ledger.read("unreadable_replies").select("kind", "body")
    assert collect_sorted_rows(unreadable_df) == [("tx", "timed out")]


def test_follower_can_start_before_first_valid_reply(spark, tmp_path):
    first_block = three_blocks()[0]
    block_dir = write_landing_file(
        tmp_path / "blocks", [reply(1, "starting up", 0)], BLOCK_REPLIES
    )
    tx_dir = write_landing_file(tmp_path / "txs", [], TX_REPLIES)
    follower = Follower(create_empty_ledger(spark), block_dir, tx_dir)
    assert follower.cycle() == CycleResult(tip=None, appended=0, missing=0)

    version = follower.ledger.snapshot().version
    follower.cycle()
    assert follower.ledger.snapshot().version == version

    write_landing_file(
        tmp_path / "blocks", [reply(2, summary_body(first_block), 0)], BLOCK_REPLIES
    )
    assert follower.cycle() == CycleResult(tip=0, appended=0, missing=1)


def test_cycle_size_and_restarts_do_not_change_the_result(spark, tangled_dir):
    sources = Dataset(spark, tangled_dir).paths("block_replies", "tx_replies")
    ledger = create_imported_ledger(spark, tangled_dir, Rules.FOLLOW, with_spent=False)
    while Follower(ledger, **sources).cycle(blocks=3).appended:
        pass
    spent_df = format_for_display(ledger.views()["spent"])
    assert_matches_sql(
        spent_df, sqlfiles.load_statement("follow_catch_up"), tangled_dir
    )


def test_late_reply_with_lower_id_completes_its_block(spark, tmp_path):
    first_block, second_block, _ = three_blocks()
    summaries = [
        reply(n, summary_body(block), n)
        for n, block in enumerate([first_block, second_block])
    ]
    tx_bodies = [
        tx_body(block, tx)
        for block in (first_block, second_block)
        for tx in block["txs"]
    ]
    ledger = create_empty_ledger(spark, Rules.FOLLOW)
    ledger.publish_views("followed")
    reader_session = spark.newSession()
    follower = Follower(
        ledger,
        write_landing_file(tmp_path / "blocks", summaries, BLOCK_REPLIES),
        write_landing_file(
            tmp_path / "txs",
            [reply(50, tx_bodies[0]), reply(51, tx_bodies[1])],
            TX_REPLIES,
        ),
    )

    def run_cycle_and_count_rows() -> tuple[int, int, int]:
        follower.cycle()
        views = spark.table("blocks"), reader_session.table("followed.blocks")
        return *(view.count() for view in views), ledger.snapshot().row_count(
            "tx_replies"
        )

    assert run_cycle_and_count_rows() == (1, 1, 1)
    write_landing_file(
        tmp_path / "txs", [reply(7, tx_bodies[2]), reply(8, tx_bodies[0])], TX_REPLIES
    )
    assert run_cycle_and_count_rows() == (2, 2, 0)


def test_catch_up_doubles_batch_size_and_matches_reference_spends(
    spark, tangled_dir, monkeypatch
):
    original_cycle, batch_sizes = Follower.cycle, []

    def cycle_spy(follower: Follower, blocks: int) -> CycleResult:
        batch_sizes.append(blocks)
        return original_cycle(follower, blocks)

    monkeypatch.setattr(Follower, "cycle", cycle_spy)
    spent_df = follow.follow_catch_up(spark, tangled_dir, blocks_per_cycle=3)
    assert len(batch_sizes) > 1 and batch_sizes == [
        3 << i for i in range(len(batch_sizes))
    ]
    assert_matches_sql(
        spent_df, sqlfiles.load_statement("follow_catch_up"), tangled_dir
    )
