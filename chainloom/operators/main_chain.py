"""Reconstruct the main chain and its side branches from unordered block headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hashes import NULL_HASH
from chainloom.operators.forest import find_roots, mark_ancestors
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach
from chainloom.store.scratch import StagedTable, stage

_LINK_EXPRS = ("hash as node", "prev_hash as parent")


def assign_main_chain_heights(headers: StagedTable) -> DataFrame:
    """Return the main-chain headers, each with its ``height``.

    ``headers`` has one row per ``hash``, with ``prev_hash``. The main chain is the longest chain
    from a genesis block (all-zero previous hash); ties are broken by the lowest tip hash.
    """
    rooted = (
        find_roots(headers.select("*", *_LINK_EXPRS))
        .where(F.col("root") == NULL_HASH)
        .selectExpr("depth - 1 as height", *headers.frame.columns)
    )
    fork_flags = rooted.groupBy("height").agg(F.expr("count(*) > 1 as contested"))
    staged = stage(
        attach(rooted, fork_flags, "height"),
        tip=F.expr("min_by(hex(hash), struct(-height, hash))"),
    )

    # The only block at a height must be on the main chain, so traverse only competing blocks.
    is_tip = F.hex("hash") == F.lit(staged.measures["tip"])
    known_main = staged.frame.where(~F.col("contested") | is_tip)
    candidates = staged.frame.where(F.col("contested") & ~is_tip)
    parents = known_main.selectExpr("prev_hash as hash", "true as named")
    ancestors = mark_ancestors(
        candidates.join(parents, "hash", "left").selectExpr(
            *_LINK_EXPRS, "named is not null as marked"
        )
    )
    resolved_main = candidates.join(ancestors.toDF("hash"), "hash", "left_semi")
    return union_by_name(known_main, resolved_main).drop("contested")


def side_branches(headers: DataFrame, main_chain: DataFrame) -> DataFrame:
    """Return ``status`` per side-branch ``hash``, plus ``fork_height`` and ``depth`` if stale."""
    branches = find_roots(
        stage(headers.join(main_chain, "hash", "left_anti").selectExpr(*_LINK_EXPRS))
    )
    fork_points = main_chain.selectExpr("hash as root", "height as fork_height")
    return branches.join(fork_points, "root", "left").selectExpr(
        "node as hash",
        "if(fork_height is null, 'unlinked', 'stale') as status",
        "fork_height",
        "if(fork_height is null, null, depth) as depth",
    )
