"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. Deduplicate identical n-gram sets. Prune sets that have too many n-grams unique to them to reach
   the threshold, which eliminates most of a corpus early.
2. Sort the n-grams of the remaining sets by global frequency, rarest first. Similar sets then share
   an n-gram in their prefixes (prefix filtering), and are grouped under the first set with that
   n-gram, the group's leader.
3. Partition each group into cells of bounded size and self-join each cell with a ``PrefixTree``.
   The group's most central set, its hub, is replicated to every cell, because near-duplicates may
   be similar only to their original.
4. Join the cells of a group pairwise; each pair of cells is a tile. When computing components, each
   large family (near-duplicate cluster) from step 3 gets its own part of the group, and is probed
   only by sets that share enough n-grams with the family as a whole. This keeps the cost linear in
   the size of very large families, even when a group contains several.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.graph.components import find_connected_components
from chainloom.llm.frames import annotate, keyed, stage, join_annotations, exclude_docs
from chainloom.llm.hashing import hash_ngrams, lower_ascii, mix, split_words
from chainloom.llm.matching import (
    RoutedRecords,
    FingerprintMatcher,
    occurs_under_two_keys,
    make_occurrence_records,
)
from chainloom.llm.prefix_tree import PrefixTree
from chainloom.llm.ragged import Ragged, mark_group_starts, from_lists, to_utf8_bytes
from chainloom.llm.rarity import sort_shared_grams_by_frequency
from chainloom.operators.forest import compose_root_mappings
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach, broadcast_staged_if_small
from chainloom.store.scratch import StagedTable

# A set uses one slot of a cell's capacity (``cell_seats``) per this many n-grams.
NGRAMS_PER_SLOT = 512
# A component is a large family if it exceeds one cell and makes up at least 1/N of its group.
LARGE_FAMILY_DIVISOR = 32

# Part id for the sets in a group that do not belong to a large family.
_MIXED_PART = -1
_TILE_KEYS = ["leader", "part", "cell", "probe_cell"]
_SELF_JOIN_EXPRS = ["cell as probe_cell", "true as stored", "true as probes"]
_DIGEST_COLUMNS = ["digest", "check"]
_SUMMARY_SCHEMA = "n_shingles long, n_screened long, digest long, check long"


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, cell_seats: int = 256
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Each document is represented by its set of word n-grams, with ASCII letters lowercased; a text
    with fewer than ``n`` words yields one shingle. Two documents are connected if their Jaccard
    similarity is at least ``threshold``. ``cell_seats`` limits the work per prefix tree and does
    not affect the result.

    A text with no words, including a null text, has an empty set and forms its own component.
    Duplicate rows get the same result. A row with a null ``doc_id`` matches nothing and gets a null
    ``component_id``.
    """
    components = _SimilarityJoin(
        Shingler(n, _to_fraction(threshold)), cell_seats
    ).components(docs)
    return join_annotations(docs, components.frame.drop("copies"))


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, cell_seats: int = 256
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each of the ``jaccard_components``.

    The schema is unchanged. Rows with no words or a null ``doc_id`` are kept, and rows with the
    same ``doc_id`` and text are deduplicated.
    """
    components = _SimilarityJoin(
        Shingler(n, _to_fraction(threshold)), cell_seats
    ).components(docs)
    deduped = exclude_docs(docs, stage(components.frame.where("component_id < doc_id")))
    components.discard()
    return (
        deduped.dropDuplicates(["doc_id", "text"])
        if components.measures["repeated_rows"]
        else deduped
    )


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, cell_seats: int = 256
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the documents annotated with ``set_id``.

    ``set_id`` is the smallest ``doc_id`` with that set, and each pair has ``left_id < right_id``.
    The number of pairs is quadratic in the size of a near-duplicate cluster. To deduplicate, use
    ``jaccard_components``, which also documents the handling of null, empty and duplicate rows.
    """
    pairs, members = _SimilarityJoin(
        Shingler(n, _to_fraction(threshold)), cell_seats
    ).pairs(docs)
    return pairs, join_annotations(docs, members)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    return Fraction(threshold).limit_denominator(1_000_000)


@dataclass(frozen=True)
class Shingler:
    """Converts blocks of texts into sets of hashed n-grams."""

    n: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Ragged:
        words = split_words(lower_ascii(to_utf8_bytes(texts))).hashes()
        grams = hash_ngrams(words.values, self.n)
        is_valid = words.fits(self.n)
        for row in np.flatnonzero((words.lengths > 0) & (words.lengths < self.n)):
            start, end = words.offsets[row : row + 2]
            grams[start], is_valid[start] = (
                hash_ngrams(words.values[start:end], self.n)[0],
                True,
            )
        bags = Ragged(mix(grams).view(np.int64), words.offsets).where(is_valid)
        for bag in bags:
            bag.sort()
        is_first = mark_group_starts(bags.values)
        is_first[bags.firsts] = True
        return bags.where(is_first)

    def listed(self, texts: pa.Array) -> tuple:
        return (self.sets(texts).to_lists(),)

    def summary(self, texts: pa.Array) -> tuple:
        """Return each set's size, number of n-grams sampled for screening, and 128-bit digest."""
        sets = self.sets(texts)
        digest = sets.sums(sets.values)
        checksum = sets.sums(mix(sets.values).view(np.int64))
        return sets.lengths, sets.sums(self._is_screened(sets.values)), digest, checksum

    def screened(self, texts: pa.Array) -> RoutedRecords:
        sets = self.sets(texts)
        sampled = np.flatnonzero(self._is_screened(sets.values))
        rows, positions = sets.locate(sampled)
        return make_occurrence_records(
            sets.values[sampled], sets.sums(sets.values)[rows], positions
        )

    def _is_screened(self, grams: np.ndarray) -> np.ndarray:
        """Sample n-grams by hash, at twice the fraction that can be unique to a matching set."""
        return (grams & 0xFFFF) < int(2 * (1 - self.threshold) * 0x10000)


@dataclass(frozen=True)
class _SimilarityJoin:
    shingles: Shingler
    cell_seats: int

    def components(self, docs: DataFrame) -> StagedTable:
        members, sets, groups = self._prepare(docs)
        roots = find_connected_components(
            self._search(
                _build_self_join_tiles(groups.frame), sets.frame, spanning=True
            )
        )
        if groups.measures["divided"]:
            roots = self._across_cells(
                groups.frame.where("cells > 1"), sets.frame, roots
            )
        set_roots = sets.frame.join(roots, "node", "left").select(
            *_DIGEST_COLUMNS, "set_id", F.coalesce("root", "node").alias("root")
        )
        labels = set_roots.groupBy("root").agg(F.min("set_id").alias("name"))
        set_labels = (
            attach(set_roots, labels, "root")
            .select(*_DIGEST_COLUMNS, "name")
            .distinct()
        )
        component_id = (
            "if(doc_id is null, null, coalesce(name, set_id)) as component_id"
        )
        result = stage(
            attach(members.frame, set_labels, *_DIGEST_COLUMNS, how="left").selectExpr(
                "doc_id", "key", "copies", "n_shingles", component_id
            ),
            repeated_rows=F.expr("count_if(copies > 1)"),
        )
        for table in (members, sets, groups):
            table.discard()
        return result

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        members, sets, groups = self._prepare(docs)
        set_labels = sets.frame.selectExpr(
            "node", "set_id as component", f"{_MIXED_PART} as part"
        )
        nodes = groups.frame.join(set_labels, "node")
        edges = self._search(_tiles(nodes, nodes), sets.frame, spanning=False)
        pairs = stage(
            edges.selectExpr(
                "least(a, b) left_id", "greatest(a, b) right_id"
            ).distinct()
        )
        for table in (sets, groups):
            table.discard()
        return pairs.frame, members.frame.select(
            "doc_id", "key", "n_shingles", "set_id"
        )

    def _prepare(self, docs: DataFrame) -> tuple[StagedTable, StagedTable, StagedTable]:
        corpus = keyed(docs)
        members = self._members(corpus)
        sets = self._ordered_sets(self._hopeful_sets(corpus, members))
        return members, sets, self._groups(sets.frame)

    def _least_overlap(self) -> str:
        """Return a SQL expression for the minimum n-gram overlap a set needs to match another."""
        num, denom = self.shingles.threshold.as_integer_ratio()
        return f"((n_shingles * {num} + {denom - 1}) div {denom})"

    def _members(self, corpus: DataFrame) -> StagedTable:
        """Stage each distinct row with its set summary and ``set_id``."""
        summaries = stage(
            annotate(corpus, self.shingles.summary, _SUMMARY_SCHEMA, "text").drop(
                "text"
            )
        )
        rows = summaries.frame.groupBy(*summaries.frame.columns).agg(
            F.count("*").alias("copies")
        )
        min_doc_ids = summaries.frame.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("first")
        )
        set_id = F.expr("if(n_shingles = 0 or doc_id is null, doc_id, first)")
        members = stage(
            attach(rows, min_doc_ids, *_DIGEST_COLUMNS)
            .withColumn("set_id", set_id)
            .drop("first"),
            screened=F.sum("n_screened"),
        )
        summaries.discard()
        return members

    def _hopeful_sets(self, corpus: DataFrame, members: StagedTable) -> StagedTable:
        """Stage the ``grams`` and a ``node`` id for each candidate set.

        A set is pruned if too many of its sampled n-grams occur in no other set.
        """
        shared = FingerprintMatcher(
            self.shingles.screened, occurs_under_two_keys
        ).marked_positions(corpus.select("text"), members.measures["screened"] or 0)
        shared_counts = shared.frame.selectExpr(
            "key as digest", "size(positions) as n_shared"
        )
        candidates = stage(
            members.frame.where("doc_id = set_id and n_shingles > 0")
            .join(shared_counts, "digest", "left")
            .where(
                f"n_shingles - n_screened + coalesce(n_shared, 0) >= {self._least_overlap()}"
            )
        )
        texts = corpus.join(broadcast_staged_if_small(candidates), ["doc_id", "key"])
        sets = stage(
            annotate(texts, self.shingles.listed, "grams array<long>", "text")
            .select(*_DIGEST_COLUMNS, "set_id", "n_shingles", "grams")
            .withColumn("node", F.monotonically_increasing_id()),
            grams=F.sum("n_shingles"),
        )
        for table in (shared, candidates):
            table.discard()
        return sets

    def _ordered_sets(self, sets: StagedTable) -> StagedTable:
        """Sort each set's ``grams`` by global frequency, dropping those found in no other set."""
        shared = sort_shared_grams_by_frequency(sets.frame, sets.measures["grams"] or 0)
        sorted_sets = stage(shared.where(f"size(grams) >= {self._least_overlap()}"))
        sets.discard()
        return sorted_sets

    def _groups(self, sets: DataFrame) -> StagedTable:
        """Assign each ``node`` to one ``cell`` in the group of each ``leader`` of its prefix.

        Applies a positional filter: the number of tokens from a node's first token in a group
        onward gives ``room``, an upper bound on the size of its matches in that group. The smaller
        set of a matching pair has ``room >= n_shingles``, so a node's bound must be at least the
        size of the smallest such set in the group. This prunes clusters just below the threshold.
        """
        num, denom = self.shingles.threshold.as_integer_ratio()
        prefixes = sets.selectExpr(
            "node",
            "n_shingles",
            "bigint(size(grams)) as n_tokens",
            f"posexplode(slice(grams, 1, int(size(grams) - {self._least_overlap()} + 1)))"
            " as (place, gram)",
        )
        leaders = prefixes.groupBy("gram").agg(
            F.min("node").alias("leader"), F.count("*").alias("n")
        )
        max_match_size = (
            f"max((n_tokens - place) * {num + denom} div {num} - n_shingles) as room"
        )
        nodes = stage(
            attach(prefixes, leaders.where("n > 1"), "gram")
            .groupBy("leader", "node", "n_shingles")
            .agg(F.expr(max_match_size))
        )
        min_sizes = nodes.frame.groupBy("leader").agg(
            F.expr("min(n_shingles) filter (where room >= n_shingles) as smallest")
        )
        candidates = attach(nodes.frame, min_sizes, "leader").where("room >= smallest")
        total_slots = f"sum(ceil(n_shingles / {NGRAMS_PER_SLOT}))"
        group_stats = candidates.groupBy("leader").agg(
            F.expr("count(*) as members"),
            F.expr("max_by(node, room - n_shingles) as hub"),
            F.expr(
                f"least(count(*) div 2, ceil({total_slots} / {self.cell_seats})) as cells"
            ),
        )
        groups = stage(
            attach(candidates, group_stats.where("members > 1"), "leader").selectExpr(
                "leader",
                "node",
                "members",
                "cells",
                "pmod(xxhash64(leader, node), cells) as cell",
                "node = hub as is_hub",
            ),
            divided=F.expr("count_if(cells > 1)"),
        )
        nodes.discard()
        return groups

    def _across_cells(
        self, groups: DataFrame, sets: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Update the ``roots`` found within cells with the edges between cells."""

        def merge_components(current_roots: DataFrame, tiles: DataFrame) -> DataFrame:
            return compose_root_mappings(
                [
                    current_roots,
                    find_connected_components(self._search(tiles, sets, spanning=True)),
                ]
            )

        staged = [assignments := stage(_assign_parts(groups, roots))]
        if assignments.rows:
            # Stage the few unresolved sets, since every step below reads or shuffles them.
            unresolved = stage(
                semi_join(sets, assignments.frame.select("node"), assignments.rows)
            )
            staged.append(unresolved)
            # Force a sort-merge join: near-duplicates compress so well that Spark would
            # underestimate the table size and broadcast it.
            sets = unresolved.frame.hint("merge")
            staged.append(reassigned := stage(_reassign_mixed_cells(assignments.frame)))
            if reassigned.rows:
                roots = merge_components(roots, reassigned.frame)
                staged.append(assignments := stage(_assign_parts(groups, roots)))
            mixed = assignments.frame.where(f"part = {_MIXED_PART}")
            staged.append(
                probes := stage(
                    union_by_name(mixed, self._near_families(assignments.frame, sets))
                )
            )
            if probes.rows:
                roots = merge_components(roots, _tiles(assignments.frame, probes.frame))
        for table in staged:
            table.discard()
        return roots

    def _near_families(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        """Return one row per node and larger family (``part``) that may contain a match for it.

        The filter uses two bounds: a node's overlap with any member is at most its overlap with
        the whole family, and every member is at least as large as the family's smallest set.
        """
        num, denom = self.shingles.threshold.as_integer_ratio()
        node_grams = assignments.join(sets, "node").selectExpr(
            "leader",
            "node",
            "n_shingles",
            "family_size",
            "part",
            "explode(grams) as gram",
        )
        family_grams = (
            node_grams.where(f"part != {_MIXED_PART}")
            .groupBy(
                "leader",
                "gram",
                F.expr("part as pool"),
                F.expr("family_size as pool_size"),
            )
            .agg(F.min("n_shingles").alias("smallest"))
        )
        largest_parts = assignments.groupBy("leader").agg(
            F.expr("max_by(part, struct(family_size, part)) as largest")
        )
        probe_nodes = attach(assignments, largest_parts, "leader").where(
            "part != largest"
        )
        probe_grams = probe_nodes.join(sets, "node").withColumn(
            "gram", F.explode("grams")
        )
        return (
            attach(probe_grams, family_grams, "leader", "gram")
            .where(
                "family_size < pool_size or (family_size = pool_size and part < pool)"
            )
            .groupBy(
                "leader", "pool", "node", "component", "members", "cells", "n_shingles"
            )
            .agg(F.count("*").alias("overlap"), F.min("smallest").alias("smallest"))
            .withColumn(
                "both_sizes", F.expr("n_shingles + greatest(smallest, overlap)")
            )
            .where(f"overlap * {num + denom} >= both_sizes * {num}")
            .selectExpr(
                "leader", "pool as part", "node", "component", "members", "cells"
            )
        )

    def _search(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        find_edges = partial(_find_tile_links, self.shingles.threshold, spanning)
        return (
            tiles.select(*_TILE_KEYS, "node", "component", "stored", "probes")
            .join(sets.select("node", "n_shingles", "counts", "grams"), "node")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(lambda tile: find_edges(tile), "a long, b long")
        )


def _build_self_join_tiles(groups: DataFrame) -> DataFrame:
    """Build one self-join tile per cell, replicating each group's hub to all of its cells."""
    cell_ids = F.expr("explode(if(is_hub, sequence(0, cells - 1), array(cell)))")
    return groups.withColumn("cell", cell_ids).selectExpr(
        "*", "node as component", f"{_MIXED_PART} as part", *_SELF_JOIN_EXPRS
    )


def _assign_parts(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``part``, and drop groups with only one component.

    ``family_size`` is the member count of a large family, or 0 in the mixed part.
    """
    nodes = groups.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    is_large_family = (
        f"count * cells > members and count * {LARGE_FAMILY_DIVISOR} >= members"
    )
    return (
        attach(
            nodes, nodes.groupBy("leader", "component").count(), "leader", "component"
        )
        .where("count < members")
        .withColumn("part", F.expr(f"if({is_large_family}, component, {_MIXED_PART})"))
        .withColumn("family_size", F.expr(f"if({is_large_family}, count, 0)"))
        .select(
            "leader", "part", "node", "component", "members", "cells", "family_size"
        )
    )


def _reassign_mixed_cells(assignments: DataFrame) -> DataFrame:
    """Rehash the mixed parts that fill more than two cells into new cells.

    A family that excludes the hub is split into one fragment per cell. Rehashing connects them.
    """
    mixed = assignments.where(f"part = {_MIXED_PART}")
    sizes = mixed.groupBy("leader").agg(
        F.expr("ceil(count(*) * max(cells / members)) as filled")
    )
    return (
        attach(mixed, sizes.where("filled > 2"), "leader")
        .withColumn("cell", F.expr("pmod(xxhash64(node, leader), filled)"))
        .selectExpr("*", *_SELF_JOIN_EXPRS)
    )


def _tiles(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Hash-partition both sides of each ``part`` into cells and build a tile per pair of cells.

    The mixed part has the same nodes on both sides, so only half of its tiles are needed.
    """
    columns = "leader", "part", "node", "component", "cells / members as share"
    sides = union_by_name(
        build_side.selectExpr(*columns, "true as stored", "false as probes"),
        probe_side.selectExpr(*columns, "false as stored", "true as probes"),
    )
    sizes = sides.groupBy("leader", "part").agg(
        F.expr("ceil(count_if(stored) * max(share)) as cells"),
        F.expr("ceil(count_if(probes) * max(share)) as probe_cells"),
    )

    def assign_cells(side_col: str, cell_count_col: str) -> Column:
        hashed_cell = f"array(pmod(xxhash64(node), {cell_count_col}))"
        return F.expr(
            f"explode(if({side_col}, {hashed_cell}, sequence(0, {cell_count_col} - 1)))"
        )

    return (
        attach(sides, sizes.where("probe_cells > 0"), "leader", "part")
        .withColumn("cell", assign_cells("stored", "cells"))
        .withColumn("probe_cell", assign_cells("probes", "probe_cells"))
        .where(f"part != {_MIXED_PART} or cell <= probe_cell")
    )


def _find_tile_links(threshold: Fraction, spanning: bool, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's components; if ``spanning``, only enough to connect them."""
    sets = _rank_tokens(
        *(from_lists(tile[name].combine_chunks()) for name in ("counts", "grams"))
    )
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    build_idx, probe_idx = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("stored", "probes")
    )
    tree = PrefixTree(sets.take(build_idx), sizes[build_idx])
    edges = []
    for build_row, probe_rows in tree.similar(
        sets.take(probe_idx), sizes[probe_idx], threshold
    ):
        component = components[build_idx[build_row]]
        neighbors = list(set(components[probe_idx[probe_rows]].tolist()) - {component})
        edges += [(component, neighbor) for neighbor in neighbors]
        if spanning and neighbors:
            components[np.isin(components, neighbors)] = component
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _rank_tokens(counts: Ragged, grams: Ragged) -> Ragged:
    """Map a tile's tokens to zero-based dense ranks in global frequency order."""
    order = np.lexsort((grams.values, counts.values))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(mark_group_starts(grams.values[order])) - 1
    return Ragged(ranks, grams.offsets)
