"""Generate set similarity join candidates with Chosen Path trees (Christiani, Pagh and Sivertsen).

Each tree node samples two positions of the MinHash sketch. For each position, a document is routed
to the child for its token there, so more similar documents share nodes to a greater depth. Small
nodes are compared all-pairs. So are dense nodes, whose members are so similar that branching would
not reduce the number of pairs. Enough trees are built to reach the target recall.

Candidates are returned as groups rather than pairs, so output size is linear in the number of
near-duplicates. Documents that share too few tokens with the rest of the corpus (for example, only
a boilerplate passage) are filtered out before the trees are built.
"""

from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import drop_first
from tillhouse.llm.shingles import MINWISE_TOKENS
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import split_if_large
from tillhouse.storage import materialize

BRANCHING_FACTOR = 2
SMALL_NODE_SIZE = 2048
MAX_TREES = 64

# Approximate sample size for deciding whether to branch a node. Recall holds either way.
PROBED_MEMBERS = 32

# Small nodes are compared in batches of about this many members.
BATCH_MEMBERS = 20_000


def plan_search(similarity: float, recall: float) -> tuple[int, int]:
    """Return the number of trees to build and the minimum token matches for a candidate pair.

    For a pair at ``similarity``, the number of matching tokens is binomial. Given a match fraction
    p, the nodes containing both documents form a branching process with extinction probability at
    most ((1 - p) / p) ** 2 at any depth. The false negative budget is split evenly between too few
    matches and extinction.
    """
    miss_budget = (1 - recall) / 2
    num_tokens = MINWISE_TOKENS
    match_pmf = [
        comb(num_tokens, n) * similarity**n * (1 - similarity) ** (num_tokens - n)
        for n in range(num_tokens + 1)
    ]
    min_matches = max(
        n for n in range(num_tokens + 1) if n <= 1 or sum(match_pmf[:n]) <= miss_budget
    )
    for num_trees in range(1, MAX_TREES + 1):
        extinction_probs = (
            match_pmf[n] * min(1, (num_tokens - n) / n) ** (2 * num_trees)
            for n in range(min_matches, num_tokens + 1)
        )
        if sum(extinction_probs) <= miss_budget:
            return num_trees, min_matches
    raise ValueError(
        f"a recall of {recall} is out of reach at a similarity of {similarity}"
    )


def find_candidate_groups(
    sketches: DataFrame,
    similarity: float,
    recall: float,
    small_node: int = SMALL_NODE_SIZE,
) -> DataFrame:
    """Return candidate groups as distinct (``anchor``, ``doc_id``) rows.

    ``sketches`` is a materialized table of ``doc_id`` and ``tokens``. Two documents that meet the
    ``similarity`` threshold share an anchor with probability at least ``recall``. The anchor is the
    group's minimum id, so results for the same cluster are deduplicated across trees.
    """
    num_trees, min_matches = plan_search(similarity, recall)
    eligible_sketches = _filter_by_shared_tokens(
        sketches.select("doc_id", "tokens"), min_matches
    )
    # All tree roots contain the same documents, so use a single root with more branches.
    frontier = eligible_sketches.select(
        F.lit(0).cast("bigint").alias("node"), "doc_id", "tokens"
    )
    branches = num_trees * BRANCHING_FACTOR
    small_node_dfs = []
    dense_node_dfs = []
    while True:
        members = _branch(frontier, branches)
        small_node_dfs.append(members.filter(F.col("size") <= small_node))
        large_node_members = members.filter(F.col("size") > small_node)
        if large_node_members.isEmpty():
            break
        dense_flags = materialize(_flag_dense_nodes(large_node_members))
        # Materialize the join because the next level reads its members several times.
        flagged_members = materialize(
            lookup_join(large_node_members, dense_flags, "node", "inner")
        )
        dense_node_dfs.append(
            flagged_members.filter("is_dense").select("anchor", "doc_id")
        )
        if dense_flags.filter(~F.col("is_dense")).isEmpty():
            break
        frontier = flagged_members.filter(~F.col("is_dense")).select(frontier.columns)
        branches = BRANCHING_FACTOR
    return union_all(
        [_compare_small_nodes(union_all(small_node_dfs), min_matches), *dense_node_dfs]
    ).distinct()


def _filter_by_shared_tokens(sketches: DataFrame, min_matches: int) -> DataFrame:
    """Keep documents with at least ``min_matches`` tokens that also occur in other sketches.

    The rest cannot reach the match threshold with any document. Without this filter, documents
    sharing a boilerplate passage would be replicated into both children of a node at every level.
    The filter costs one count per token.
    """
    tokens = split_if_large(sketches).select("doc_id", F.posexplode("tokens"))
    singleton_tokens = (
        tokens.groupBy("pos", "col")
        .agg(F.count("*").alias("n_owners"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n_owners") == 1)
        .select("doc_id", F.lit(-1).alias("n_tokens"))
    )
    total_counts = sketches.select("doc_id", F.lit(MINWISE_TOKENS).alias("n_tokens"))
    shared_counts = (
        union_all([total_counts, singleton_tokens])
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    eligible_ids = materialize(
        shared_counts.filter(F.col("n_tokens") >= min_matches).select("doc_id")
    )
    return materialize(sketches.join(eligible_ids, "doc_id", "left_semi"))


def _branch(frontier: DataFrame, branches: int) -> DataFrame:
    """Return the members of non-singleton child nodes, with each child's size and anchor.

    Most documents land only in singleton children, so tokens are joined back after pruning those.
    """

    def hash_child_node(branch: int) -> Column:
        position = F.pmod(
            F.xxhash64("node", F.lit(branch)), F.lit(MINWISE_TOKENS)
        ).cast("int")
        return F.xxhash64("node", position, F.col("tokens")[position])

    child_ids = F.explode(
        F.array_distinct(F.array(*map(hash_child_node, range(branches))))
    )
    children = frontier.select("node", "doc_id", child_ids).toDF(
        "parent", "doc_id", "node"
    )
    node_stats = children.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("anchor")
    )
    non_singletons = lookup_join(
        children, materialize(node_stats.filter(F.col("size") > 1)), "node", "inner"
    )
    members = non_singletons.join(
        frontier.withColumnRenamed("node", "parent"), ["parent", "doc_id"]
    )
    return materialize(members.drop("parent"))


def _flag_dense_nodes(members: DataFrame) -> DataFrame:
    """Flag nodes where branching would not reduce the pair count, estimated from a sample."""
    is_sampled = F.pmod(F.xxhash64("node", "doc_id"), F.col("size")) < PROBED_MEMBERS
    sampled_members = members.filter(is_sampled | (F.col("doc_id") == F.col("anchor")))
    hash_ordered = F.sort_array(F.collect_set(F.struct(F.xxhash64("doc_id"), "tokens")))

    def count_matches(left: Column, right: Column) -> Column:
        return F.size(
            F.filter(
                F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
            )
        )

    sketches = F.col("sketches")
    num_pairs = F.size("sketches") - 1
    match_counts = F.zip_with(
        F.slice(sketches, 1, num_pairs), drop_first(sketches, 1), count_matches
    )
    total_matches = F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x)
    return (
        sampled_members.groupBy("node")
        .agg(hash_ordered["tokens"].alias("sketches"))
        .select(
            "node",
            (BRANCHING_FACTOR * total_matches >= num_pairs * MINWISE_TOKENS).alias(
                "is_dense"
            ),
        )
    )


def _compare_small_nodes(members: DataFrame, min_matches: int) -> DataFrame:
    """Compare all pairs in each node and group those with at least ``min_matches`` equal tokens."""

    def compare_batch(batch: pa.Table) -> pa.Table:
        # Recompute node sizes, since a doc_id with several texts adds one row per text to a node.
        _, node_index, counts = np.unique(
            batch["node"], return_inverse=True, return_counts=True
        )
        batch = batch.drop_columns("size").append_column(
            "size", pa.array(counts[node_index])
        )
        batch = batch.sort_by(
            [(name, "ascending") for name in ("size", "node", "doc_id")]
        )
        sizes, nodes, doc_ids = (
            batch[name].to_numpy() for name in ("size", "node", "doc_id")
        )
        tokens = (
            batch["tokens"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(doc_ids), -1)
        )
        roots = np.arange(len(doc_ids))
        for offset in range(1, sizes[-1]):
            start = np.searchsorted(sizes, offset, side="right")
            left = slice(start, -offset)
            right = slice(start + offset, None)
            is_similar = (tokens[left] == tokens[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_matches
            should_merge = (
                is_similar
                & (nodes[left] == nodes[right])
                & (roots[left] != roots[right])
            )
            left_indices = start + np.flatnonzero(should_merge)
            roots = _union_groups(roots, left_indices, left_indices + offset)
        has_match = np.bincount(roots)[roots] > 1
        return pa.table(
            {"anchor": doc_ids[roots[has_match]], "doc_id": doc_ids[has_match]}
        )

    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_batches = max(ceil(members.count() / BATCH_MEMBERS), 4 * num_partitions)
    batched = members.drop("anchor").withColumn(
        "batch", F.pmod("node", F.lit(num_batches))
    )
    return batched.groupBy("batch").applyInArrow(
        compare_batch, "anchor bigint, doc_id bigint"
    )


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on pairs of rows. ``roots`` maps each row to the lowest index in its group."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots
