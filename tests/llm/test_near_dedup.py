"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import get_physical_plan
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm import chosen_path, near_dedup
from tillhouse.llm.chosen_path import plan_search
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillhouse.llm.shingles import (
    cluster_similar_sets,
    minwise_tokens,
    iter_shingle_sets,
)


def plain_shingles(text: str | None) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_component_roots(sets: list[set], threshold_pct: int) -> list[int]:
    roots = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            low, high = sorted((roots[i], roots[j]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return roots


def brute_force(texts: list, threshold_pct: int) -> list[tuple]:
    shingle_sets = list(map(plain_shingles, texts))
    roots = find_component_roots(shingle_sets, threshold_pct)
    return [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in range(len(texts))
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_texts() -> list:
    """Generate texts covering the main near-duplicate scenarios.

    Includes a cluster near the similarity threshold, a chain of edits, shared boilerplate, exact
    duplicates, and a pair exactly at the threshold.
    """
    cluster = [
        apply_random_edits(generate_text(1, 150), 1 + n % 3, n) for n in range(150)
    ]
    chain = [generate_text(2, 100)]
    for n in range(25):
        chain.append(apply_random_edits(chain[-1], 1, n))
    boilerplate = [
        f"{generate_text(3, 30)} {generate_text(100 + n, 90)}" for n in range(120)
    ]
    near_duplicates = [apply_random_edits(text, 1, 0) for text in boilerplate[::6]]
    boundary_cases = [
        generate_text(4, 104),
        generate_text(4, 89),
        generate_text(5, 104),
        generate_text(5, 88),
    ]
    texts = [
        *cluster,
        *chain,
        *boilerplate,
        *near_duplicates,
        *boundary_cases,
        *[generate_text(6, 20).upper()] * 100,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(6, 20),
        "one two three",
        "É",
        "é",
    ]
    random.Random(13).shuffle(texts)
    return [
        *texts,
        generate_text(7, 30_000),
        apply_random_edits(generate_text(7, 30_000), 100, 1),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(85), SimilarityConfig(85, small_node=24, block_bytes=40_000)],
    ids=["whole nodes", "deep trees and many blocks"],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert_rows(clusters, brute_force(texts, 85))


def test_pages_sharing_a_template_are_not_compared_across_blocks(spark, monkeypatch):
    pages = [
        f"{generate_text(1, 160)} {generate_text(100 + n, 40)}" for n in range(300)
    ]
    texts = [*pages, apply_random_edits(pages[0], 1, 1)]
    row_counts = []
    original_compare = near_dedup._compare_tiles

    def compare_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_compare(df, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "_compare_tiles", compare_spy)
    similarity = SimilarityConfig(85, small_node=24, block_bytes=60_000)
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)), similarity)
    assert_rows(clusters, brute_force(texts, 85))
    assert row_counts[1] <= 4


def test_keeps_one_row_per_cluster_without_broadcast_joins(spark, no_broadcast):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (1, apply_random_edits(text, 1, 1)),
        (2, text),
        (4, other_text),
        (4, other_text),
        (None, text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, None), (6, None), (7, "")])
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert_extra_columns_preserved(deduplicated, docs)
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 4, 5, 6, 7]


@pytest.mark.parametrize("count", [2, 20, 400])
def test_exact_clustering_counts_common_and_rare_shingles(count):
    rng = random.Random(count)
    sets = [
        {*rng.sample(range(8), 4), *rng.sample(range(8, 150), 3)} for _ in range(count)
    ]
    sets += [set(), set()]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in sets]
    assert cluster_similar_sets(arrays, 55).tolist() == find_component_roots(sets, 55)


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = [
        generate_text(seed, n_words) for seed in range(400) for n_words in (104, 84)
    ]
    signatures = np.array(
        [minwise_tokens(shingles) for shingles in iter_shingle_sets(pa.array(texts))]
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(64 * 0.8, rel=0.01)
    assert match_counts.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.25)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        plan_search(0.85, 0.9)[0]
        < plan_search(0.85, 0.99999)[0]
        < plan_search(0.8, 0.99999)[0]
    )
    with pytest.raises(ValueError):
        plan_search(0.4, 0.99)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_branching_large_nodes_does_not_recompute_join(spark, monkeypatch):
    frontier_plans = []
    original_branch = chosen_path._branch

    def branch_spy(frontier, branches):
        frontier_plans.append(get_physical_plan(frontier))
        return original_branch(frontier, branches)

    monkeypatch.setattr(chosen_path, "_branch", branch_spy)
    texts = [f"{generate_text(3, 40)} {generate_text(100 + n, 80)}" for n in range(120)]
    docs = documents(spark, enumerate(texts))
    assert_rows(
        cluster_near_duplicates(docs, SimilarityConfig(85, small_node=24)),
        brute_force(texts, 85),
    )
    assert len(frontier_plans) == 1 and not any(
        "Join" in plan for plan in frontier_plans
    )


@pytest.fixture
def levels(monkeypatch):
    """Record the frontier's document ids and physical plan at each tree level."""
    calls, original_branch = [], chosen_path._branch

    def branch_spy(frontier, branches):
        calls.append(
            ({row.doc_id for row in frontier.collect()}, get_physical_plan(frontier))
        )
        return original_branch(frontier, branches)

    monkeypatch.setattr(chosen_path, "_branch", branch_spy)
    return calls


def test_pages_sharing_only_boilerplate_are_pruned_before_branching(spark, levels):
    pages = [f"{generate_text(3, 40)} {generate_text(100 + n, 80)}" for n in range(120)]
    texts = [*pages, apply_random_edits(pages[7], 1, 1)]
    docs = documents(spark, enumerate(texts))
    assert_rows(
        cluster_near_duplicates(docs, SimilarityConfig(85, small_node=24)),
        brute_force(texts, 85),
    )
    assert [ids for ids, _ in levels] == [{7, 120}]


def test_near_duplicates_with_boilerplate_branch_from_materialized_levels(
    spark, levels
):
    pages = [f"{generate_text(3, 40)} {generate_text(100 + n, 80)}" for n in range(60)]
    texts = [*pages, *(f"{page} again" for page in pages)]
    docs = documents(spark, enumerate(texts))
    assert_rows(
        cluster_near_duplicates(docs, SimilarityConfig(85, small_node=24)),
        brute_force(texts, 85),
    )
    assert len(levels) > 1 and not any("Join" in plan for _, plan in levels)


def test_unrelated_text_with_same_id_does_not_prevent_match(spark):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [(1, text), (2, apply_random_edits(text, 1, 1)), (2, generate_text(2, 200))],
    )
    assert {row.component_id for row in cluster_near_duplicates(docs).collect()} == {1}
