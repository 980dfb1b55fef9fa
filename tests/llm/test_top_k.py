"""Tests comparing top-k vector search with a brute-force reference."""

import math

import numpy as np

from tests.comparison import assert_rows
from tests.llm.corpus import with_clashing_columns
from tillhouse.llm.top_k import Shard, build_index, quantize, search
from tillhouse.operators.frames import union_all
from tillhouse.session import create_local_df

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    results = []
    for query_id, query in {
        (vec_id, vector) for vec_id, vector in vectors if vec_id % 5 == 0
    }:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def found(spark, rows: list[tuple], k: int):
    vectors_df = quantize(with_clashing_columns(create_local_df(spark, rows, SCHEMA)))
    return search(
        build_index(vectors_df, 1200), vectors_df.filter("vec_id % 5 = 0"), k, 400
    )


def test_matches_brute_force_across_shards_with_ties_and_edge_cases(spark):
    random_vectors = np.random.default_rng(11).normal(0, 0.2, (300, 12)).tolist()
    valid_rows = list(enumerate([*random_vectors, *[random_vectors[0]] * 150]))
    valid_rows += [
        (500, [0.0] * 12),
        (505, []),
        (510, [1.0, -1e-9]),
        (515, [9e5] * 12),
        valid_rows[5],
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    rows = [
        *valid_rows,
        *((600 + 5 * i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, random_vectors[1]),
    ]
    assert_rows(found(spark, rows, 7), brute_force(valid_rows, 7))


def test_large_components_are_scored_and_scores_clamp_to_int64(spark):
    rows = [
        (0, [1e12, 1.0]),
        (1, [1e300]),
        (2, [-1e12]),
        (3, [0.5, 0.5]),
        (5, [0.0, 1.0]),
    ]
    top_k_df = found(spark, rows, 4).filter("query_id = 0").select("vec_id", "score")
    assert_rows(
        top_k_df, [(1, 2**63 - 1), (3, 2048 * 10**12 + 2048), (5, 4096), (2, -(2**63))]
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [0.5]), (1, [-0.5]), (2, [0.0])]
    assert_rows(found(spark, rows, 20), [(0, 1, 2, 0), (0, 2, 1, -1024)])


def test_search_terminates_early_with_full_recall(spark):
    rng = np.random.default_rng(12)
    vectors = (rng.standard_t(2, (3000, 32)) * 20).astype(np.int64)
    vec_ids = np.arange(len(vectors))
    vectors_df = create_local_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, vector array<bigint>"
    )
    index = build_index(vectors_df)
    shard = Shard.read(union_all([index.vectors, index.segments]).toArrow())
    candidate_mask, n_unread = shard.possible_members(vec_ids[:20], vectors[:20], 5)
    assert n_unread > 0.3 * np.count_nonzero(vectors) and candidate_mask.mean() < 0.25
    scores = (vectors[:20] @ vectors.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    assert candidate_mask[scores >= np.sort(scores)[:, [-5]]].all()


def test_empty_input_returns_no_rows(spark):
    vectors_df = quantize(create_local_df(spark, [(0, [1.0])], SCHEMA).limit(0))
    assert search(build_index(vectors_df), vectors_df, 3).collect() == []
