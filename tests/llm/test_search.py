"""Tests for pruned nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from gradewood.llm import queries, search
from gradewood.session import create_local_df
from tests.llm.support import add_conflicting_columns
from tests.support import INF, NAN, assert_matches_sql, collect_sorted_rows

VECTORS_DDL = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k, metric):
    for query_id in query_ids:
        if metric == "euclidean":
            scores = -np.square(vectors - vectors[query_id]).sum(axis=1)
        else:
            scores = vectors @ vectors[query_id]
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids[:k], 1)
        )


def test_more_segments_give_tighter_distance_lower_bounds():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 32))
    lower_bounds = [
        np.square(
            search.segment_statistics(left, n) - search.segment_statistics(right, n)
        ).sum(1)
        for n in search.SEGMENT_COUNTS
    ]
    assert (
        np.diff([*lower_bounds, np.square(left - right).sum(axis=1)], axis=0) > -1e-9
    ).all()


@pytest.mark.parametrize("metric", search.METRICS)
def test_blockwise_top_k_is_exact_for_smooth_noisy_and_identical_vectors(
    spark, monkeypatch, metric
):
    monkeypatch.setattr(search, "QUERY_BLOCK", 32 * 150)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 32 * 400)
    rng = np.random.default_rng(1)
    noise = rng.integers(-3, 4, size=(800, 20))
    vectors = np.vstack(
        [noise[:400], noise[400:].cumsum(axis=1), np.ones((400, 20))]
    ).astype(float)
    rng.shuffle(vectors)
    vectors_df = create_local_df(spark, list(enumerate(vectors.tolist())), VECTORS_DDL)
    neighbors_df = search.top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, metric
    )
    assert collect_sorted_rows(neighbors_df) == list(
        brute_force_knn(vectors, range(0, 1200, 4), 7, metric)
    )


def test_top_k_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (2, [9.0]), (3, [])]
    invalid_rows = [(None, [1.0]), (4, None), (5, [None, 1.0]), (6, [NAN]), (7, [-INF])]
    vectors_df = add_conflicting_columns(
        create_local_df(spark, valid_rows + invalid_rows, VECTORS_DDL)
    )
    neighbors_df = search.top_k(
        vectors_df.filter("vec_id IN (1, 5)"), vectors_df, 5, exclude_own=False
    )
    assert collect_sorted_rows(neighbors_df) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 0.0),
    ]
    assert search.top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert search.top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_nearest_embeddings_report_matches_sql(spark, sample_data):
    report_df = queries.nearest_embeddings(spark, sample_data)
    assert_matches_sql(report_df, queries.NEAREST_EMBEDDINGS_SQL, sample_data)
