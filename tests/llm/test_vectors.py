"""Tests for vector search and deduplication, checked against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from marketlake.llm import ball_tree
from marketlake.llm.pivot_index import (
    PivotIndex,
    measure_link_recall,
    find_near_duplicate_vectors,
)
from marketlake.llm.top_k import top_inner_products
from marketlake.llm.vectors import quantize
from tests.builders import values
from tests.llm.texts import (
    embeddings,
    collect_ordered,
    find_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_top_k_search_is_exact_across_shards_and_rounds(spark):
    """A third of the vectors are identical, and coarse quantization adds many more ties."""
    matrix = np.random.default_rng(1).standard_normal((900, 6)).astype(np.float32)
    matrix[::3], matrix[10] = matrix[0], 0
    vectors_df = embeddings(spark, matrix).withColumn(
        "embedding", quantize(col("embedding"), 2)
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, task_components=400
    )

    quantized = np.floor(2 * matrix).astype(int)
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (query_id, rank, vec_id, -neg_score)
        for query_id in range(0, 900, 5)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score, n)
                for n, score in enumerate(quantized @ quantized[query_id])
                if n != query_id
            )[:7],
            1,
        )
    ]


def test_search_handles_edge_cases_and_fewer_than_k_rows(spark):
    vectors = [[1.0, 2.0], [1.0, 2.0], [3.0], [], [9.0, 9.0], *INVALID_VECTORS]
    vectors_df = with_conflicting_columns(
        embeddings(spark, vectors, [0, 0, 1, 2, None, 4, 5, 6, 7])
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df, 20
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 0.0),
    ]


def search(
    points: np.ndarray, queries: np.ndarray, floor: int
) -> tuple[np.ndarray, int]:
    top_k = ball_tree.TopKResults(
        np.full(len(queries), floor), np.full(len(queries), -1), 3
    )
    sentinel_ids = np.full(len(queries), -2)
    num_scored = ball_tree.search(
        points, np.arange(len(points)), queries, sentinel_ids, top_k, 16, 4
    )
    return top_k.scores, num_scored


def test_ball_tree_prunes_using_bounds_and_shared_score_floor():
    points = np.random.default_rng(2).integers(-1_000, 1_000, (8_000, 3))
    scores, num_scored = search(points, points[:40], floor=-(10**9))
    assert (scores == -np.sort(-points[:40] @ points.T)[:, :3]).all()
    assert num_scored < 0.1 * 40 * 8_000
    assert search(points, points[:40], floor=10**7)[1] == 0


def test_scores_beyond_double_precision_are_exact():
    points = np.array([[2**31, n] for n in range(40)])
    assert search(points, points[[1]], floor=0)[0].tolist() == [
        [2**62 + n for n in (39, 38, 37)]
    ]


@pytest.fixture(scope="module")
def planted() -> np.ndarray:
    """Vector pairs on both sides of the cosine threshold, a dense cluster, and many duplicates."""
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((1_000, 64)))
    orthogonal = rng.standard_normal((1_000, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.88, 0.92, (1_000, 1))
    cluster = rng.standard_normal(64) + 0.1 * rng.standard_normal((500, 64))
    duplicates = np.tile(cluster[0], (500, 1))
    neighbors = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    return np.vstack([base, 5 * neighbors, cluster, duplicates]).astype(np.float32)


def test_links_have_no_false_positives_and_high_recall_near_threshold(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("marketlake.llm.pivot_index._PATCH_ROWS", 70)
    vectors_df = embeddings(spark, planted)
    index = PivotIndex(block_components=200 * 64)
    groups_df = find_near_duplicate_vectors(vectors_df, index)
    link_counts, components = (
        np.array(collect_ordered(groups_df, c, "vec_id"))
        for c in groups_df.columns[1:3]
    )

    adjacency = (
        normalize_rows(planted.astype(float)) @ normalize_rows(planted.astype(float)).T
        >= 0.9
    )
    expected_counts = adjacency.sum(axis=1) - 1
    assert (link_counts <= expected_counts).all() and link_counts[
        :2_000
    ].sum() >= 0.95 * expected_counts[:2_000].sum() > 800
    assert (link_counts[2_000:] == 999).all() and (components[2_000:] == 2_000).all()
    pairs = [(n, n + 1_000) for n in range(1_000) if link_counts[n]]
    assert components[:2_000].tolist() == list(
        find_connected_components(range(2_000), pairs).values()
    )
    recall = measure_link_recall(vectors_df, groups_df, index, every=10)
    assert recall == approx(
        link_counts[::10].sum() / expected_counts[::10].sum(), rel=1e-12
    )


def test_recall_at_threshold_stays_high_with_max_pivots(spark, monkeypatch):
    """Use as many pivots as the index would choose for a table of 17 million rows."""
    rng = np.random.default_rng(4)
    pivots = normalize_rows(rng.standard_normal((PivotIndex().max_pivots, 64)))
    monkeypatch.setattr("marketlake.llm.pivot_index._choose_pivots", lambda *_: pivots)
    base = normalize_rows(rng.standard_normal((1_000, 64)))
    orthogonal = rng.standard_normal((1_000, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    neighbors = 0.9001 * base + math.sqrt(1 - 0.9001**2) * orthogonal
    vectors_df = embeddings(spark, np.vstack([base, neighbors]).astype(np.float32))
    assert (
        0.98
        <= measure_link_recall(
            vectors_df, find_near_duplicate_vectors(vectors_df), every=1
        )
        <= 1
    )


def test_invalid_and_zero_vectors_are_kept_as_singletons(spark):
    chain = [[math.cos(angle), math.sin(angle)] for angle in (0.8, 0.4)] + [
        [3e38],
        [3e38],
    ]
    vectors = [*chain, [1.0], [0.0, -0.0], [0.0, 0.0], [], *INVALID_VECTORS]
    vectors_df = with_conflicting_columns(
        embeddings(spark, vectors, [0, 1, 2, 2, None, *range(3, 10)])
    )
    groups = values(
        find_near_duplicate_vectors(vectors_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert groups[:3] == [(0, 1, 0, True), (1, 2, 0, False), (2, 1, 0, False)]
    assert groups[3:] == [(n, 0, n, True) for n in range(3, 10)]
