"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

# Pad each radius well beyond floating-point error so that no true result is pruned.
_ROUNDING_MARGIN = 1e-9


class BallTreeNode:
    """A node of a ball tree: the ``rows`` of a matrix that lie within ``radius`` of ``centre``."""

    def __init__(
        self, points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
    ):
        self.rows = np.arange(len(points)) if rows is None else rows
        self.centre, self.radius, projections = _compute_bounding_ball(
            points[self.rows].astype(np.float64)
        )
        halves = (
            np.array_split(self.rows[np.argsort(projections)], 2)
            if len(projections) > leaf_size
            else ()
        )
        self.children = [BallTreeNode(points, leaf_size, half) for half in halves]

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf."""
        if not self.children:
            yield self.rows
        for child in self.children:
            yield from child.leaves()


class TopKResults:
    """Running top-k ``scores`` and ``ids`` per query, by descending score, then ascending id."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        """Initialize all k slots with each query's threshold, which candidates must outrank."""
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ):
        """Merge a queries-by-candidates score matrix into the top k, where ``mask`` is true."""
        k = self.ids.shape[1]
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_better = mask & (
            (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        )
        rows_to_prune = np.flatnonzero(np.count_nonzero(is_better, axis=1) > 2 * k)
        if len(rows_to_prune):
            candidates = np.where(
                is_better[rows_to_prune],
                scores[rows_to_prune],
                kth_score[rows_to_prune],
            )
            is_better[rows_to_prune] &= (
                candidates >= np.partition(candidates, -k, axis=1)[:, [-k]]
            )

        row, column = np.nonzero(is_better)
        updated_queries = np.sort(query_indices[is_better.any(axis=1)])
        all_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[row]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )


def search(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    results: TopKResults,
    leaf_size: int = 256,
    batch_size: int = 256,
) -> int:
    """Update ``results`` with the best ``points`` and return the number of scores computed.

    Scores within a node are bounded above by ``query . centre + |query| * radius``. Similar queries
    traverse the tree as a batch, best-first by that bound, and a node is pruned for a query once
    its bound is below the query's kth score. Points with the query's own id are excluded.
    """
    tree = BallTreeNode(points, leaf_size)
    num_scored = 0
    tiebreaker = count()
    float_queries = queries.astype(np.float64)
    norms = np.linalg.norm(float_queries, axis=1)
    # Prefer float64: it multiplies fastest and is exact for integer products up to 2 ** 53.
    fits_float64 = norms.max() * (np.linalg.norm(tree.centre) + tree.radius) < 2**53
    query_matrix = float_queries if fits_float64 else queries

    for batch in BallTreeNode(float_queries, batch_size).leaves():
        heap = [(0.0, next(tiebreaker), tree, batch, np.full(len(batch), np.inf))]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= results.scores[active, -1]]
            if not len(active):
                continue
            for child in node.children:
                bounds = (
                    float_queries[active] @ child.centre + norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                scores = (
                    query_matrix[active]
                    @ points[node.rows].astype(query_matrix.dtype).T
                )
                non_self_mask = query_ids[active, None] != ids[node.rows]
                results.offer(
                    active, scores.astype(points.dtype), ids[node.rows], non_self_mask
                )
                num_scored += scores.size
    return num_scored


def _compute_bounding_ball(points: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the centre, radius and projections onto the axis between two distant points."""
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    first_pivot = points[distances.argmax()]
    second_pivot = points[np.linalg.norm(points - first_pivot, axis=1).argmax()]
    radius = distances.max() + _ROUNDING_MARGIN * (
        distances.max() + np.linalg.norm(centre)
    )
    return centre, radius, points @ (first_pivot - second_pivot)
