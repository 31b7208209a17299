"""Exact nearest-neighbour search for each stock's most correlated peer, with cluster pruning.

Correlation is the cosine similarity of unit vectors. Stocks are clustered into *cones* around a few
axes. Each stock is compared within its own cone first, then only with cones whose boundary is close
enough to contain a better peer. If the returns don't cluster, no cone can be pruned.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    pandas_udf,
    struct,
    xxhash64,
)

from marketlake.operators.skew import with_group_aggregates
from marketlake.operators.tiles import apply_to_tiles
from marketlake.operators.vectors import ReturnVectors, unit_vectors
from marketlake.sources.scratch import materialize

# Vectors per tile side, and query vectors per matrix multiplication (64 MB).
_BLOCK_SIZE = 32_768
_CHUNK_ROWS = 256
_FEWEST_CONES, _MOST_CONES = 16, 1_024
_SAMPLE_PER_CONE = 16
# Correlations that are equal to this many decimal places count as ties.
_DECIMALS = 9
# Added to every cone's radius to cover rounding error in angles and the tie tolerance.
_ANGLE_MARGIN = 1e-4


@dataclass(frozen=True)
class Cones:
    """Cluster index of unit ``axes``, angular ``radii`` and ``members`` labelled by ``cone``."""

    axes: np.ndarray
    radii: np.ndarray
    members: DataFrame

    @classmethod
    def around(cls, stocks: DataFrame, max_cones: int) -> "Cones":
        """Cluster non-empty ``stocks`` into up to ``max_cones`` cones by farthest-first traversal."""
        sample = (
            stocks.orderBy(xxhash64("symbol"))
            .limit(_SAMPLE_PER_CONE * max_cones)
            .toPandas()
        )
        vectors = unit_vectors(sample["returns"])
        axis_indices = [0]
        max_similarity = vectors @ vectors[0]
        while len(axis_indices) < max_cones and max_similarity.min() < math.cos(
            _ANGLE_MARGIN
        ):
            axis_indices.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, vectors @ vectors[axis_indices[-1]]
            )
        axes = vectors[axis_indices]

        @pandas_udf("cone int, angle double")
        def assign_cone(returns: pd.Series) -> pd.DataFrame:
            angles = _compute_angles(returns, axes)
            return pd.DataFrame(
                {"cone": angles.argmin(axis=1), "angle": angles.min(axis=1)}
            )

        assigned = stocks.withColumn("place", assign_cone("returns"))
        members = materialize(assigned.select("symbol", "returns", "place.*"))
        radii = np.zeros(len(axes))
        for cone, radius in members.groupBy("cone").max("angle").collect():
            radii[cone] = radius
        return cls(axes, radii + _ANGLE_MARGIN, members)

    def worth_visiting(
        self, current_peers: DataFrame, min_correlation: float
    ) -> DataFrame:
        """Pair each member with every other ``cone`` that could match or beat its current peer."""
        axes, radii = self.axes, self.radii

        @pandas_udf("array<int>")
        def find_candidate_cones(returns: pd.Series, threshold: pd.Series) -> pd.Series:
            is_candidate = (
                _compute_angles(returns, axes) - radii
                <= np.arccos(threshold.to_numpy())[:, None]
            )
            return pd.Series(map(np.flatnonzero, is_candidate))

        threshold = greatest("correlation", lit(min_correlation))
        other_cones = array_remove(
            find_candidate_cones("returns", threshold), col("cone")
        ).alias("cones")
        queries = self.members.join(current_peers, "symbol", "left").select(
            "symbol", "returns", other_cones
        )
        return materialize(queries).select(
            "symbol", "returns", explode("cones").alias("cone")
        )

    def best_peers(self, queries: DataFrame, min_correlation: float) -> DataFrame:
        """Return each query stock's best ``peer`` and ``correlation`` across its target cones."""

        def find_best_in_tile(
            query_block: pd.DataFrame, candidates: pd.DataFrame
        ) -> pd.DataFrame:
            symbols = candidates["symbol"].to_numpy()
            vectors = unit_vectors(candidates["returns"])
            results = []
            self_indices = pd.Index(symbols).get_indexer(query_block["symbol"])
            for start in range(0, len(query_block), _CHUNK_ROWS):
                chunk = query_block[start : start + _CHUNK_ROWS]
                self_cols = self_indices[start:][:_CHUNK_ROWS]
                scores = (unit_vectors(chunk["returns"]) @ vectors.T).round(_DECIMALS)
                scores[np.flatnonzero(self_cols >= 0), self_cols[self_cols >= 0]] = (
                    -np.inf
                )
                # Candidates are sorted, so argmax breaks ties by the smallest symbol.
                best = {
                    "peer": symbols[scores.argmax(axis=1)],
                    "correlation": scores.max(axis=1),
                }
                meets_threshold = best["correlation"] >= min_correlation
                results.append(chunk[["symbol"]].assign(**best)[meets_threshold])
            return pd.concat(results)

        schema = "symbol string, peer string, correlation double"
        return _select_best_peer(
            apply_to_tiles(
                queries, self.members, "cone", find_best_in_tile, schema, _BLOCK_SIZE
            )
        )


def find_nearest_peers(
    vectors: ReturnVectors, min_correlation: float = 0.5
) -> DataFrame:
    """Return each stock's most correlated ``peer``, or null if none reaches ``min_correlation``.

    Ties go to the smaller symbol. Identical return vectors are deduplicated before the search.
    """
    if not vectors.count:
        return vectors.rows.select("symbol", col("symbol").alias("peer"))
    symbol = col("symbol")
    canonical_symbol = col("first")
    stocks = materialize(
        with_group_aggregates(vectors.rows, "returns", "symbol", first=(F.min, symbol))
    )
    max_cones = min(
        max(math.ceil(vectors.count / _BLOCK_SIZE), _FEWEST_CONES), _MOST_CONES
    )
    cones = Cones.around(stocks.where(symbol == canonical_symbol), max_cones)
    same_cone_peers = materialize(cones.best_peers(cones.members, min_correlation))
    cross_cone_peers = cones.best_peers(
        cones.worth_visiting(same_cone_peers, min_correlation), min_correlation
    )

    canonical_peers = materialize(
        _select_best_peer(same_cone_peers.union(cross_cone_peers))
    ).withColumnRenamed("symbol", "first")
    duplicate_pairs = stocks.where(symbol != canonical_symbol).selectExpr(
        "stack(2, symbol, first, first, symbol)", "1D"
    )
    candidates = stocks.join(canonical_peers, "first", "left").select(
        "symbol", "peer", "correlation"
    )
    return _select_best_peer(candidates.union(duplicate_pairs)).drop("correlation")


def _compute_angles(returns: pd.Series, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors(returns) @ axes.T, -1, 1))


def _select_best_peer(candidates: DataFrame) -> DataFrame:
    sort_key = struct(isnull("peer"), -col("correlation"), "peer")
    return candidates.groupBy("symbol").agg(
        min_by("peer", sort_key).alias("peer"),
        F.max("correlation").alias("correlation"),
    )
