"""Pairwise return correlations and peer groups."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    unix_date,
    when,
)

from marketlake.functions.numbers import is_finite_positive, ordered_sum
from marketlake.operators.returns import with_log_returns
from marketlake.operators.skew import with_group_aggregates
from marketlake.operators.tiles import Tile, compare_in_tiles
from marketlake.operators.vectors import MIN_RETURNS, ReturnVectors, unit_vectors
from marketlake.sources.scratch import materialize

# Number of rows from a block in each matrix multiplication.
_CHUNK_ROWS = 256
_LIQUID_BLOCK_SIZE = 50
_HYPERPLANE_SEED = 7
_MIN_HASH_BITS = 4


def compute_liquid_correlation_matrix(
    bars: DataFrame, stocks: int = 200, min_common_dates: int = MIN_RETURNS
) -> DataFrame:
    """Correlate the returns of the top stocks by turnover, using each pair's common dates."""
    is_traded = is_finite_positive("close") & (col("volume") > 0)
    return_day = when(col("log_return").isNotNull(), unix_date("date"))
    liquid_stocks = (
        with_log_returns(bars)
        .groupBy("symbol")
        .agg(
            ordered_sum(when(is_traded, col("close") * col("volume"))).alias(
                "turnover"
            ),
            collect_list(return_day).alias("days"),
            collect_list("log_return").alias("returns"),
        )
        .orderBy(desc("turnover"), "symbol")
        .limit(stocks)
    )
    pairs = compare_in_tiles(
        _assign_single_bucket(liquid_stocks, stocks),
        partial(_correlate_on_common_dates, min_common_dates=min_common_dates),
        "one string, other string, common_dates int, correlation double",
        _LIQUID_BLOCK_SIZE,
    )
    return pairs.select(*_ordered_pair(), "common_dates", "correlation")


def find_peer_groups(peers: DataFrame) -> DataFrame:
    """Find connected components of the nearest-``peer`` graph, labelled by their smallest symbol.

    Correlation never decreases along a chain of nearest peers, so every chain ends in a pair of
    mutual nearest peers. Pointer jumping reaches that pair in O(log n) joins.
    """
    edges = materialize(peers.withColumn("root", coalesce("peer", "symbol")))
    symbol = col("symbol")
    root = col("root")
    next_root = col("next_root")
    is_terminal = next_root == symbol
    edges = materialize(
        _with_next_root(edges.withColumn("settled", lit(False))).select(
            "symbol",
            "peer",
            when(is_terminal, least(symbol, root)).otherwise(next_root).alias("root"),
            is_terminal.alias("settled"),
        )
    )
    while not edges.where(~col("settled")).isEmpty():
        edges = materialize(
            _with_next_root(edges).select(
                "symbol",
                "peer",
                next_root.alias("root"),
                col("next_settled").alias("settled"),
            )
        )
    groups = with_group_aggregates(
        edges, "root", "symbol", group_id=(F.min, symbol), group_size=(F.sum, lit(1))
    )
    return groups.select("symbol", "peer", "group_id", "group_size")


def find_correlated_pairs(
    vectors: ReturnVectors,
    min_correlation: float = 0.9,
    false_negative_rate: float = 0.001,
    bucket_size: int = 2_048,
) -> DataFrame:
    """Find nearly all pairs at or above ``min_correlation``, with their exact correlations.

    Random-hyperplane LSH (Charikar, 2002) hashes the stocks into at least 16 buckets, using more if
    needed to keep the average size within ``bucket_size``. Only stocks in the same bucket are
    compared. The number of independent bands is chosen so that a pair at the threshold is missed
    with probability at most ``false_negative_rate``.
    """
    bits = math.ceil(math.log2(max(vectors.count / bucket_size, 2**_MIN_HASH_BITS)))
    collision_prob = (1 - math.acos(min_correlation) / math.pi) ** bits
    bands = (
        math.ceil(math.log(false_negative_rate, 1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    shape = (len(vectors.dates), bands, bits)
    hyperplanes = np.random.default_rng(_HYPERPLANE_SEED).standard_normal(shape)

    @pandas_udf("array<long>")
    def hash_to_buckets(returns: pd.Series) -> pd.Series:
        sign_bits = np.tensordot(unit_vectors(returns), hyperplanes, axes=1) > 0
        return pd.Series(
            list(sign_bits @ (1 << np.arange(bits)) + (np.arange(bands) << bits))
        )

    hashed = materialize(vectors.rows.withColumn("buckets", hash_to_buckets("returns")))
    assignments = hashed.select("symbol", posexplode("buckets").alias("band", "bucket"))
    with_sizes = with_group_aggregates(
        assignments, "bucket", "symbol", bucket_size=(F.sum, lit(1))
    )
    prior_buckets = F.slice("buckets", 1, col("band")).alias("earlier")
    pairs = compare_in_tiles(
        with_sizes.join(hashed, "symbol").select(
            "symbol", "returns", "bucket", "bucket_size", prior_buckets
        ),
        partial(_find_pairs_in_tile, min_correlation=min_correlation),
        "one string, other string, correlation double",
        block_size=2 * bucket_size,
    )
    return pairs.select(*_ordered_pair(), "correlation")


def _assign_single_bucket(df: DataFrame, size: int) -> DataFrame:
    return df.withColumns({"bucket": lit(0), "bucket_size": lit(size)})


def _ordered_pair() -> tuple[Column, Column]:
    return least("one", "other").alias("symbol_a"), greatest("one", "other").alias(
        "symbol_b"
    )


def _with_next_root(edges: DataFrame) -> DataFrame:
    targets = edges.select("symbol", "root", "settled").toDF(
        "root", "next_root", "next_settled"
    )
    return edges.join(targets, "root")


def _iter_correlation_chunks(tile: Tile) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a tile's correlation matrix in row chunks, as ``(row offset, chunk)`` tuples.

    In diagonal tiles, self-pairs and duplicates are masked with ``-inf`` so each pair appears once.
    """
    left = unit_vectors(tile.left["returns"])
    right = unit_vectors(tile.right["returns"])
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS] @ right.T
        if tile.diagonal:
            chunk[np.tri(*chunk.shape, k=start, dtype=bool)] = -np.inf
        yield start, chunk


def _find_pairs_in_tile(tile: Tile, min_correlation: float) -> pd.DataFrame:
    """Return the tile's correlated pairs, skipping those that collided in an earlier band."""
    left_prior_buckets = np.stack(tile.left["earlier"].to_numpy())
    right_prior_buckets = np.stack(tile.right["earlier"].to_numpy())
    results = []
    for start, chunk in _iter_correlation_chunks(tile):
        rows, columns = np.nonzero(chunk >= min_correlation)
        is_new = (left_prior_buckets[start + rows] != right_prior_buckets[columns]).all(
            axis=1
        )
        rows, columns = rows[is_new], columns[is_new]
        pairs = {
            "one": tile.left["symbol"].to_numpy()[start + rows],
            "other": tile.right["symbol"].to_numpy()[columns],
            "correlation": chunk[rows, columns],
        }
        results.append(pd.DataFrame(pairs))
    return pd.concat(results)


def _correlate_on_common_dates(tile: Tile, min_common_dates: int) -> pd.DataFrame:
    """Correlate each pair on its common dates; pandas returns NaN if either series is constant."""
    stocks = tile.left if tile.diagonal else pd.concat([tile.left, tile.right])
    returns = pd.DataFrame(
        {
            stock.symbol: pd.Series(stock.returns, index=stock.days)
            for stock in stocks.itertuples()
        }
    )
    not_null = returns.notna().to_numpy(dtype=float)
    overlap_counts = not_null.T @ not_null
    left_idx, right_idx = np.nonzero(np.triu(overlap_counts >= min_common_dates, k=1))
    if not tile.diagonal:
        is_cross_block = (left_idx < len(tile.left)) & (right_idx >= len(tile.left))
        left_idx = left_idx[is_cross_block]
        right_idx = right_idx[is_cross_block]
    return pd.DataFrame(
        {
            "one": returns.columns[left_idx],
            "other": returns.columns[right_idx],
            "common_dates": overlap_counts[left_idx, right_idx].astype("int32"),
            "correlation": returns.corr().to_numpy()[left_idx, right_idx],
        }
    )
