"""Tests for peer groups, correlated pairs and factors against the full correlation matrix."""

from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, map_from_arrays
from pytest import approx

from marketlake.analytics.correlation import (
    find_correlated_pairs,
    compute_liquid_correlation_matrix,
    find_peer_groups,
)
from marketlake.analytics.peers import Cones, find_nearest_peers
from marketlake.definitions import build_sql_definition
from marketlake.models.factors import principal_factors
from marketlake.operators.queries import clean_bars
from marketlake.operators.tiles import compare_in_tiles
from marketlake.operators.vectors import return_vectors, year_to_date_vectors
from marketlake.schemas import STRING, struct
from tests.builders import FIRST_DAY, april, make_daily_bars, make_dataframe, values
from tests.compare import assert_same_rows, run_sql

STOCKS, DAYS = 1_300, 40
SYMBOLS = [f"S{n:04}" for n in range(STOCKS)]


@pytest.fixture(scope="module")
def returns() -> np.ndarray:
    """Synthetic returns: ten-stock sectors from high to low correlation, and exact duplicates."""
    rng = np.random.default_rng(5)
    sectors = np.repeat(rng.standard_normal((STOCKS // 10, DAYS)), 10, axis=0)
    noise = rng.standard_normal((STOCKS, DAYS)) * np.geomspace(0.2, 3, STOCKS)[:, None]
    matrix = (sectors + noise) / 100
    matrix[:60] = matrix[0]
    return rng.permutation(matrix)


@pytest.fixture(scope="module")
def vectors(spark, returns):
    prices = {
        symbol: [1.0, *np.exp(row.cumsum())] for symbol, row in zip(SYMBOLS, returns)
    }
    bars_df = make_daily_bars(
        spark, prices | {"FLAT": [5] * (DAYS + 1), "SHORT": range(1, 31)}
    )
    return return_vectors(bars_df, FIRST_DAY, FIRST_DAY + timedelta(days=DAYS))


def test_return_vectors_match_sql_definition(spark, odd_dir):
    vectors = year_to_date_vectors(clean_bars(spark, odd_dir), april(5))
    exploded_returns = explode(map_from_arrays(lit(vectors.dates), "returns")).alias(
        "date", "x"
    )
    assert vectors.count
    assert_same_rows(
        vectors.rows.select("symbol", exploded_returns),
        run_sql(build_sql_definition("return_vectors"), odd_dir),
    )


def test_nearest_peers_and_groups_match_brute_force(vectors, returns):
    matrix = np.corrcoef(returns).round(9) - 3 * np.eye(STOCKS)
    peers = {
        symbol: SYMBOLS[row.argmax()] if row.max() >= 0.5 else None
        for symbol, row in zip(SYMBOLS, matrix)
    }
    components = {symbol: {symbol} for symbol in SYMBOLS}
    for symbol, peer in peers.items():
        merged = components[symbol] | components[peer or symbol]
        components |= dict.fromkeys(merged, merged)

    groups_df = find_peer_groups(find_nearest_peers(vectors))

    assert None in peers.values()
    assert values(groups_df, "symbol", "peer", "group_id", "group_size") == [
        (symbol, peers[symbol], min(components[symbol]), len(components[symbol]))
        for symbol in SYMBOLS
    ]


def test_peer_search_prunes_other_cones_for_tightly_clustered_sectors(spark):
    rng = np.random.default_rng(6)
    matrix = np.repeat(rng.standard_normal((16, DAYS)), 50, axis=0)
    matrix += 0.3 * rng.standard_normal(matrix.shape)
    stocks_df = spark.createDataFrame(
        zip(SYMBOLS, matrix.tolist()), ["symbol", "returns"]
    )
    cones = Cones.around(stocks_df, 16)
    local_peers_df = cones.best_peers(cones.members, 0.5)
    assert len(cones.axes) == 16 and cones.worth_visiting(local_peers_df, 0.5).isEmpty()
    peer_indices = (np.corrcoef(matrix) - np.eye(len(matrix))).argmax(axis=1)
    assert values(local_peers_df, "symbol", "peer") == [
        (s, SYMBOLS[n]) for s, n in zip(SYMBOLS, peer_indices)
    ]


def test_small_market_uses_hash_buckets_with_high_recall(spark, market_dir):
    vectors = year_to_date_vectors(clean_bars(spark, market_dir), april(5))
    with patch(
        "marketlake.analytics.correlation.compare_in_tiles", wraps=compare_in_tiles
    ) as spy:
        num_pairs = find_correlated_pairs(vectors).count()
    matrix = np.corrcoef([row.returns for row in vectors.rows.collect()])
    assert num_pairs >= 0.9 * np.triu(matrix >= 0.9, k=1).sum() > 0
    assert spy.call_args.args[0].agg(F.max("bucket_size")).first()[0] < vectors.count


def test_long_peer_chain_forms_one_group(spark):
    chain = SYMBOLS[:70]
    edges = [
        {"symbol": s, "peer": peer} for s, peer in zip(chain, [*chain[1:], chain[-2]])
    ]
    groups_df = find_peer_groups(
        make_dataframe(spark, edges, struct(symbol=STRING, peer=STRING))
    )
    assert values(groups_df, "group_id", "group_size") == [(chain[0], 70)] * 70


@pytest.mark.parametrize("bucket_size", [25, 2_048])
def test_correlated_pairs_are_correct_and_unique_with_high_recall(
    vectors, returns, bucket_size
):
    matrix = np.corrcoef(returns)
    expected_pairs = {
        (SYMBOLS[a], SYMBOLS[b]): matrix[a, b]
        for a, b in np.argwhere(np.triu(matrix >= 0.9, k=1))
    }
    rows = find_correlated_pairs(vectors, bucket_size=bucket_size).collect()
    actual_pairs = {(a, b): correlation for a, b, correlation in rows}
    assert len(rows) == len(actual_pairs) >= 0.99 * len(expected_pairs)
    assert actual_pairs == approx({pair: expected_pairs[pair] for pair in actual_pairs})


def test_factors_are_the_leading_singular_vectors(vectors, returns):
    centred = returns - returns.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    directions = np.linalg.svd(unit_vectors, full_matrices=False).Vh[:3].T
    directions *= np.sign((unit_vectors @ directions).sum(axis=0))
    loadings = unit_vectors @ directions

    factors = principal_factors(vectors)

    rows = values(factors.loadings, "symbol", "factor", "loading", "explained")
    assert [row[2] for row in rows] == approx(loadings.ravel(), abs=1e-8)
    assert [row[3] for row in rows[:3]] == approx((loadings**2).mean(axis=0))
    by_date = values(factors.values, "date", "factor", "value")
    assert [row[2] for row in by_date] == approx(directions.ravel(), abs=1e-8)


def test_liquid_matrix_selects_most_traded_stocks_and_is_null_for_constant_prices(
    spark,
):
    alternating = [100, 110] * 20
    closes = {
        "A": alternating,
        "B": alternating[::-1],
        "C": alternating,
        "FLAT": [200] * 40,
        "NEW": [1e9],
    }
    matrix_df = compute_liquid_correlation_matrix(
        make_daily_bars(spark, closes), stocks=4
    )
    assert values(matrix_df, "symbol_a", "symbol_b", "common_dates", "correlation") == [
        ("A", "B", 39, approx(-1)),
        ("A", "FLAT", 39, None),
        ("B", "FLAT", 39, None),
    ]
