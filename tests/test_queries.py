"""Smoke tests for the registered queries on edge-case rows and empty tables."""

import pytest

from marketlake.definitions import find_definition_files
from marketlake.registry import named_queries

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_definition_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# These queries need 200-bar windows, years of history or 100 symbols to be fully exercised.
LARGE_DATASET_QUERIES = [
    "adjusted_indicators",
    "batch_coverage",
    "batch_manifest",
    "crossover_signals",
    "crossover_window_sweep",
    "ingest_summary",
    "liquid_correlations",
    "lookback_drift",
    "market_breadth",
    "momentum_deciles",
    "recoverable_bars",
    "rolling_volatility_beta",
    "screener_snapshot",
    "silver_as_known",
    "silver_backfill",
    "silver_daily",
    "split_audit",
    "top_movers",
    "value_at_risk",
    "yearly_highs_lows",
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_handles_edge_case_rows(spark, odd_dir, name):
    QUERIES[name](spark, odd_dir).collect()


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
