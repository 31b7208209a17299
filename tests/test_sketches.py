"""Tests for sketch estimates against exact results, on synthetic data exceeding sketch capacity."""

import numpy as np
from pytest import approx

from marketlake.analytics import sketches
from marketlake.operators.indicators import add_indicators
from marketlake.operators.queries import clean_bars
from tests.builders import make_raw_bar, raw_bars, values


def test_return_quantiles_are_within_rank_error_tolerance(spark, market_dir, odd_dir):
    bars_df = clean_bars(spark, market_dir).union(clean_bars(spark, odd_dir))
    returns_pdf = (
        add_indicators(bars_df)
        .selectExpr("string(date) AS day", "daily_return")
        .toPandas()
    )
    returns_pdf = returns_pdf[np.isfinite(returns_pdf["daily_return"])]
    returns_by_period = dict(list(returns_pdf.groupby(returns_pdf["day"].str[:7]))) | {
        "all": returns_pdf
    }

    rows = sketches.estimate_return_quantiles(bars_df).collect()

    assert len(rows) == len(returns_by_period) * len(sketches.PERCENTILES)
    for period, percentile, count, estimate in rows:
        returns = returns_by_period[period]["daily_return"]
        min_rank = (returns < estimate).sum() + 1
        max_rank = (returns <= estimate).sum()
        tolerance = 0.001 * count + 1
        assert count == len(returns) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_active_symbol_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    raw_df = spark.range(120_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-31' + make_dt_interval(CAST(id DIV 60000 AS INT)) AS bar_time",
        "string(id % 100000) AS symbol",
        "1 AS volume",
    )

    def estimate_counts(df) -> dict:
        estimates_df = sketches.estimate_active_symbols(
            sketches.build_daily_symbol_sketches(df)
        )
        return dict(values(estimates_df, "period", "symbols"))

    exact_counts = dict.fromkeys(
        ["2024-01-31", "2024-02-01", "2024-01", "2024-02"], 60_000
    )
    assert estimate_counts(raw_df) == approx(
        exact_counts | {"2024": 100_000, "all": 100_000}, rel=0.03
    )
    assert estimate_counts(raw_df.union(raw_df).repartition(3)) == estimate_counts(
        raw_df
    )


def test_active_symbols_use_exact_matching_and_require_volume(spark):
    traded_bars = [
        make_raw_bar("2024-04-05", symbol, None, volume=1)
        for symbol in ("", "A", "A", "a", None)
    ]
    raw_df = raw_bars(
        spark, *traded_bars, make_raw_bar("2024-04-05", "IDLE", 1.0, volume=0)
    )
    estimates_df = sketches.estimate_active_symbols(
        sketches.build_daily_symbol_sketches(raw_df)
    )
    assert values(estimates_df, "raw_rows", "symbols") == [(4, 3)] * 4


def test_finds_heavy_hitters_among_many_low_frequency_tickers(spark):
    feed_df = spark.range(300_000).selectExpr(
        "TIMESTAMP '2023-12-31 18:30:00Z' AS fetched_at",
        """CASE WHEN id % 100 = 0 THEN '' WHEN id % 100 > 66 THEN 'FLOOD'
                WHEN id % 300 = 1 THEN 'LIGHT' ELSE string(id) END AS ticker""",
    )
    heavy_hitters_df = sketches.find_heavy_hitter_tickers(feed_df)
    assert values(
        heavy_hitters_df, "year", "ticker", "year_rows", "estimated_rows"
    ) == [
        (2024, "", 300_000, approx(3_000, abs=300)),
        (2024, "FLOOD", 300_000, approx(99_000, abs=300)),
    ]
