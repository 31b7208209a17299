"""Predefined analytics queries over a directory of landing tables.

Queries that persist a table overwrite ``path``, defaulting to the session's scratch directory.
"""

import logging
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import (
    correlation,
    market,
    peers,
    performance,
    portfolio,
    recursive,
    risk,
    series,
    signals,
    sketches,
    studies,
    technical,
)
from marketlake.operators.queries import clean_bars
from marketlake.operators.vectors import year_to_date_vectors
from marketlake.schemas import ADJUSTED_CLOSES, CLOSES
from marketlake.settings import AS_OF, UTC_OFFSET
from marketlake.sources.landing import Landing, Tables
from marketlake.sources.parquet import replace_table
from marketlake.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

MIDDAY = datetime.combine(AS_OF, time(12), timezone(UTC_OFFSET))


def silver_as_known(
    spark: SparkSession, tables: Tables, known_at: datetime = MIDDAY
) -> DataFrame:
    """Return a point-in-time snapshot of each symbol's latest close and indicators."""
    return series.get_latest_bars_known_at(
        Landing.of(spark, tables).quote_feed, known_at
    )


def calendar_filled_closes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Align each symbol to the trading calendar, forward-filling closes for missing sessions."""
    bars = clean_bars(spark, tables, CLOSES)
    return series.forward_fill_sessions(bars, Landing.of(spark, tables).index_bars)


def period_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return series.resample(clean_bars(spark, tables))


def split_adjusted_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return split-adjusted history, using the bronze split and dividend columns."""
    return series.adjust_for_splits(Landing.of(spark, tables).bronze_bars)


def adjusted_indicators(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the silver-layer price indicators on the adjusted close."""
    return technical.compute_adjusted_indicators(
        clean_bars(spark, tables, ADJUSTED_CLOSES)
    )


def range_volume_indicators(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute true range, the stochastic oscillator and on-balance volume."""
    return technical.compute_range_volume_indicators(clean_bars(spark, tables))


def yearly_highs_lows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each bar's 52-week closing high and low, and flag new highs and lows."""
    return technical.compute_52_week_extremes(clean_bars(spark, tables, CLOSES))


def recursive_ema_macd(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute recursive exponential moving averages and the resulting MACD."""
    return recursive.compute_exponential_macd(clean_bars(spark, tables, CLOSES))


def smoothed_rsi(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the standard RSI with Wilder's smoothing."""
    return recursive.compute_wilder_rsi(clean_bars(spark, tables, CLOSES))


def crossover_signals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find golden crosses, death crosses and MACD signal-line crossovers."""
    return signals.find_crossovers(clean_bars(spark, tables, CLOSES))


def rsi_episodes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each stock's overbought and oversold periods."""
    return signals.find_rsi_episodes(clean_bars(spark, tables, CLOSES))


def trend_reversals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find trend reversals using a 10% trailing stop."""
    return signals.find_reversals(clean_bars(spark, tables, ADJUSTED_CLOSES))


def screener_snapshot(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF, path: str | None = None
) -> DataFrame:
    """Write and return each symbol's latest indicators and market-wide RSI percentile."""
    snapshot = market.build_screener(clean_bars(spark, tables, CLOSES), as_of)
    return replace_table(snapshot, path or new_scratch_path(spark, "screener"))


def top_movers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each day's top ten gainers, losers and volume surges."""
    return market.build_leaderboards(clean_bars(spark, tables, CLOSES))


def market_breadth(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count daily advances, declines and stocks above their moving averages."""
    return market.compute_market_breadth(clean_bars(spark, tables, CLOSES))


def turnover_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate turnover by month, by year and overall."""
    return market.compute_turnover_by_period(clean_bars(spark, tables, CLOSES))


def equal_weight_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute an equal-weighted geometric index of all stocks."""
    return market.compute_geometric_index(clean_bars(spark, tables, ADJUSTED_CLOSES))


def trailing_returns(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Compute each symbol's adjusted return over periods from one month to ten years."""
    return performance.compute_period_returns(
        clean_bars(spark, tables, ADJUSTED_CLOSES), as_of
    )


def max_drawdown(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return performance.compute_max_drawdowns(clean_bars(spark, tables, ADJUSTED_CLOSES))


def rolling_volatility_beta(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each stock's volatility and beta to the index over a rolling 60-return window."""
    index_bars = Landing.of(spark, tables).index_bars
    return performance.compute_volatility_and_beta(
        clean_bars(spark, tables, ADJUSTED_CLOSES), index_bars
    )


def value_at_risk(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each stock's daily value at risk and expected shortfall, with the realised loss."""
    risk_metrics = materialize(
        risk.compute_historical_risk(clean_bars(spark, tables, ADJUSTED_CLOSES))
    )
    log.info(
        "shares of breaches: %s",
        sorted(risk.compute_breach_rates(risk_metrics).collect()),
    )
    return risk_metrics


def portfolio_backtest(
    spark: SparkSession, tables: Tables, path: str | None = None
) -> DataFrame:
    """Backtest the RSI strategy, write its positions table and return the daily P&L."""
    backtest = materialize(
        portfolio.trade_rsi_signals(clean_bars(spark, tables, ADJUSTED_CLOSES))
    )
    replace_table(
        portfolio.build_positions(backtest),
        path or new_scratch_path(spark, "positions"),
    )
    return portfolio.compute_daily_pnl(backtest)


def breakout_forward_returns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns for closes outside or inside Bollinger bands."""
    return studies.compute_returns_after_breakouts(
        clean_bars(spark, tables, ADJUSTED_CLOSES)
    )


def crossover_window_sweep(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backtest moving-average crossovers per symbol for all pairs of silver-layer window sizes."""
    return studies.backtest_crossover_rules(clean_bars(spark, tables, ADJUSTED_CLOSES))


def momentum_deciles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute next-month performance for each month's three-month momentum deciles."""
    return studies.compute_momentum_deciles(clean_bars(spark, tables, ADJUSTED_CLOSES))


def similar_chart_shapes(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Find the 100 windows of 20 bars most similar to the index's latest window."""
    bars = clean_bars(spark, tables, ADJUSTED_CLOSES)
    index_bars = Landing.of(spark, tables).index_bars
    return studies.find_windows_similar_to_index(bars, index_bars, as_of)


def liquid_correlations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the return correlation matrix of the top 200 stocks by turnover."""
    return correlation.compute_liquid_correlation_matrix(
        clean_bars(spark, tables, ADJUSTED_CLOSES)
    )


def comovement_groups(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Cluster stocks by linking each to its most correlated peer on year-to-date returns."""
    vectors = year_to_date_vectors(clean_bars(spark, tables, ADJUSTED_CLOSES), as_of)
    return correlation.find_peer_groups(peers.find_nearest_peers(vectors))


def approx_correlated_pairs(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Find nearly all stock pairs with a year-to-date return correlation of at least 0.9."""
    bars = clean_bars(spark, tables, ADJUSTED_CLOSES)
    return correlation.find_correlated_pairs(year_to_date_vectors(bars, as_of))


def approx_return_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate percentiles of all daily returns, per month and overall."""
    return sketches.estimate_return_quantiles(clean_bars(spark, tables, CLOSES))


def approx_active_symbols(
    spark: SparkSession, tables: Tables, path: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct traded symbols per day, month, year and overall."""
    daily = sketches.build_daily_symbol_sketches(Landing.of(spark, tables).bronze_bars)
    stored = replace_table(daily, path or new_scratch_path(spark, "symbol-sketches"))
    return sketches.estimate_active_symbols(stored)


def approx_heavy_tickers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each year's heavy-hitter tickers in the quote feed, with estimated row counts."""
    return sketches.find_heavy_hitter_tickers(Landing.of(spark, tables).quote_feed)
