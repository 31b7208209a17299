"""Test rolling statistics computed from lagged values against Spark's window aggregates."""

import math
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import avg, stddev_samp
from pytest import approx

from marketlake.analytics.performance import compute_volatility_and_beta
from marketlake.functions.windows import trailing_window
from marketlake.operators.indicators import MEAN_COLUMNS, add_indicators
from marketlake.schemas import BAR_KEY, INDEX_BARS
from tests.builders import (
    FIRST_DAY,
    exchange_timestamp,
    make_daily_bars,
    make_dataframe,
)
from tests.compare import assert_same_rows


def compute_risk_metrics(spark, prices, index_levels) -> dict[str, list]:
    index_rows = [
        {
            "bar_ts": exchange_timestamp(str(FIRST_DAY + timedelta(days=n))),
            "close_price": level,
        }
        for n, level in enumerate(index_levels)
    ]
    metrics_df = compute_volatility_and_beta(
        make_daily_bars(spark, {"A": prices}),
        make_dataframe(spark, index_rows, INDEX_BARS),
    )
    return metrics_df.orderBy("date").toArrow().to_pydict()


def test_indicators_match_window_aggregates_on_extreme_closes(spark):
    noise = np.random.default_rng(1).random(230)
    closes = {
        "HIGH": 1e5 + noise,
        "SPIKE": [*noise[:5], 1e15, *noise],
        "INFINITE": [1, math.inf, math.inf, 2, -math.inf, *noise],
        "SIGNED": noise - 0.5,
    }
    indicators = add_indicators(make_daily_bars(spark, closes))
    window_aggs = {
        "std_20": stddev_samp("close").over(trailing_window(20)),
        "avg_gain": avg("gain").over(trailing_window(14)),
        "avg_loss": avg("loss").over(trailing_window(14)),
        **{
            name: avg("close").over(trailing_window(size))
            for size, name in MEAN_COLUMNS.items()
        },
    }
    expected = indicators.withColumns(window_aggs)
    assert_same_rows(
        indicators.select(*BAR_KEY, *window_aggs),
        expected.select(*BAR_KEY, *window_aggs),
    )


def test_beta_is_two_when_stock_returns_are_double_index_returns(spark):
    log_returns = np.random.default_rng(2).standard_normal(90) / 100
    result = compute_risk_metrics(
        spark, np.exp(2 * log_returns.cumsum()), np.exp(log_returns.cumsum())
    )
    assert result["returns"] == [*range(20, 60), *[60] * 30]
    assert result["beta"] == approx([2] * 70)
    assert result["volatility"][-1] == approx(
        2 * log_returns[-60:].std(ddof=1) * math.sqrt(252)
    )


def test_constant_returns_have_zero_volatility_and_null_beta(spark):
    doubling_prices = [2.0**n for n in range(70)]
    result = compute_risk_metrics(spark, doubling_prices, doubling_prices)
    assert set(result["volatility"]) == {0.0} and set(result["beta"]) == {None}
