"""Test bar cleaning and indicators on series short enough to verify by hand."""

import math

from pyspark.sql.functions import col
from pytest import approx

from marketlake.functions.windows import recency_rank
from marketlake.operators.cleaning import clean
from marketlake.operators.indicators import add_indicators, latest_indicators
from marketlake.operators.queries import clean_bars
from tests.builders import april, make_daily_bars, make_raw_bar, raw_bars, values
from tests.compare import assert_same_rows


def compute_indicators(spark, closes, volumes=None) -> dict[str, list]:
    bars = make_daily_bars(spark, {"AAA": closes}, volumes)
    return add_indicators(bars).orderBy("date").toArrow().to_pydict()


def test_clean_deduplicates_to_complete_row_with_highest_volume(spark):
    raw_df = raw_bars(
        spark,
        make_raw_bar("2024-04-01", "AAA", 10.5, volume=100),
        make_raw_bar("2024-04-01 15:30", "AAA", 10.7, volume=90),
        make_raw_bar("2024-04-01", "aaa", 10.0),
        make_raw_bar("2024-04-02", "AAA", None, volume=999),
        make_raw_bar("2024-04-02", "AAA", 12.0),
        make_raw_bar("2024-04-02", "AAA", -1.0, volume=-5),
        make_raw_bar("2024-04-03", "AAA", math.nan),
        make_raw_bar("2024-04-03", None, 10.0),
        make_raw_bar(None, "AAA", 10.0),
    )
    assert values(clean(raw_df), "symbol", "date", "close") == [
        ("AAA", april(1), 10.5),
        ("AAA", april(2), -1.0),
        ("aaa", april(1), 10.0),
    ]


def test_clean_is_idempotent(spark, odd_dir):
    bars = clean_bars(spark, odd_dir)
    assert_same_rows(
        clean(bars.withColumnRenamed("date", "bar_time").repartition(5)), bars
    )


def test_indicators_are_computed_over_partial_windows(spark):
    result = compute_indicators(spark, [10, 12, 11, 11, 14], [100, 200, 0, None, 300])
    assert result["sma_20"] == result["sma_200"] == approx([10, 11, 11, 11, 11.6])
    assert result["rsi_14"] == approx([100, 100, 200 / 3, 200 / 3, 250 / 3])
    assert result["bollinger_upper"] == approx(
        [None, 13.828427, 13, 12.632993, 14.63315]
    )
    assert result["daily_return"] == approx([None, 0.2, -1 / 12, 0, 3 / 11])
    assert result["volume_sma_20"] == approx([100, 150, 100, 100, 150])
    assert result["volume_ratio"] == approx([1, 4 / 3, 0, None, 2])


def test_indicators_use_expected_window_sizes(spark):
    result = compute_indicators(spark, range(1, 251))
    latest_averages = [
        result[name][-1] for name in ("sma_20", "sma_50", "sma_200", "ema_12", "ema_26")
    ]
    assert latest_averages == [240.5, 225.5, 150.5, 244.5, 237.5]
    assert result["macd"][11:13] == [0, 0.5]
    assert result["macd_histogram"][32:34] == approx([0.5 / 9, 0])


def test_rsi_excludes_losses_outside_14_bar_window(spark):
    assert compute_indicators(spark, [10, *range(9, 24)])["rsi_14"][14:] == approx(
        [100 * 13 / 14, 100]
    )


def test_division_by_zero_returns_null(spark):
    result = compute_indicators(spark, [2, 0, 3], [0, 0, 0])
    assert result["daily_return"] == [None, -1, None]
    assert result["volume_ratio"] == [None] * 3


def test_infinite_close_only_affects_windows_containing_it(spark):
    result = compute_indicators(spark, [math.inf] + [0.1] * 210)
    assert result["sma_200"][199:201] == approx([math.inf, 0.1])
    assert math.isnan(result["std_20"][19]) and result["std_20"][20] == 0


def test_latest_indicators_match_last_row_of_rolling_indicators(spark, market_dir):
    extreme_closes = {
        "ONE": [5],
        "INF": [1, math.inf, 2],
        "OLD": [-math.inf] + [3, 4] * 40,
    }
    bars = clean_bars(spark, market_dir).unionByName(
        make_daily_bars(spark, extreme_closes)
    )
    expected = (
        add_indicators(bars)
        .withColumn("age", recency_rank())
        .filter(col("age") == 1)
        .drop("age")
    )
    assert_same_rows(latest_indicators(bars).select(expected.columns), expected)
