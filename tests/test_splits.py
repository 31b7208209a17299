"""Tests for detecting stock splits from price history."""

from pytest import approx

from marketlake.quality.splits import implied_splits
from tests.builders import april, make_raw_bar, raw_bars, values


def test_detects_persistent_price_shifts_as_splits_and_ignores_outliers_and_dividends(
    spark,
):
    histories = {
        "ANNOUNCED": ([20, 20, 20, 10, 10, 10], 2.0),
        "REVERSE": ([2, 2, 2, 10, 10, 10], None),
        "WRONG": ([50, 50, 50, 10, 10, 10], 2.0),
        "BAD PRICE": ([10, 10, 1000, 10, 10, 10], None),
        "DIVIDEND": ([10.4, 10.4, 10.4, 10, 10, 10], 0.0),
    }
    rows = [
        make_raw_bar(
            str(april(day)),
            symbol,
            close,
            adj_close=10,
            stock_splits=split if day == 4 else 0,
        )
        for symbol, (closes, split) in histories.items()
        for day, close in enumerate(closes, start=1)
    ]
    splits_df = implied_splits(raw_bars(spark, *rows, *rows))
    assert values(splits_df, "symbol", "date", "implied_ratio", "status") == [
        ("ANNOUNCED", april(4), approx(2), "confirmed"),
        ("REVERSE", april(4), approx(0.2), "unannounced"),
        ("WRONG", april(4), approx(5), "mismatch"),
    ]
