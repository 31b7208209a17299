"""Tests for recursive indicators and trend reversals against pure-Python references."""

import math
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
import pytest

from marketlake.analytics.recursive import compute_exponential_macd, compute_wilder_rsi
from marketlake.analytics.signals import find_reversals
from marketlake.operators.queries import clean_bars
from tests.builders import make_daily_bars
from tests.compare import assert_same_rows

EDGE_CASES = {
    "FLAT": [0.1] * 40,
    "GAPS": [math.inf, *range(1, 20), -math.inf, 0, -3, 5],
    "ONE": [1],
    "EXACT": [100, 100, 90, 90, 99, 89.2],
}


@pytest.fixture
def bars(spark, market_dir, odd_dir, settings):
    """Return price histories both shorter and longer than an Arrow batch."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 300})
    market_df = clean_bars(spark, market_dir).union(clean_bars(spark, odd_dir))
    return market_df.union(make_daily_bars(spark, EDGE_CASES))


def assert_matches_reference_loop(
    actual_df, bars, column, reference_fn, positive=False
):
    """Assert that ``actual_df`` matches a reference implementation.

    ``reference_fn`` yields one symbol's expected rows from its dates and finite prices.
    """
    valid_rows = [
        row
        for row in bars.select("symbol", "date", column).dropna().collect()
        if math.isfinite(row[2]) and (row[2] > 0 or not positive)
    ]
    expected = []
    for symbol, rows in groupby(sorted(valid_rows), key=lambda row: row.symbol):
        _, dates, prices = zip(*rows)
        expected += [
            dict(zip(actual_df.columns, (symbol, *row)))
            for row in reference_fn(dates, prices)
        ]
    assert_same_rows(actual_df, pa.Table.from_pylist(expected))


def compute_ema(series, alpha):
    return list(accumulate(series, lambda ema, value: ema + alpha * (value - ema)))


def test_exponential_macd(bars):
    def reference_macd(dates, closes):
        fast = compute_ema(closes, 2 / 13)
        slow = compute_ema(closes, 2 / 27)
        macd = [f - s for f, s in zip(fast, slow)]
        for *row, line, signal in zip(
            dates, fast, slow, macd, compute_ema(macd, 2 / 10)
        ):
            yield *row, line, signal, line - signal

    assert_matches_reference_loop(
        compute_exponential_macd(bars), bars, "close", reference_macd
    )


def test_wilder_rsi(bars):
    def compute_wilder_averages(changes):
        return compute_ema([sum(changes[:14]) / 14, *changes[14:]], 1 / 14)

    def reference_rsi(dates, closes):
        yield from ((day, None, None, None) for day in dates[:14])
        gains = compute_wilder_averages([max(b - a, 0) for a, b in pairwise(closes)])
        losses = compute_wilder_averages([max(a - b, 0) for a, b in pairwise(closes)])
        for day, gain, loss in zip(dates[14:], gains, losses):
            yield day, gain, loss, 100 * gain / (gain + loss) if loss else 100.0

    assert_matches_reference_loop(
        compute_wilder_rsi(bars), bars, "close", reference_rsi
    )


def test_trend_reversals(bars):
    def reference_reversals(dates, prices):
        leg, direction = [], "up"
        for day, price in zip(dates, prices):
            leg.append((day, price))
            extreme = (max if direction == "up" else min)(leg, key=lambda bar: bar[1])
            if 10 * price <= 9 * extreme[1] or 10 * price >= 11 * extreme[1]:
                leg = [(day, price)]
                direction = "down" if direction == "up" else "up"
                yield day, direction, price, *extreme

    assert_matches_reference_loop(
        find_reversals(bars), bars, "adj_close", reference_reversals, positive=True
    )
