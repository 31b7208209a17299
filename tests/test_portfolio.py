"""Test the portfolio backtest against a daily simulation, and check VaR breach rates."""

from itertools import groupby

from pytest import approx

from marketlake.analytics.queries import portfolio_backtest
from marketlake.analytics.risk import compute_breach_rates, compute_historical_risk
from marketlake.definitions import build_sql_definition
from tests.builders import make_daily_bars, values
from tests.compare import run_sql


def simulate(bars: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Return simulated daily portfolio rows and each position's symbol, buy date and sell date."""
    (
        bar_counts,
        signals,
        prices,
        open_positions,
        closed_positions,
        daily_rows,
        realised_pnl,
        peak_pnl,
    ) = ({}, {}, {}, {}, [], [], 0.0, 0.0)
    for day, day_bars in groupby(
        sorted(bars, key=lambda bar: bar["date"]), lambda bar: bar["date"]
    ):
        buys = sells = 0
        for bar in day_bars:
            symbol, rsi = bar["symbol"], round(bar["rsi_14"], 6)
            bar_counts[symbol], prices[symbol] = (
                bar_counts.get(symbol, 0) + 1,
                bar["adj_close"],
            )
            signal = signals.pop(symbol, None)
            if signal == "buy" and symbol not in open_positions:
                open_positions[symbol], buys = (day, prices[symbol]), buys + 1
            elif signal == "sell" and symbol in open_positions:
                buy_date, buy_price = open_positions.pop(symbol)
                closed_positions.append((symbol, buy_date, day))
                realised_pnl, sells = (
                    realised_pnl + prices[symbol] / buy_price - 1,
                    sells + 1,
                )
            if bar_counts[symbol] >= 15 and not 30 <= rsi <= 70:
                signals[symbol] = "buy" if rsi < 30 else "sell"
        market_value = sum(
            prices[symbol] / buy_price
            for symbol, (_, buy_price) in open_positions.items()
        )
        total_pnl = realised_pnl + market_value - len(open_positions)
        peak_pnl = max(peak_pnl, total_pnl)
        amounts = (
            approx(amount, abs=1e-9)
            for amount in (market_value, realised_pnl, total_pnl, peak_pnl - total_pnl)
        )
        daily_rows.append((day, buys, sells, len(open_positions), *amounts))
    return daily_rows, sorted(
        closed_positions
        + [(symbol, buy_date, None) for symbol, (buy_date, _) in open_positions.items()]
    )


def test_portfolio_backtest_matches_reference_simulation(spark, market_dir, tmp_path):
    bars = run_sql(build_sql_definition("adjusted_indicators"), market_dir).to_pylist()
    expected_portfolio, expected_positions = simulate(bars)
    portfolio = portfolio_backtest(spark, market_dir, str(tmp_path))
    positions = spark.read.parquet(str(tmp_path))
    assert values(portfolio, *portfolio.columns) == expected_portfolio
    assert values(positions, "symbol", "buy_date", "sell_date") == expected_positions


def test_breach_requires_loss_strictly_greater_than_var(spark):
    risk_df = compute_historical_risk(
        make_daily_bars(spark, {"A": [10, 11] * 52 + [5]})
    )
    breach_rates = values(
        compute_breach_rates(risk_df), "confidence", "observed", "expected"
    )
    assert breach_rates == [(95, 0.25, 0.05), (99, 0.25, 0.01)]
