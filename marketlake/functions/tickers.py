"""Conversions between exchange symbols and provider tickers, preserving whitespace and case."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, left, length, lit, when

from marketlake.settings import TICKER_SUFFIX


def symbol_to_ticker(symbol_col: str) -> Column:
    """Convert a symbol to the provider's ticker by appending the exchange suffix."""
    return concat(symbol_col, lit(TICKER_SUFFIX))


def is_exchange_ticker(ticker_col: str) -> Column:
    """Check whether a ticker has this exchange's suffix."""
    return col(ticker_col).endswith(TICKER_SUFFIX)


def ticker_to_symbol(ticker_col: str) -> Column:
    """Strip this exchange's suffix from a ticker, returning null if the suffix is absent."""
    symbol = left(col(ticker_col), length(ticker_col) - len(TICKER_SUFFIX))
    return when(is_exchange_ticker(ticker_col), symbol)
