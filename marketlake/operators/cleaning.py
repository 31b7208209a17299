"""Cleaning and deduplication of raw bars, typed or text, to one bar per symbol and date."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, struct

from marketlake.functions.parsing import parse_date, parse_number, parse_whole_number
from marketlake.schemas import BAR_KEY, BARS, PRICES, VALUES

# Deduplication keeps the row that ranks highest by these columns. Volume comes first because it is
# cumulative during a session, so the row with the highest volume is the most complete.
PRECEDENCE = ("volume", "close", "adj_close", "open", "high", "low")

# A symbol with more rows than this is a hot key, with many rows per day. If there are more than
# _NAMED_FLOODS hot symbols, every symbol is treated as hot.
_HOT_SYMBOL_ROWS = 20_000
_NAMED_FLOODS = 1_000


def bar_date() -> Column:
    """Return the date of a raw bar."""
    return col("bar_time").cast("date").alias("date")


def has_close() -> Column:
    """Check that the close is neither null nor NaN."""
    return col("close").isNotNull() & ~isnan("close")


def filter_complete_rows(raw_bars: DataFrame) -> DataFrame:
    """Keep raw bars that have a timestamp, a symbol and a close, and add their ``date``."""
    is_complete = col("bar_time").isNotNull() & col("symbol").isNotNull() & has_close()
    return raw_bars.filter(is_complete).withColumn("date", bar_date())


def required_precedence_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the shortest prefix of ``PRECEDENCE`` that determines the deduplicated ``columns``."""
    return PRECEDENCE[: max(map(PRECEDENCE.index, columns)) + 1]


def deduplicate_bars(bars: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the top row per symbol and date, ranked by ``PRECEDENCE``, then ``tie_breakers``."""
    return _max_row_per_key(
        bars, [*PRECEDENCE, *tie_breakers], [*VALUES, *tie_breakers]
    )


def clean(raw_bars: DataFrame, columns: Sequence[str] = VALUES) -> DataFrame:
    """Drop incomplete rows and legacy columns, and deduplicate by symbol and date.

    Symbols are matched exactly and there is no range check, so zero or negative prices are kept.
    Pass ``columns`` to select a subset of the values; lower-precedence columns are then never read.
    """
    return _max_row_per_key(
        filter_complete_rows(raw_bars), required_precedence_columns(columns), columns
    )


def clean_by_date(
    raw_bars: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like :func:`clean`, but reuse the ``shuffle`` that a date-partitioned write already needs."""
    return deduplicate_bars(shuffle(_deduplicate_hot_symbols(raw_bars)))


def clean_by_symbol(
    raw_bars: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Like :func:`clean`, but reuse the shuffle by symbol that indicators already need.

    Bars in ``corrections`` are upserted. Rows per symbol are counted eagerly, so that hot symbols
    (those polled all day) are still deduplicated before the shuffle.
    """
    bars = _deduplicate_hot_symbols(raw_bars)
    order_by = PRECEDENCE
    if corrections is not None:
        overrides = corrections.select(*BARS.names, lit(True).alias("corrected"))
        bars = bars.unionByName(overrides, allowMissingColumns=True)
        order_by = ("corrected", *order_by)
    return _max_row_per_key(bars.repartition("symbol"), order_by, VALUES)


def parse_text_bars(text_bars: DataFrame) -> DataFrame:
    """Parse raw bars stored as text into typed columns. Unparseable values become null."""
    return text_bars.select(
        parse_date(col("bar_time")).cast("timestamp_ntz").alias("bar_time"),
        "symbol",
        *(parse_number(col(price)).alias(price) for price in PRICES),
        parse_whole_number(col("volume")).alias("volume"),
    )


def _deduplicate_hot_symbols(raw_bars: DataFrame) -> DataFrame:
    """Return the complete rows, with hot symbols deduplicated to one row per date."""
    bars = filter_complete_rows(raw_bars).select(BARS.names)
    counts = (
        raw_bars.groupBy("symbol")
        .count()
        .dropna()
        .filter(col("count") > _HOT_SYMBOL_ROWS)
    )
    hot_symbols = [symbol for symbol, _ in counts.take(_NAMED_FLOODS + 1)]
    is_hot = (
        col("symbol").isin(hot_symbols)
        if len(hot_symbols) <= _NAMED_FLOODS
        else lit(True)
    )
    return bars.filter(~is_hot).union(deduplicate_bars(bars.filter(is_hot)))


def _max_row_per_key(
    bars: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Keep the top row by ``order_by`` per symbol and date. Null sorts lowest and NaN highest.

    This uses an aggregate rather than a window, so map-side partial aggregation reduces a hot
    symbol to one row per date in each task before the shuffle.
    """
    deduplicated = bars.groupBy(BAR_KEY).agg(F.max(struct(*order_by)).alias("kept"))
    return deduplicated.select("date", "symbol", *(f"kept.{name}" for name in columns))
