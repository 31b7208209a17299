"""Unpivot wide provider responses (one column per ticker and field) into long-format bars."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from marketlake.functions.clock import date_array, local_date, local_time
from marketlake.functions.numbers import nan_to_null, truncate_to_long
from marketlake.functions.tickers import is_exchange_ticker, ticker_to_symbol
from marketlake.operators.cleaning import (
    bar_date,
    filter_complete_rows,
    deduplicate_bars,
)
from marketlake.operators.sessions import sessions
from marketlake.operators.universe import (
    batch_members,
    list_entries,
    distinct_listed_symbols,
    only_listed,
)
from marketlake.schemas import PRICES, PROVIDER_NAMES, RAW_BARS, VALUES
from marketlake.settings import DAILY_BATCH_SIZE

# Possible daily load outcomes for a ticker, ordered from worst to best.
_OUTCOMES = ["not_requested", "failed_response", "absent", "out_of_range", "loaded"]


def run_date() -> Column:
    """Return the date of the daily load that fetched a response."""
    return local_date("fetched_at").alias("run_date")


def unpivot(
    responses: DataFrame, ts_filter: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Return one row per response, ticker and bar time, with the six values and ``run_date``.

    ``bar_index`` is the 1-based index of the bar time. Missing, null and NaN cells become null, and
    all-null bars are kept. If a field is duplicated, its first occurrence is used. Responses are
    reshaped without a shuffle. ``ts_filter`` filters bar times before they are exploded into rows.
    """
    rows = transform(
        "bar_times", lambda ts, i: struct(i.alias("row"), ts.alias("bar_ts"))
    )
    if ts_filter:
        rows = F.filter(rows, lambda row: ts_filter(row["bar_ts"]))
    per_ticker = (
        responses.withColumns({"rows": rows, "columns": _columns_sorted_by_ticker()})
        .withColumn("borders", _ticker_boundaries(col("columns")))
        .withColumn(
            "own", explode(_split_at_boundaries(col("columns"), col("borders")))
        )
        .select(
            "response_id",
            col("own")[0]["ticker"].alias("ticker"),
            run_date(),
            "rows",
            *(
                _first_field_cells(col("own"), PROVIDER_NAMES[c]).alias(c)
                for c in VALUES
            ),
        )
    )
    row_index = col("row")
    return per_ticker.select("*", inline("rows")).select(
        "response_id",
        "ticker",
        (row_index + 1).alias("bar_index"),
        local_time("bar_ts").alias("bar_time"),
        *(nan_to_null(get(price, row_index)).alias(price) for price in PRICES),
        truncate_to_long(get("volume", row_index)).alias("volume"),
        "run_date",
    )


def same_day_bars(responses: DataFrame) -> DataFrame:
    """Return raw bars dated on their fetch date. The daily load then drops unlisted symbols."""
    return _exchange_bars(responses, _is_same_day).select(RAW_BARS.names)


def earlier_day_bars(
    responses: DataFrame, listings: DataFrame, index_bars: DataFrame
) -> DataFrame:
    """Return listed symbols' bars for sessions before the fetch date, which daily loads discard.

    A bar can appear in up to four later responses. Deduplication uses the cleaning precedence to
    keep one row, along with its ``bar_time``.
    """
    bars = filter_complete_rows(
        _exchange_bars(responses, lambda ts: local_date(ts) < run_date())
    )
    session_bars = bars.join(broadcast(sessions(index_bars)), "date", "left_semi")
    return only_listed(deduplicate_bars(session_bars, "bar_time"), listings)


def missing_tickers(responses: DataFrame) -> DataFrame:
    """Return the requested tickers missing from each response (all, for an ``empty_response``).

    A ticker counts as present if it has a column, even if its cells are null or its dates stale.
    """
    missing = array_except("requested", _answered_tickers())
    return responses.select(
        "response_id",
        explode(array_compact(missing)).alias("ticker"),
        run_date(),
        _is_empty().alias("empty_response"),
    )


def failed_symbols(
    responses: DataFrame, listings: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Return the listed symbols with no same-day bar on each ``run_date``, with the ``reason``.

    The reason is the best outcome across that day's responses: the ticker was returned only for
    other dates (``out_of_range``), it was omitted (``absent``), or the response was empty
    (``failed_response``). Symbols that appear in no request are ``not_requested``.
    """

    def classify(
        tickers: Column, condition: Column, if_true: str, if_false: str
    ) -> DataFrame:
        outcome = when(condition, _OUTCOMES.index(if_true)).otherwise(
            _OUTCOMES.index(if_false)
        )
        outcomes = responses.select(
            run_date(), outcome.alias("outcome"), tickers.alias("tickers")
        )
        return outcomes.select(
            "run_date", "outcome", explode("tickers").alias("ticker")
        )

    best_outcomes = (
        classify(
            _answered_tickers(),
            exists("bar_times", _is_same_day),
            "loaded",
            "out_of_range",
        )
        .union(classify(col("requested"), _is_empty(), "failed_response", "absent"))
        .groupBy("run_date", ticker_to_symbol("ticker").alias("symbol"))
        .agg(F.max("outcome").alias("outcome"))
    )
    expected = distinct_listed_symbols(listings).withColumn(
        "run_date", explode(date_array(run_dates))
    )
    reason = lit(_OUTCOMES)[zeroifnull("outcome")].alias("reason")
    symbol_outcomes = expected.join(best_outcomes, ["run_date", "symbol"], "left")
    return symbol_outcomes.select("run_date", "symbol", reason).filter(
        col("reason") != "loaded"
    )


def load_totals(
    run_days: DataFrame, fetched_bars: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute daily load totals for ``run_days``, which has ``run_date`` and ``traded`` columns.

    ``fetched_bars`` holds same-day bars; only listed symbols are counted. A symbol counts towards
    ``succeeded`` once per batch that requested it. All totals are 0 on non-trading days.
    """
    batches = batch_members(list_entries(listings), DAILY_BATCH_SIZE).groupBy("symbol")
    daily_totals = (
        fetched_bars.groupBy(bar_date().alias("run_date"), "symbol")
        .agg(F.count("*").alias("bars"))
        .join(batches.agg(F.count("*").alias("batches")), "symbol")
        .groupBy("run_date")
        .agg(F.sum("batches").alias("succeeded"), F.sum("bars").alias("rows_written"))
    )

    def zero_unless_traded(count: Column) -> Column:
        return coalesce(when(col("traded"), count), lit(0))

    succeeded = zero_unless_traded(col("succeeded"))
    total = zero_unless_traded(listings.agg(F.count("symbol")).scalar())
    return run_days.join(broadcast(daily_totals), "run_date", "left").select(
        "run_date",
        "traded",
        succeeded.alias("succeeded"),
        (total - succeeded).alias("failed"),
        total.alias("total"),
        zero_unless_traded(col("rows_written")).alias("rows_written"),
    )


def _is_same_day(bar_ts: Column) -> Column:
    return local_date(bar_ts) == run_date()


def _is_empty() -> Column:
    return ~coalesce((size("bar_times") > 0) & (size("series") > 0), lit(False))


def _answered_tickers() -> Column:
    tickers = transform(array_compact("series"), _ticker_of_column)
    return when(_is_empty(), array()).otherwise(array_distinct(tickers))


def _exchange_bars(
    responses: DataFrame, ts_filter: Callable[[Column], Column]
) -> DataFrame:
    bars = unpivot(responses, ts_filter).filter(is_exchange_ticker("ticker"))
    return bars.withColumn("symbol", ticker_to_symbol("ticker"))


def _ticker_of_column(column: Column) -> Column:
    """Resolve a column's ticker, which the provider omits for single-ticker requests."""
    fallback_ticker = when(size("requested") == 1, get("requested", 0))
    return coalesce(column["ticker"], fallback_ticker)


def _columns_sorted_by_ticker() -> Column:
    """Return the response columns that have a ticker, sorted by ticker, then original position."""

    def add_sort_keys(column: Column, position: Column) -> Column:
        ticker = _ticker_of_column(column)
        fields = (column[name].alias(name) for name in ("field_name", "cells"))
        keyed_column = struct(ticker.alias("ticker"), position.alias("place"), *fields)
        return when(column.isNotNull() & ticker.isNotNull(), keyed_column)

    return sort_array(array_compact(transform("series", add_sort_keys)))


def _ticker_boundaries(columns: Column) -> Column:
    """Return the start index of each ticker's columns, followed by the exclusive end index."""

    def is_boundary(index: Column) -> Column:
        return ~get(columns, index)["ticker"].eqNullSafe(
            get(columns, index - 1)["ticker"]
        )

    return F.filter(sequence(lit(0), array_size(columns)), is_boundary)


def _split_at_boundaries(items: Column, boundaries: Column) -> Column:
    def slice_to_next_boundary(start: Column, index: Column) -> Column:
        return F.slice(items, start + 1, get(boundaries, index + 1) - start)

    return array_compact(transform(boundaries, slice_to_next_boundary))


def _first_field_cells(columns: Column, field_name: str) -> Column:
    index = array_position(columns["field_name"], field_name).cast("int") - 1
    return get(columns, index)["cells"]
