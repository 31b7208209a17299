"""Streaming jobs over the in-progress bars polled during a trading session."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
)

from marketlake.functions.clock import (
    MICROSECOND,
    date_array,
    is_local_midnight,
    local_date,
    on_or_after,
    time_slot,
)
from marketlake.operators.feed import usable_quotes
from marketlake.schemas import DATE, DOUBLE, INSTANT, LONG, STRING, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.streaming.job import StreamJob
from marketlake.streaming.merging import MergeOnReadTable

CANDLE_DURATION = timedelta(minutes=15)
SESSION_GAP = timedelta(minutes=30)

_TICK = struct(bar_ts=INSTANT, quote_id=LONG)
CANDLES = struct(
    symbol=STRING,
    window_start=INSTANT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    quotes=LONG,
    day_volume=LONG,
    date=DATE,
    first_tick=_TICK,
    last_tick=_TICK,
)
POLLING_SESSIONS = struct(
    ticker=STRING, first_fetch=INSTANT, last_fetch=INSTANT, quotes=LONG, date=DATE
)


class IntradayCandles(StreamJob):
    """Builds 15-minute candles from the close prices of in-progress bars."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        """Candle table. Tracks first and last ticks so late quotes can update open and close."""
        return self._merging_table("candles", CANDLES, _combine_candles)

    def prepare(self, stream: DataFrame) -> DataFrame:
        intraday_quotes = usable_quotes(stream).filter(~is_local_midnight("bar_ts"))
        return intraday_quotes.select(
            "quote_id", "symbol", "date", "bar_ts", "close", "volume"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        start_micros = time_slot("bar_ts", CANDLE_DURATION) * (
            CANDLE_DURATION // MICROSECOND
        )
        single_quote_candle = {
            "window_start": timestamp_micros(start_micros),
            **dict.fromkeys(("open", "high", "low"), col("close")),
            **dict.fromkeys(("first_tick", "last_tick"), F.struct(_TICK.names)),
            "quotes": lit(1),
            "day_volume": col("volume"),
        }
        candles = (
            self._remember(batch_df, batch_id)
            .filter("is_new")
            .withColumns(single_quote_candle)
        )
        self.table.add(candles, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("date", "first_tick", "last_tick")


class PollingSessions(StreamJob):
    """Sessionizes each ticker's polls, starting a new session after a gap of over 30 minutes.

    Gaps between sessions are feed outages. A late-arriving poll can merge two sessions.
    """

    @cached_property
    def table(self) -> MergeOnReadTable:
        """Session table, partitioned by session start date."""
        return self._merging_table(
            "spells",
            POLLING_SESSIONS,
            _combine_sessions,
            days_touched=_get_affected_dates,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        polls = stream.filter(col("ticker").isNotNull() & ~is_local_midnight("bar_ts"))
        fetch_date = local_date("fetched_at").alias("date")
        return polls.select("quote_id", "ticker", "fetched_at", fetch_date)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fetched_at = col("fetched_at")
        single_poll_session = {
            "first_fetch": fetched_at,
            "last_fetch": fetched_at,
            "quotes": lit(1),
        }
        sessions = (
            self._remember(batch_df, batch_id)
            .filter("is_new")
            .withColumns(single_poll_session)
        )
        self.table.add(sessions, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


def _get_affected_dates(
    settled: DatePartitionedTable, spells: DataFrame
) -> Collection[date]:
    """Return the partition dates of new sessions and of compacted sessions they may merge with."""
    gap = lit(SESSION_GAP)
    dates_within_gap = sequence(
        local_date(col("first_fetch") - gap), local_date(col("last_fetch") + gap)
    )
    dates = [
        day for (day,) in spells.select(explode(dates_within_gap)).distinct().collect()
    ]
    if not dates:
        return ()
    session_dates = sequence("date", local_date("last_fetch"))
    candidates = settled.read(last=max(dates)).filter(
        on_or_after("last_fetch", min(dates))
    )
    return {
        *dates,
        *settled.sizes(
            candidates.filter(arrays_overlap(session_dates, date_array(dates)))
        ),
    }


def _combine_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("symbol", "window_start", "date").agg(
        min_by("open", "first_tick").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "last_tick").alias("close"),
        F.sum("quotes").alias("quotes"),
        F.max("day_volume").alias("day_volume"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def _combine_sessions(spells: DataFrame) -> DataFrame:
    """Merge each ticker's sessions that overlap or are at most ``SESSION_GAP`` apart.

    Sessions that start in the same 30-minute bucket always merge. Pre-aggregating them limits the
    window function's input to 48 rows per ticker and day, regardless of polling frequency.
    """
    partial_sessions = _aggregate_sessions(
        spells.groupBy("ticker", time_slot("first_fetch", SESSION_GAP))
    )
    window = Window.partitionBy("ticker").orderBy("first_fetch")
    previous_end = F.max("last_fetch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_fetch") - unix_micros(previous_end)
    session_id = count_if(col("pause") > SESSION_GAP // MICROSECOND).over(window)
    sessionized = partial_sessions.withColumn("pause", gap_micros).withColumn(
        "spell", session_id
    )
    return _aggregate_sessions(sessionized.groupBy("ticker", "spell")).withColumn(
        "date", local_date("first_fetch")
    )


def _aggregate_sessions(spells: GroupedData) -> DataFrame:
    return spells.agg(
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.sum("quotes").alias("quotes"),
    )
