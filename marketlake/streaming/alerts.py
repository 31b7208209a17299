"""Streaming alerts for Bollinger band breakouts and revised closing prices."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    last,
    lead,
    least,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from marketlake.functions.clock import (
    MICROSECOND,
    date_literal,
    is_local_midnight,
    time_slot,
)
from marketlake.functions.numbers import PRICE_TOLERANCE, is_finite
from marketlake.functions.windows import history_window
from marketlake.operators.feed import usable_quotes
from marketlake.operators.skew import prepare_for_skewed_join
from marketlake.schemas import BAR_KEY, DATE, DOUBLE, INSTANT, LONG, STRING, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.scratch import materialize, materialized
from marketlake.streaming.job import StreamJob, append_if_absent
from marketlake.streaming.merging import MergeOnReadTable

# The provider's responses cover the last five days, so it can revise a bar for that long.
REVISION_WINDOW = timedelta(days=5)

BAND_ALERTS = struct(
    symbol=STRING,
    date=DATE,
    side=STRING,
    quote_id=LONG,
    close=DOUBLE,
    band=DOUBLE,
    band_date=DATE,
    fetched_at=INSTANT,
)
REVISIONS = struct(
    old_id=LONG,
    new_id=LONG,
    symbol=STRING,
    date=DATE,
    old_close=DOUBLE,
    new_close=DOUBLE,
)

_QUOTE_COLUMNS = ["quote_id", "symbol", "date", "close", "fetched_at"]
_SLOT_KEY = [*BAR_KEY, "slot"]


@dataclass(frozen=True)
class BandAlerts(StreamJob):
    """Alerts on the first quote per symbol, date and side that breaks the previous bar's bands."""

    silver: DataFrame

    @cached_property
    def table(self) -> MergeOnReadTable:
        """The alerts table. It stores fetch times so that an earlier quote can replace an alert."""
        return self._merging_table("band_alerts", BAND_ALERTS, _get_first_breakouts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_quotes(stream).select(_QUOTE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        close, bands = col("close"), col("bands")
        is_above = _is_above_upper_band(close, bands)
        close_ranges = batch_df.groupBy(BAR_KEY).agg(
            F.max(close).alias("highest"), F.min(close).alias("lowest")
        )
        with materialized(close_ranges) as daily_ranges, materialized(
            self._broken_bands(daily_ranges)
        ) as breached_bands:
            breakouts = (
                batch_df.join(breached_bands, BAR_KEY)
                .filter(is_above | _is_below_lower_band(close, bands))
                .select(
                    *_QUOTE_COLUMNS,
                    when(is_above, "above").otherwise("below").alias("side"),
                    when(is_above, bands["upper"])
                    .otherwise(bands["lower"])
                    .alias("band"),
                    bands["date"].alias("band_date"),
                )
            )
            self.table.add(breakouts, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at")

    @cached_property
    def _bands(self) -> DataFrame:
        """Each bar's bands and the last date they are valid, materialized in date order."""
        bands = F.struct(
            "date",
            col("bollinger_upper").alias("upper"),
            col("bollinger_lower").alias("lower"),
        )
        valid_until = coalesce(
            lead("date").over(history_window()), date_literal(date.max)
        )
        band_intervals = self.silver.select(
            *BAR_KEY, bands.alias("bands"), valid_until.alias("until")
        )
        return materialize(band_intervals.sortWithinPartitions("until"))

    def _broken_bands(self, daily_ranges: DataFrame) -> DataFrame:
        """Return the effective ``bands`` for each symbol and date that has a breakout.

        This is an as-of join. Quotes are pre-aggregated to one price range per symbol and date,
        and bands are pruned to those valid between each symbol's first and last input date.
        """
        date_bounds = (F.min("date").alias("first"), F.max("date").alias("last"))
        first_date, last_date = daily_ranges.agg(*date_bounds).first()
        effective_bands = (
            self._bands.filter((col("date") < last_date) & (col("until") >= first_date))
            .join(daily_ranges.groupBy("symbol").agg(*date_bounds), "symbol")
            .filter("date < last AND until >= first")
            .select(*BAR_KEY, "bands")
        )
        symbol_window = Window.partitionBy("symbol").orderBy(unix_date("date"))
        prior_days_window = symbol_window.rangeBetween(Window.unboundedPreceding, -1)
        bands = col("bands")
        return (
            daily_ranges.unionByName(effective_bands, allowMissingColumns=True)
            .withColumn("bands", last(bands, ignorenulls=True).over(prior_days_window))
            .filter(is_finite(bands["upper"]) & is_finite(bands["lower"]))
            .filter(
                _is_above_upper_band(col("highest"), bands)
                | _is_below_lower_band(col("lowest"), bands)
            )
            .select(*BAR_KEY, bands)
        )


class RevisionAlerts(StreamJob):
    """Pairs each closing bar with later quotes that revise its close within five days."""

    @cached_property
    def table(self) -> DatePartitionedTable:
        """The revisions table, to which each pair is appended exactly once."""
        return self._table("revisions", REVISIONS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            usable_quotes(stream)
            .filter(is_local_midnight("bar_ts"))
            .select(_QUOTE_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            _filter_revised_bars(self._remember(batch_df, batch_id))
        ) as quote_history:
            with materialized(_find_new_revisions(quote_history)) as revisions:
                append_if_absent(self.table, revisions, "old_id", "new_id")

    def read(self) -> DataFrame:
        return self.table.read()


def _is_above_upper_band(close: Column, bands: Column) -> Column:
    return close - bands["upper"] > PRICE_TOLERANCE


def _is_below_lower_band(close: Column, bands: Column) -> Column:
    return bands["lower"] - close > PRICE_TOLERANCE


def _get_first_breakouts(breaks: DataFrame) -> DataFrame:
    group_key = [*BAR_KEY, "side"]
    first_breakout = F.min(
        F.struct("fetched_at", "quote_id", "close", "band", "band_date")
    )
    return (
        breaks.groupBy(group_key)
        .agg(first_breakout.alias("first"))
        .select(*group_key, "first.*")
    )


def _filter_revised_bars(quote_history: DataFrame) -> DataFrame:
    """Keep the quotes of the few bars that have a new quote and more than one distinct close.

    The hint forces a sort-merge join. If AQE switched to a broadcast join after the shuffle, it
    would split the daily files across tasks by count, giving the first task all the largest days.
    """
    is_revised = bool_or("is_new") & (F.min("close") < F.max("close"))
    revised_keys = (
        quote_history.groupBy(BAR_KEY)
        .agg(is_revised.alias("is_revised"))
        .filter("is_revised")
    )
    return quote_history.join(
        prepare_for_skewed_join(revised_keys).hint("merge"), BAR_KEY, "left_semi"
    )


def _find_new_revisions(quote_history: DataFrame) -> DataFrame:
    """Return the revision pairs in which at least one quote has ``is_new`` set.

    A self-join on the bar key alone would be quadratic for a hot key, even one with no revisions.
    Instead, each new quote is first joined to the groups of its bar that could contain a match,
    and only then to the quotes in those groups.
    """
    incoming = col("arrival")
    candidate = col("partner")
    window_micros = REVISION_WINDOW // MICROSECOND
    quote_struct = F.struct("at", "quote_id", "close", "is_new")
    bucketed_quotes = quote_history.withColumns(
        {
            "at": unix_micros("fetched_at"),
            "slot": time_slot("fetched_at", REVISION_WINDOW),
        }
    )
    adjacent_slots = explode(sequence(col("slot") - 1, col("slot") + 1))
    incoming_quotes = bucketed_quotes.filter("is_new").select(
        *BAR_KEY, adjacent_slots.alias("slot"), quote_struct.alias("arrival")
    )
    grouped_quotes = _add_join_groups(bucketed_quotes)
    group_key = [*_SLOT_KEY, "group"]
    group_bounds = grouped_quotes.groupBy(group_key).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min("close").alias("lowest"),
        F.max("close").alias("highest"),
    )
    may_contain_match = (
        ((col("lowest") != incoming["close"]) | (col("highest") != incoming["close"]))
        & ((col("first") != incoming["at"]) | (col("last") != incoming["at"]))
        & incoming["at"].between(
            col("first") - window_micros, col("last") + window_micros
        )
    )
    old = least(incoming, candidate)
    new = greatest(incoming, candidate)
    # Two new quotes match in both directions, so emit the pair only for the later one.
    should_emit = ~candidate["is_new"] | (incoming["at"] > candidate["at"])
    return (
        incoming_quotes.join(prepare_for_skewed_join(group_bounds), _SLOT_KEY)
        .filter(may_contain_match)
        .join(
            grouped_quotes.select(*group_key, quote_struct.alias("partner")), group_key
        )
        .filter(
            should_emit
            & (old["close"] != new["close"])
            & (new["at"] - old["at"]).between(1, window_micros)
        )
        .select(
            old["quote_id"].alias("old_id"),
            new["quote_id"].alias("new_id"),
            *BAR_KEY,
            old["close"].alias("old_close"),
            new["close"].alias("new_close"),
        )
    )


def _add_join_groups(bucketed_quotes: DataFrame) -> DataFrame:
    """Add a ``group`` join key: close or fetch time, whichever has lower cardinality in the slot.

    If both have high cardinality, the slot yields about as many pairs as it needs group lookups.
    """
    group_by_close = (count_distinct("close") <= count_distinct("at")).alias("by_close")
    slot_strategies = prepare_for_skewed_join(
        bucketed_quotes.groupBy(_SLOT_KEY).agg(group_by_close)
    )
    close_key = when(col("by_close"), col("close"))
    time_key = when(~col("by_close"), col("at"))
    return bucketed_quotes.join(slot_strategies, _SLOT_KEY).withColumn(
        "group", F.struct(close_key, time_key)
    )
