"""Streaming jobs that maintain bronze, the latest bar versions, and silver."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from marketlake.functions.clock import local_date, local_time
from marketlake.functions.tickers import ticker_to_symbol, symbol_to_ticker
from marketlake.operators.changes import greater_bars
from marketlake.operators.cleaning import (
    bar_date,
    filter_complete_rows,
    deduplicate_bars,
)
from marketlake.operators.feed import latest_versions, usable_quotes
from marketlake.operators.universe import with_listing
from marketlake.plans.repair import restate_silver
from marketlake.schemas import (
    BAR_VALUES,
    BAR_VERSIONS,
    BARS,
    BRONZE,
    DATE,
    INSTANT,
    LONG,
    SILVER,
    STRING,
    struct,
)
from marketlake.settings import BRONZE_PREFIX
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import BronzeTable, from_bronze_names, to_bronze_names
from marketlake.streaming.job import StreamJob, append_if_absent
from marketlake.streaming.merging import MergeOnReadTable

STREAMED_BRONZE = struct(BRONZE, quote_id=LONG)
QUARANTINED_QUOTES = struct(
    struct(quote_id=LONG, ticker=STRING, bar_ts=INSTANT),
    BAR_VALUES,
    fetched_at=INSTANT,
    fetch_date=DATE,
    route=STRING,
)


@dataclass(frozen=True)
class BronzeIngest(StreamJob):
    """Ingests each quote in the feed exactly once into the bronze layer of the lake at ``folder``.

    As in the daily load, bronze accepts bars of listed symbols that arrive on their bar date. All
    other quotes are quarantined with a ``route`` of ``invalid``, ``unlisted`` or ``late``.
    """

    listings: DataFrame

    @cached_property
    def bronze(self) -> BronzeTable:
        """The bronze table. Streamed files have an additional ``quote_id`` column."""
        return BronzeTable(
            self.spark, f"{self.folder}/{BRONZE_PREFIX}", STREAMED_BRONZE
        )

    @cached_property
    def set_aside(self) -> DatePartitionedTable:
        """The quarantine table for quotes rejected from bronze, partitioned by fetch date."""
        return self._table("set_aside", QUARANTINED_QUOTES, date_column="fetch_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        route = (
            when(col("ticker").isNull() | col("bar_ts").isNull(), "invalid")
            .when(~col("is_listed"), "unlisted")
            .when(local_date("bar_ts") != col("fetch_date"), "late")
            .otherwise("bronze")
        )
        derived_columns = {
            "symbol": ticker_to_symbol("ticker"),
            "fetch_date": local_date("fetched_at"),
        }
        return with_listing(
            stream.withColumns(derived_columns), self.listings
        ).withColumn("route", route)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("route") == "bronze"
        raw_bars = batch_df.filter(is_accepted).withColumn(
            "bar_time", local_time("bar_ts")
        )
        append_if_absent(self.bronze, to_bronze_names(raw_bars), "quote_id")
        append_if_absent(self.set_aside, batch_df.filter(~is_accepted), "quote_id")

    def read(self) -> DataFrame:
        accepted_df = from_bronze_names(self.bronze.read()).withColumns(
            {
                "ticker": symbol_to_ticker("symbol"),
                "date": bar_date(),
                "route": lit("bronze"),
            }
        )
        quarantined_df = self.set_aside.read().withColumn("date", local_date("bar_ts"))
        columns = ["quote_id", "ticker", "date", "close", "volume", "route"]
        return accepted_df.select(columns).union(quarantined_df.select(columns))


class LatestBars(StreamJob):
    """Maintains the provider's latest version of each bar, regardless of arrival order."""

    @cached_property
    def table(self) -> MergeOnReadTable:
        """The latest bars, each with a reference to its source quote."""
        return self._merging_table("latest_bars", BAR_VERSIONS, latest_versions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_quotes(stream).select(BAR_VERSIONS.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("fetched_at")


class LiveSilver(StreamJob):
    """Incrementally updates silver to match a full backfill of all raw bars seen so far.

    A late bar, or a duplicate that supersedes a stored bar, also causes its symbol's later
    indicators to be recomputed.
    """

    @cached_property
    def table(self) -> DatePartitionedTable:
        """The output table, with the 25-column silver schema."""
        return self._table("live_silver", SILVER)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_rows(stream).select(BARS.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        restate_silver(self.table, deduplicate_bars(batch_df), greater_bars)

    def read(self) -> DataFrame:
        return self.table.read()
