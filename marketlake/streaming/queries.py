"""Predefined queries that replay a landing table through a streaming job in micro-batches.

Each runs in a new directory under the session's shared scratch path and returns the job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.indicators import to_silver
from marketlake.operators.queries import clean_bars
from marketlake.sources.landing import Landing, Tables
from marketlake.sources.scratch import new_scratch_path
from marketlake.streaming.alerts import BandAlerts, RevisionAlerts
from marketlake.streaming.bars import BronzeIngest, LatestBars, LiveSilver
from marketlake.streaming.health import FeedHealth
from marketlake.streaming.intraday import IntradayCandles, PollingSessions
from marketlake.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return deduplicated quotes, routed to bronze or quarantined as invalid, unlisted or late."""
    job = BronzeIngest(
        spark, new_scratch_path(spark, "lake"), Landing.of(spark, tables).listings
    )
    return job.drain(_replay_quote_feed(spark, tables))


def stream_latest_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the provider's latest version of each daily bar."""
    return LatestBars(spark, new_scratch_path(spark, "latest-bars")).drain(
        _replay_quote_feed(spark, tables)
    )


def stream_silver(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the silver table incrementally as bronze rows arrive."""
    raw_bars = replay(Landing.of(spark, tables), "bronze_bars")
    return LiveSilver(spark, new_scratch_path(spark, "live-silver")).drain(raw_bars)


def stream_intraday_candles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build 15-minute candles from in-progress bars."""
    return IntradayCandles(spark, new_scratch_path(spark, "candles")).drain(
        _replay_quote_feed(spark, tables)
    )


def stream_feed_health(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count delivered, unusable and late quotes over a one-hour sliding window."""
    return FeedHealth(spark, new_scratch_path(spark, "feed-health")).drain(
        _replay_quote_feed(spark, tables)
    )


def stream_polling_spells(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each ticker's sessions of continuous intraday polling."""
    return PollingSessions(spark, new_scratch_path(spark, "spells")).drain(
        _replay_quote_feed(spark, tables)
    )


def stream_band_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the first quote per day and side to breach a symbol's latest prior Bollinger bands."""
    silver = to_silver(clean_bars(spark, tables))
    job = BandAlerts(spark, new_scratch_path(spark, "band-alerts"), silver)
    return job.drain(_replay_quote_feed(spark, tables))


def stream_revision_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return closing bars paired with later quotes that revise their close price."""
    return RevisionAlerts(spark, new_scratch_path(spark, "revisions")).drain(
        _replay_quote_feed(spark, tables)
    )


def _replay_quote_feed(spark: SparkSession, tables: Tables) -> DataFrame:
    return replay(Landing.of(spark, tables), "quote_feed")
