"""Predefined data quality queries over the landing tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.changes import find_missing_bars
from marketlake.operators.queries import clean_bars
from marketlake.operators.responses import earlier_day_bars
from marketlake.quality import bars, completeness, deliveries, splits
from marketlake.schemas import BARS, CLOSES
from marketlake.settings import AS_OF
from marketlake.sources.landing import Landing, Tables


def duplicate_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find (symbol, date) keys with conflicting duplicate rows in bronze."""
    return bars.find_conflicting_duplicates(Landing.of(spark, tables).bronze_bars)


def bar_rule_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find price and calendar rule violations in the cleaned bars."""
    return bars.find_rule_violations(
        clean_bars(spark, tables), Landing.of(spark, tables).index_bars
    )


def missing_sessions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find ranges of missing trading days within each symbol's history."""
    landing = Landing.of(spark, tables)
    return bars.find_session_gaps(landing.bronze_bars, landing.index_bars)


def stale_price_runs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find runs of five or more bars with an unchanged close."""
    return bars.find_stale_runs(clean_bars(spark, tables, CLOSES))


def lookback_drift(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Compare long moving averages between the daily job's lookback and a backfill."""
    return bars.compare_lookback_means(clean_bars(spark, tables, CLOSES), as_of)


def split_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer splits from the adjusted close and check them against those recorded in bronze."""
    return splits.implied_splits(Landing.of(spark, tables).bronze_bars)


def reconcile_feed_bronze(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the differences between the lake and the latest feed version of each bar."""
    stored_bars = clean_bars(spark, tables, CLOSES)
    return deliveries.reconcile(Landing.of(spark, tables).quote_feed, stored_bars)


def late_arrivals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count, per trading day, the closing bars that arrived too late for the same-day load."""
    return deliveries.lateness_by_day(Landing.of(spark, tables).quote_feed)


def recoverable_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find bars that are missing from bronze but present in a later five-day response."""
    landing = Landing.of(spark, tables)
    candidate_bars = earlier_day_bars(
        landing.quote_responses, landing.listings, landing.index_bars
    )
    return find_missing_bars(landing.bronze_bars, candidate_bars).select(BARS.names)


def universe_drift(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Compare listings with the lake to flag never-loaded, stale, unlisted or misspelt symbols."""
    landing = Landing.of(spark, tables)
    return completeness.symbol_status(landing.listings, landing.bronze_bars, as_of)


def lake_partition_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the status of each daily bronze and silver partition from the storage inventory."""
    landing = Landing.of(spark, tables)
    return completeness.partition_status(landing.lake_objects, landing.index_bars)
