"""Predefined queries that expose each ingestion and cleaning step over the landing tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, try_divide

from marketlake.functions.clock import on_or_after, on_or_before
from marketlake.functions.periods import DEFAULT_PERIOD
from marketlake.functions.tickers import symbol_to_ticker
from marketlake.operators import catalog, feed, responses, run_requests, universe
from marketlake.operators.changes import upsert
from marketlake.operators.cleaning import clean, parse_text_bars
from marketlake.operators.indicators import BAND_BARS, BAND_STDDEVS, add_indicators
from marketlake.operators.sessions import with_last_session
from marketlake.schemas import CLOSES, VALUES
from marketlake.settings import (
    AS_OF,
    BACKFILL_BATCH_SIZE,
    BRONZE_PREFIX,
    DAILY_BATCH_SIZE,
)
from marketlake.sources.landing import Landing, Tables


def resolve_run_requests(spark: SparkSession, tables: Tables) -> DataFrame:
    """Validate each job request and resolve its business date and read start date."""
    return run_requests.resolve_requests(Landing.of(spark, tables).run_requests)


def market_traded(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag whether each request's business date was a trading day."""
    landing = Landing.of(spark, tables)
    runs = run_requests.with_business_date(landing.run_requests).select(
        "run_id", "as_of"
    )
    return with_last_session(runs, landing.index_bars)


def symbol_universe(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each symbol list entry with its position, ticker, and daily and backfill batches."""
    return universe.list_entries(Landing.of(spark, tables).listings).select(
        "position",
        "symbol",
        symbol_to_ticker("symbol").alias("ticker"),
        universe.batch_number(DAILY_BATCH_SIZE).alias("daily_batch"),
        universe.batch_number(BACKFILL_BATCH_SIZE).alias("backfill_batch"),
    )


def first_symbols(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the first 20 entries of the symbol list, with the total entry count."""
    return universe.list_preview(Landing.of(spark, tables).listings)


def batch_manifest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the provider request batches for a daily load and a backfill."""
    entries = universe.list_entries(Landing.of(spark, tables).listings)
    return universe.request_batches(entries, (DAILY_BATCH_SIZE, BACKFILL_BATCH_SIZE))


def unpivot_quotes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Unpivot all wide-format and single-ticker responses into long-format bars."""
    return responses.unpivot(Landing.of(spark, tables).quote_responses).drop("run_date")


def quotes_recent(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the listed symbols' quotes for the feed's last five dates, as raw bars."""
    landing = Landing.of(spark, tables)
    return feed.history_bars(landing.quote_feed, landing.listings, "5d", as_of)


def quotes_by_period(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the history that each backfill period selects for each listed symbol."""
    landing = Landing.of(spark, tables)
    return feed.history_by_period(landing.quote_feed, landing.listings, as_of)


def missing_symbols(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the requested tickers missing from each response."""
    return responses.missing_tickers(Landing.of(spark, tables).quote_responses)


def batch_coverage(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Count returned and failed symbols per batch for a daily load and a default backfill."""
    landing = Landing.of(spark, tables)
    entries = universe.list_entries(landing.listings)
    fetched_on_date = on_or_after("fetched_at", as_of) & on_or_before(
        "fetched_at", as_of
    )
    daily = responses.same_day_bars(landing.quote_responses.filter(fetched_on_date))
    history = feed.deliveries_in_period(landing.quote_feed, DEFAULT_PERIOD, as_of)

    def compute_coverage(job: str, loaded: DataFrame, batch_size: int) -> DataFrame:
        batches = universe.coverage_by_batch(entries, loaded, batch_size)
        return batches.select(lit(job).alias("job"), "*")

    return compute_coverage("daily", daily, DAILY_BATCH_SIZE).unionByName(
        compute_coverage("backfill", history, BACKFILL_BATCH_SIZE)
    )


def ingest_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the daily load totals for every date on which responses were fetched."""
    landing = Landing.of(spark, tables)
    fetch_dates = landing.quote_responses.select(
        responses.run_date().alias("as_of")
    ).distinct()
    run_days = with_last_session(fetch_dates, landing.index_bars)
    return responses.load_totals(
        run_days.withColumnRenamed("as_of", "run_date"),
        responses.same_day_bars(landing.quote_responses),
        landing.listings,
    )


def backfill_plan(
    spark: SparkSession,
    tables: Tables,
    period: str = DEFAULT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Dry-run a backfill against the object store inventory."""
    landing = Landing.of(spark, tables)
    history = feed.history_bars(landing.quote_feed, landing.listings, period, as_of)
    return catalog.plan_backfill(history, landing.lake_objects)


def lake_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the bronze Parquet files in the object store inventory, with their partition dates."""
    return catalog.bronze_files(Landing.of(spark, tables).lake_objects)


def stored_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the bronze partition dates in the object store inventory."""
    objects = Landing.of(spark, tables).lake_objects
    return catalog.layer_days(objects, BRONZE_PREFIX).drop("modified_at")


def clean_bars(
    spark: SparkSession, tables: Tables, values: Sequence[str] = VALUES
) -> DataFrame:
    """Return one typed bar per symbol and date with the given ``values``, used by all analyses."""
    landing = Landing.of(spark, tables)
    bars = clean(landing.bronze_bars, values)
    if landing.lake:
        return upsert(bars, feed.latest_versions(landing.lake.corrections.read()))
    return bars


def clean_text_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse and clean the legacy bronze rows that are stored as text."""
    return clean(parse_text_bars(Landing.of(spark, tables).bronze_text))


def rsi_components(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the silver RSI with the intermediate columns that silver drops."""
    return add_indicators(clean_bars(spark, tables, CLOSES)).select(
        "symbol",
        "date",
        "price_change",
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
        "rsi_14",
    )


def bollinger_bands(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the silver Bollinger bands with standard deviation and width relative to the mean."""
    return add_indicators(clean_bars(spark, tables, CLOSES)).select(
        "symbol",
        "date",
        least("bar_number", lit(BAND_BARS)).alias("frame_bars"),
        "sma_20",
        "std_20",
        "bollinger_upper",
        "bollinger_lower",
        try_divide(2 * BAND_STDDEVS * col("std_20"), "sma_20").alias("band_width"),
    )
