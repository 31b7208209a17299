"""Entry points that run the lake's jobs on a directory of landing tables.

Each runs against a new lake in the session's shared scratch directory and returns the job's output.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketlake.functions.clock import calendar_days, week_bounds
from marketlake.functions.periods import DEFAULT_PERIOD
from marketlake.operators.cleaning import bar_date, clean_by_date
from marketlake.operators.feed import latest_versions, usable_quotes
from marketlake.operators.responses import run_date
from marketlake.operators.universe import only_listed
from marketlake.plans.adoption import import_files, read_imported_rows
from marketlake.plans.backfill import backfill
from marketlake.plans.corrections import first_corrected_month, with_quote_ids
from marketlake.plans.evening import evening_reports_table, refresh_and_publish
from marketlake.plans.failures import BACKFILL, DAILY, failures_table
from marketlake.plans.full_frames import extend_silver, rebuild_frames
from marketlake.plans.ingest import ingest_day, ingest_days
from marketlake.plans.quarantine import quarantine
from marketlake.plans.refresh import bootstrap, catch_up, refresh
from marketlake.plans.repair import apply_late_corrections, merge_bars
from marketlake.plans.revision_history import revision_table, update_revisions
from marketlake.plans.silver import rows_loaded_by_mode, run_silver
from marketlake.plans.unify import unify_layouts
from marketlake.schemas import BAR_KEY, BARS, INDICATORS, SILVER, VALUES
from marketlake.settings import AS_OF
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing, Tables
from marketlake.sources.scratch import materialize, new_scratch_path

CORRECTIONS_SINCE = date(2024, 3, 1)
LAST_SESSION = date(2024, 4, 9)


def ingest_daily(spark: SparkSession, tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Run the daily load for one day and return the bronze rows written."""
    lake = _new_lake(spark)
    ingest_day(Landing.of(spark, tables), lake, as_of)
    return lake.raw_bars_on(as_of)


def backfill_bronze(
    spark: SparkSession,
    tables: Tables,
    period: str = DEFAULT_PERIOD,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill the existing bronze layer and return the rows in the new partitions."""
    landing = Landing.of(spark, tables)
    lake = _create_lake_with_bars(landing.bronze_bars)
    existing_days = lake.bronze.stored_days()
    backfill(landing, lake, period, as_of)
    return lake.raw_bars_on(*(lake.bronze.stored_days() - existing_days))


def silver_backfill(spark: SparkSession, tables: Tables) -> DataFrame:
    """Backfill silver and return every cleaned bar with its 14 indicators."""
    lake = _new_lake(spark)
    run_silver(lake, "backfill", bronze=Landing.of(spark, tables).bronze_bars)
    return lake.silver.read()


def silver_daily(spark: SparkSession, tables: Tables, as_of: date = AS_OF) -> DataFrame:
    """Return one day of silver, computed from a 200-day lookback."""
    lake = _new_lake(spark)
    run_silver(lake, as_of=as_of, bronze=Landing.of(spark, tables).bronze_bars)
    return lake.silver.read()


def daily_refresh(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Run the evening refresh on the existing bronze layer and return that day's silver rows."""
    landing = Landing.of(spark, tables)
    lake = _create_lake_with_bars(landing.bronze_bars)
    refresh(landing, lake, as_of)
    return lake.silver.read()


def lake_bootstrap(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Bootstrap a lake from the provider's full history and return its silver layer."""
    lake = _new_lake(spark)
    bootstrap(Landing.of(spark, tables), lake, as_of=as_of)
    return lake.silver.read()


def refresh_catch_up(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return silver after catching up the week of ``as_of`` on a lake seeded with earlier bars."""
    monday, sunday = week_bounds(as_of)
    landing = Landing.of(spark, tables)
    lake = _create_lake_with_bars(landing.bronze_bars.filter(bar_date() < monday))
    catch_up(landing, lake, monday, sunday)
    return lake.silver.read()


def read_day_or_empty(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return bronze rows for the week of ``as_of``, treating missing partitions as empty."""
    lake = _create_lake_with_bars(Landing.of(spark, tables).bronze_bars)
    return lake.raw_bars_on(*calendar_days(*week_bounds(as_of)))


def bronze_lookback_scan(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Report the raw rows that each silver job mode reads from each daily partition."""
    return rows_loaded_by_mode(
        _create_lake_with_bars(Landing.of(spark, tables).bronze_bars), as_of
    )


def unify_bronze_layouts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge typed and legacy text bronze rows into a single cleaned history."""
    sources = _bronze_exports(Landing.of(spark, tables))
    return unify_layouts(spark, sources, new_scratch_path(spark, "history"))


def import_bronze(spark: SparkSession, tables: Tables) -> DataFrame:
    """Import typed and text bronze rows into one lake; return both stored and rejected rows."""
    lake = _new_lake(spark)
    import_files(lake, _bronze_exports(Landing.of(spark, tables)))
    return read_imported_rows(lake).select(
        "origin",
        "route",
        bar_date(),
        "symbol",
        *VALUES,
        "dividends",
        "stock_splits",
        "unreadable"
    )


def failed_symbols(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Return the listed symbols that failed in each daily load and a backfill, with the reason."""
    landing = Landing.of(spark, tables)
    lake = _new_lake(spark)
    backfill(landing, lake, as_of=as_of)
    days = [
        day
        for (day,) in landing.quote_responses.select(run_date()).distinct().collect()
    ]
    if days:
        ingest_days(landing, lake, min(days), max(days))
    daily_failures, backfill_failures = (
        failures_table(lake, job)
        .read_partitions(run_dates)
        .select(lit(job).alias("job"), "*")
        for job, run_dates in ((DAILY, days), (BACKFILL, [as_of]))
    )
    return daily_failures.union(backfill_failures)


def evening_report(
    spark: SparkSession, tables: Tables, as_of: date = LAST_SESSION
) -> DataFrame:
    """Return evening reports for Monday through ``as_of`` from a lake seeded with earlier bars."""
    landing, (monday, _) = Landing.of(spark, tables), week_bounds(as_of)
    history = landing.bronze_bars.filter(bar_date() < monday)
    lake = _create_lake_with_bars(history)
    run_silver(lake, "backfill", bronze=history)
    for day in calendar_days(monday, as_of):
        refresh_and_publish(landing, lake, day)
    return evening_reports_table(lake).read()


def quarantine_bars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every bronze row rejected during cleaning, with the reason."""
    raw_bars = Landing.of(spark, tables).bronze_bars
    return quarantine(raw_bars, new_scratch_path(spark, "quarantine")).rejected


def bronze_repair_merge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert the latest provider bars into the cleaned history; return all rows with ``action``."""
    landing = Landing.of(spark, tables)
    table = DatePartitionedTable(spark, new_scratch_path(spark, "bars"), BARS)
    table.replace(clean_by_date(landing.bronze_bars, table.gathered))
    latest = only_listed(
        latest_versions(usable_quotes(landing.quote_feed)), landing.listings
    )
    actions = merge_bars(table, latest).changes.select(*BAR_KEY, "action")
    action = coalesce("action", lit("unchanged")).alias("action")
    return table.read().join(actions, BAR_KEY, "left").select(*BARS.names, action)


def silver_restate(
    spark: SparkSession, tables: Tables, fetched_since: date = CORRECTIONS_SINCE
) -> DataFrame:
    """Return each corrected symbol's restated silver rows, from its earliest correction onward."""
    landing = Landing.of(spark, tables)
    lake = _new_lake(spark)
    run_silver(lake, "backfill", bronze=landing.bronze_bars)
    apply_late_corrections(landing, lake, fetched_since)
    earliest = (
        lake.corrections.read().groupBy("symbol").agg(F.min("date").alias("earliest"))
    )
    corrected = lake.silver.read(first_corrected_month(lake)).join(earliest, "symbol")
    return corrected.filter(col("date") >= col("earliest")).select(SILVER.names)


def lasting_corrections(
    spark: SparkSession,
    tables: Tables,
    as_of: date = LAST_SESSION,
    fetched_since: date = CORRECTIONS_SINCE,
) -> DataFrame:
    """Restate silver, then return the output of a daily run and a backfill using only the lake."""
    landing = Landing.of(spark, tables)
    lake = _create_lake_with_bars(landing.bronze_bars)
    run_silver(lake, "backfill", bronze=landing.bronze_bars)
    apply_late_corrections(landing, lake, fetched_since)

    run_silver(lake, "daily", as_of)
    daily = materialize(lake.silver.read(as_of, as_of).withColumn("run", lit("daily")))
    run_silver(lake, "backfill")
    runs = daily.union(lake.silver.read().withColumn("run", lit("backfill")))
    return with_quote_ids(runs, lake).select(
        "run", "date", "symbol", "quote_id", *VALUES, *INDICATORS
    )


def silver_daily_full_frames(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF
) -> DataFrame:
    """Build silver one day at a time from Monday through ``as_of``, using full window frames.

    History before Monday is read from the frame checkpoint, and the rest from daily partitions.
    """
    raw_bars, (monday, _) = Landing.of(spark, tables).bronze_bars, week_bounds(as_of)
    lake = _create_lake_with_bars(raw_bars.filter(bar_date() >= monday))
    rebuild_frames(lake, monday - timedelta(days=1), raw_bars)
    for day in calendar_days(monday, as_of):
        extend_silver(lake, day)
    return lake.silver.read()


def bar_revision_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every version of every provider bar with its validity interval."""
    table = revision_table(spark, new_scratch_path(spark, "revisions"))
    update_revisions(table, Landing.of(spark, tables).quote_feed)
    return table.read()


def _bronze_exports(landing: Landing) -> dict[str, str]:
    return {"typed": landing.path("bronze_bars"), "text": landing.path("bronze_text")}


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _create_lake_with_bars(raw_bars: DataFrame) -> Lake:
    lake = _new_lake(raw_bars.sparkSession)
    lake.store_raw_bars(raw_bars)
    return lake
