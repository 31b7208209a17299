"""The corrections table, which every silver job applies on top of bronze.

Corrections never modify bronze. The table is append-only: correcting a bar again adds another
row, and ``batch`` is the sequence number of the run that appended it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from marketlake.functions.clock import date_literal
from marketlake.operators.changes import upsert
from marketlake.operators.cleaning import clean_by_symbol
from marketlake.operators.feed import latest_versions
from marketlake.schemas import BAR_KEY, CORRECTIONS
from marketlake.sources.lake import Lake


def record_corrections(lake: Lake, versions: DataFrame) -> DataFrame:
    """Append versions newer than those stored, and return the latest version of each input bar."""
    table = lake.corrections
    version = struct("fetched_at", "quote_id")
    months = table.sizes(versions)
    existing = (
        table.read_partitions(months)
        .groupBy(BAR_KEY)
        .agg(F.max(version).alias("known"))
    )
    is_newer = col("known").isNull() | (version > col("known"))
    newer = versions.join(existing, BAR_KEY, "left").filter(is_newer)
    table.append(
        newer.withColumn("batch", lit(last_batch(lake) + 1)).select(CORRECTIONS.names)
    )
    return latest_versions(table.read_partitions(months)).join(
        versions, BAR_KEY, "left_semi"
    )


def last_batch(lake: Lake) -> int:
    """Return the latest correction batch number, or 0 if there are no corrections."""
    if not lake.corrections.months():
        return 0
    return lake.corrections.read().agg(F.max("batch")).first()[0] or 0


def first_corrected_month(lake: Lake) -> date:
    """Return a lower bound on the dates of corrected bars, using only the partition listing."""
    return min(lake.corrections.months().values(), default=date.max)


def get_latest_corrections(
    lake: Lake, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return the latest version of each corrected bar from ``first`` through ``last``."""
    corrections = lake.corrections.read(first, last).filter(
        f"date BETWEEN '{first}' AND '{last}'"
    )
    return latest_versions(corrections)


def with_quote_ids(bars: DataFrame, lake: Lake) -> DataFrame:
    """Add each bar's correction ``quote_id``. Bars before any corrected month skip the join."""
    in_range = col("date") >= date_literal(first_corrected_month(lake))
    quote_ids = get_latest_corrections(lake).select(*BAR_KEY, "quote_id")
    joined = bars.filter(in_range).join(quote_ids, BAR_KEY, "left")
    return joined.unionByName(
        bars.filter(~in_range | isnull("date")), allowMissingColumns=True
    )


def with_corrections(
    bars: DataFrame, lake: Lake, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Upsert the corrections from ``first`` through ``last`` into the cleaned bars."""
    if not lake.corrections.months():
        return bars
    return upsert(bars, get_latest_corrections(lake, first, last))


def corrected_histories(
    raw_bars: DataFrame, lake: Lake, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Clean bars and correct them as in :func:`with_corrections`, with one shuffle by symbol."""
    corrections = (
        get_latest_corrections(lake, first, last) if lake.corrections.months() else None
    )
    return clean_by_symbol(raw_bars, corrections)
