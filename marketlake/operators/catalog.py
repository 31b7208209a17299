"""Lake metadata derived from the object store inventory, without reading data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, row_number, when

from marketlake.functions.lake_keys import DATA_SUFFIX, bronze_key, parse_key_date
from marketlake.functions.windows import cumulative_date_window
from marketlake.operators.cleaning import bar_date
from marketlake.settings import BRONZE_PREFIX


def layer_files(objects: DataFrame, prefix: str) -> DataFrame:
    """List a layer's Parquet objects with their partition ``date``; null for unparseable keys."""
    key = col("object_key")
    files = objects.filter(key.startswith(f"{prefix}/") & key.endswith(DATA_SUFFIX))
    return files.withColumn("date", parse_key_date(key, f"{prefix}/"))


def bronze_files(objects: DataFrame) -> DataFrame:
    """List bronze Parquet objects; ``canonical`` flags those at their date's standard key."""
    is_canonical = col("date").isNotNull() & (col("object_key") == bronze_key("date"))
    return layer_files(objects, BRONZE_PREFIX).select(
        "object_key", "size_bytes", "date", is_canonical.alias("canonical")
    )


def layer_days(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the file count, total size and last modified time per date partition of a layer."""
    dated_files = layer_files(objects, prefix).filter(col("date").isNotNull())
    return dated_files.groupBy("date").agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("modified_at").alias("modified_at"),
    )


def rows_per_date(raw_bars: DataFrame) -> DataFrame:
    """Count raw ``bars`` per date and number the dates from 1 as ``n``."""
    dated_bars = raw_bars.filter(col("bar_time").isNotNull())
    counts = dated_bars.groupBy(bar_date()).agg(count("*").alias("bars"))
    return counts.select(
        "date", row_number().over(cumulative_date_window()).alias("n"), "bars"
    )


def plan_backfill(raw_bars: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the backfill action (write or skip) per date in ``raw_bars``, with running totals."""
    stored_dates = layer_days(objects, BRONZE_PREFIX).select("date", "files")
    is_stored = col("files").isNotNull()
    return (
        rows_per_date(raw_bars)
        .join(broadcast(stored_dates), "date", "left")
        .select(
            "date",
            "n",
            "bars",
            bronze_key("date").alias("target_key"),
            when(is_stored, "skip").otherwise("write").alias("action"),
            count_if(~is_stored)
            .over(cumulative_date_window())
            .cast("int")
            .alias("dates_written"),
            count_if(is_stored)
            .over(cumulative_date_window())
            .cast("int")
            .alias("dates_skipped"),
        )
    )
