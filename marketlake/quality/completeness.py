"""Completeness checks for the lake's symbols and daily partitions."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, translate, when, zeroifnull

from marketlake.operators.catalog import layer_days
from marketlake.operators.cleaning import filter_complete_rows
from marketlake.operators.sessions import sessions
from marketlake.schemas import BAR_KEY
from marketlake.settings import BRONZE_PREFIX, SILVER_PREFIX

_PADDING_CHARS = " \N{NO-BREAK SPACE}"


def symbol_status(listings: DataFrame, raw_bars: DataFrame, as_of: date) -> DataFrame:
    """Classify each listed or loaded symbol as unlisted, never loaded, current or silent.

    An unlisted symbol's ``near_match`` is a listed symbol that differs only in case or padding.
    """
    listed_symbols = (
        listings.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("times_listed"))
    )
    loaded_symbols = (
        filter_complete_rows(raw_bars)
        .filter(col("date") <= as_of)
        .select(BAR_KEY)
        .distinct()
        .groupBy("symbol")
        .agg(count("*").alias("bars"), F.max("date").alias("last_date"))
    )
    near_matches = listed_symbols.groupBy(_normalized_symbol()).agg(
        F.min("symbol").alias("near_match")
    )
    is_unlisted = col("times_listed").isNull()
    status = (
        when(is_unlisted, "unlisted")
        .when(col("last_date").isNull(), "never_loaded")
        .when(col("last_date") == as_of, "current")
        .otherwise("silent")
    )
    return (
        listed_symbols.join(loaded_symbols, "symbol", "full")
        .select("*", _normalized_symbol())
        .join(near_matches, "spelling", "left")
        .select(
            "symbol",
            zeroifnull("times_listed").alias("times_listed"),
            zeroifnull("bars").alias("bars"),
            "last_date",
            status.alias("status"),
            when(is_unlisted, col("near_match")).alias("near_match"),
        )
    )


def partition_status(inventory: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Use the storage inventory to flag dates that need a backfill, silver rerun or compaction."""

    def get_layer_stats(name: str, prefix: str) -> DataFrame:
        return layer_days(inventory, prefix).select(
            "date",
            col("files").alias(f"{name}_files"),
            col("modified_at").alias(f"{name}_at"),
        )

    bronze_files = zeroifnull("bronze_files")
    silver_files = zeroifnull("silver_files")
    status = (
        when(bronze_files + silver_files == 0, "missing")
        .when(bronze_files == 0, "orphan_silver")
        .when(silver_files == 0, "no_silver")
        .when(col("bronze_at") > col("silver_at"), "stale_silver")
        .when((bronze_files > 1) | (silver_files > 1), "fragmented")
        .otherwise("ok")
    )
    return (
        sessions(index_bars)
        .withColumn("is_session", lit(True))
        .join(get_layer_stats("bronze", BRONZE_PREFIX), "date", "full")
        .join(get_layer_stats("silver", SILVER_PREFIX), "date", "full")
        .select(
            "date",
            col("is_session").isNotNull().alias("is_session"),
            bronze_files.alias("bronze_files"),
            silver_files.alias("silver_files"),
            status.alias("status"),
        )
    )


def _normalized_symbol() -> Column:
    """Trim the symbol and uppercase its ASCII letters, leaving other letters unchanged."""
    trimmed = btrim("symbol", lit(_PADDING_CHARS))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase).alias(
        "spelling"
    )
