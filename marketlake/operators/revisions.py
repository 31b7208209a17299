"""Version history (SCD Type 2) of each bar in the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from marketlake.functions.clock import time_slot
from marketlake.schemas import BAR_KEY, DATE, DOUBLE, INSTANT, INT, LONG, STRING, struct
from marketlake.sources.scratch import materialize

VERSIONS = struct(
    symbol=STRING,
    date=DATE,
    version=INT,
    close=DOUBLE,
    volume=LONG,
    valid_from=INSTANT,
    valid_to=INSTANT,
)

_BUCKET_DURATION = timedelta(minutes=1)
_BUCKET_KEY = [*BAR_KEY, "slot"]


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Return one row per change in a bar's close or volume, valid until the next change.

    Ties on fetch time are broken by the highest ``quote_id``. A frequently polled bar may have too
    many rows for one task, so changes are detected within one-minute buckets in a single pass over
    ``quotes``. Only the bucket summaries are windowed across the whole bar.
    """
    candidates = materialize(_changes_within_buckets(quotes))
    version_starts = candidates.join(
        _bucket_boundaries(candidates), _BUCKET_KEY
    ).filter(col("changed") | (col("opens_slot") & col("opens_with_change")))
    window = Window.partitionBy(_BUCKET_KEY).orderBy("fetched_at")
    return version_starts.select(
        *BAR_KEY,
        (col("versions_before") + row_number().over(window))
        .cast("int")
        .alias("version"),
        "state.*",
        col("fetched_at").alias("valid_from"),
        coalesce(lead("fetched_at").over(window), "next_change").alias("valid_to"),
    )


def _changes_within_buckets(quotes: DataFrame) -> DataFrame:
    """Return the ``state`` at each time bucket's first fetch and at every change within it."""
    values = (max_by(c, "quote_id").alias(c) for c in ("close", "volume"))
    prev_state = lag("state").over(
        Window.partitionBy(_BUCKET_KEY).orderBy("fetched_at")
    )
    has_changed = prev_state.isNotNull() & (prev_state != col("state"))
    return (
        quotes.withColumn("slot", time_slot("fetched_at", _BUCKET_DURATION))
        .repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY, "fetched_at")
        .agg(F.struct(*values).alias("state"))
        .withColumns({"opens_slot": prev_state.isNull(), "changed": has_changed})
        .filter("opens_slot OR changed")
    )


def _bucket_boundaries(candidates: DataFrame) -> DataFrame:
    """Compute each bucket's version offset, next change and whether it starts with a change."""
    buckets = candidates.groupBy(_BUCKET_KEY).agg(
        F.min("fetched_at").alias("first_fetch"),
        min_by("state", "fetched_at").alias("first_state"),
        max_by("state", "fetched_at").alias("last_state"),
        count_if("changed").alias("inner_changes"),
        F.min(when(col("changed"), col("fetched_at"))).alias("first_inner_change"),
    )
    asc_window = Window.partitionBy(BAR_KEY).orderBy("slot")
    desc_window = Window.partitionBy(BAR_KEY).orderBy(desc("slot"))
    later_buckets_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_state = col("opens_with_change")
    change_count = col("inner_changes") + is_new_state.cast("long")
    first_change = when(is_new_state, col("first_fetch")).otherwise(
        col("first_inner_change")
    )
    return buckets.withColumn(
        "opens_with_change",
        ~col("first_state").eqNullSafe(lag("last_state").over(asc_window)),
    ).select(
        *_BUCKET_KEY,
        "opens_with_change",
        (F.sum(change_count).over(asc_window) - change_count).alias("versions_before"),
        F.min(first_change).over(later_buckets_window).alias("next_change"),
    )
