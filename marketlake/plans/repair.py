"""Merge late-arriving and revised bars into existing tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    last_day,
    least,
    lit,
    when,
)

from marketlake.functions.clock import date_literal
from marketlake.functions.windows import cumulative_window
from marketlake.operators.changes import changed_bars
from marketlake.operators.feed import late_corrections
from marketlake.operators.indicators import (
    LONGEST_FRAME,
    add_indicators,
    select_silver_columns,
)
from marketlake.plans.corrections import record_corrections
from marketlake.schemas import BAR_KEY, BARS, DOUBLE, VALUES, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from marketlake.sources.parquet import ZSTD_WRITE_OPTIONS, create_empty_dataframe
from marketlake.sources.scratch import (
    Materializer,
    materialize,
    materialized,
    working_tables,
)

log = logging.getLogger(__name__)

# Enough calendar days to cover 199 trading sessions, plus a margin.
_INITIAL_SEARCH_DAYS = 330
_SEARCH_GROWTH_FACTOR = 8
_CONTEXT_SCHEMA = struct(BARS, bollinger_upper=DOUBLE)


@dataclass(frozen=True)
class MergeReport:
    """Merge metrics. ``changes`` holds the inserted and updated bars with their ``action``."""

    inserted: int
    updated: int
    unchanged: int
    partitions_rewritten: int
    changes: DataFrame = field(repr=False, compare=False)


@dataclass(frozen=True)
class RestateReport:
    """Counts of the bars changed and the silver partitions rewritten by a restatement."""

    bars_changed: int
    partitions_rewritten: int


def merge_bars(table: DatePartitionedTable, incoming: DataFrame) -> MergeReport:
    """Upsert bars into a table, rewriting only the partitions that contain changes."""
    changes = materialize(
        changed_bars(_read_affected_partitions(table, incoming), incoming)
    )
    counts = (
        changes.groupBy(table.partition_column(changes), "action").count().collect()
    )
    inserted = sum(count for _, action, count in counts if action == "inserted")
    updated = sum(count for _, action, count in counts if action == "updated")
    unchanged = table.read().count() - updated
    partitions = {partition for partition, _, _ in counts}
    if partitions:
        table.upsert(changes, BAR_KEY)
    report = MergeReport(inserted, updated, unchanged, len(partitions), changes)
    log.info("%s", report)
    return report


def restate_silver(
    silver: DatePartitionedTable,
    incoming: DataFrame,
    select_changes: Callable[[DataFrame, DataFrame], DataFrame] = changed_bars,
) -> RestateReport:
    """Upsert bars into silver and recompute the indicators that depend on them.

    ``select_changes`` takes the stored and incoming bars and returns the changes to apply. A change
    affects its own bar and the symbol's next 199, and only those dates are rewritten.
    """
    with working_tables(**ZSTD_WRITE_OPTIONS) as materializer:
        changes = materializer(
            select_changes(_read_affected_partitions(silver, incoming), incoming)
        )
        change_count, partitions = changes.count(), ()
        if change_count:
            restated = _recompute_affected_rows(
                _read_context_bars(silver, changes, materializer), changes
            )
            partitions = silver.upsert(restated, BAR_KEY)
    report = RestateReport(change_count, len(partitions))
    log.info("%s", report)
    return report


def apply_late_corrections(
    landing: Landing, lake: Lake, fetched_since: date
) -> RestateReport:
    """Record late or revised bars fetched on or after ``fetched_since``, and restate silver.

    Bronze is not modified. All subsequent silver jobs apply the recorded corrections.
    """
    with materialized(late_corrections(landing.quote_feed, fetched_since)) as versions:
        return restate_silver(lake.silver, record_corrections(lake, versions))


def _read_affected_partitions(
    table: DatePartitionedTable, incoming: DataFrame
) -> DataFrame:
    """Read the table partitions that the incoming rows belong to."""
    table.recover()
    return table.read_partitions(table.sizes(incoming))


def _read_context_bars(
    silver: DatePartitionedTable, changes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Read each changed symbol's bars, from 199 before its first change to 199 after its last.

    The initial date range usually contains enough bars. It is expanded only for symbols that need
    more, and never beyond the table's date bounds.
    """
    context_bars = create_empty_dataframe(silver.spark, _CONTEXT_SCHEMA)
    months = silver.months().values()
    if not months:
        return context_bars
    table_start = date_literal(min(months))
    table_end = last_day(date_literal(max(months)))
    date_bounds = (F.min("date").alias("earliest"), F.max("date").alias("latest"))
    change_ranges = changes.groupBy("symbol").agg(*date_bounds)
    search_days = _INITIAL_SEARCH_DAYS
    search_ranges = change_ranges.selectExpr(
        "symbol",
        f"earliest - {search_days} AS first",
        f"latest + {search_days} AS last",
    )
    while True:
        search_ranges = materializer(search_ranges)
        first = greatest(F.min("first"), table_start)
        last = least(F.max("last"), table_end)
        range_count, first, last = search_ranges.agg(F.count("*"), first, last).first()
        if not range_count:
            return context_bars
        bars = (
            silver.read(first, last)
            .join(search_ranges, "symbol")
            .filter("date BETWEEN first AND last")
        )
        context_bars = context_bars.union(
            materializer(bars.select(_CONTEXT_SCHEMA.names))
        )
        search_ranges = _next_search_ranges(
            change_ranges, context_bars, search_days, table_start, table_end
        )
        search_days *= _SEARCH_GROWTH_FACTOR


def _next_search_ranges(
    change_ranges: DataFrame,
    context_bars: DataFrame,
    search_days: int,
    table_start: Column,
    table_end: Column,
) -> DataFrame:
    """Return the next date ranges beyond ``search_days`` for symbols that need more bars."""
    earliest = col("earliest")
    latest = col("latest")
    day = col("date")
    lookback_end = earliest - search_days - 1
    lookahead_start = latest + search_days + 1

    def has_too_few_bars(condition: Column) -> Column:
        return count_if(condition) < LONGEST_FRAME - 1

    def make_range(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"))

    # Only a symbol's very first bar has null Bollinger bands.
    has_first_bar = bool_or(day.isNotNull() & col("bollinger_upper").isNull())
    needs_lookback = (
        has_too_few_bars(day < earliest)
        & ~has_first_bar
        & (lookback_end >= table_start)
    )
    needs_lookahead = has_too_few_bars(day > latest) & (lookahead_start <= table_end)
    ranges = array(
        when(
            needs_lookback,
            make_range(earliest - search_days * _SEARCH_GROWTH_FACTOR, lookback_end),
        ),
        when(
            needs_lookahead,
            make_range(lookahead_start, latest + search_days * _SEARCH_GROWTH_FACTOR),
        ),
    )
    by_symbol = change_ranges.join(context_bars, "symbol", "left").groupBy(
        change_ranges.columns
    )
    pending_ranges = by_symbol.agg(array_compact(ranges).alias("stretches"))
    return pending_ranges.select("symbol", inline("stretches"))


def _recompute_affected_rows(context_bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute silver rows for changed bars and for bars whose window frame includes one."""
    existing = context_bars.select(*BARS.names, lit(False).alias("changed"))
    combined = existing.union(changes.select(*BARS.names, lit(True))).repartition(
        "symbol"
    )
    deduplicated = combined.groupBy(BAR_KEY).agg(
        F.max(F.struct("changed", *VALUES)).alias("bar")
    )
    bars = add_indicators(deduplicated.select(*BAR_KEY, "bar.*"))
    last_change = F.max(when(col("changed"), col("bar_number"))).over(
        cumulative_window()
    )
    flagged = bars.withColumn(
        "reached", col("bar_number") - last_change < LONGEST_FRAME
    )
    return select_silver_columns(flagged.filter("reached"))
