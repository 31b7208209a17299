"""Audit the stored silver table against one recomputed from current bronze and corrections."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    nullif,
    struct,
    transform,
    when,
)

from marketlake.functions.numbers import is_finite
from marketlake.operators.indicators import to_silver
from marketlake.plans.corrections import corrected_histories
from marketlake.schemas import BAR_KEY, INDICATORS, VALUES
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

STATUSES = ("missing", "orphan", "wrong_bar", "stale")

_INDICATOR_TOLERANCE = 1e-5


@dataclass(frozen=True)
class AuditReport:
    """The audit ``findings``, their count per status and the affected dates."""

    counts: dict[str, int]
    days_to_rerun: list[date]
    findings: DataFrame = field(repr=False, compare=False)


def audit_silver(lake: Lake) -> AuditReport:
    """Find missing, orphaned, incorrect or stale silver rows without modifying either layer."""
    expected = to_silver(corrected_histories(lake.raw_bars(), lake))
    findings = materialize(find_mismatches(lake.silver.read(), expected))
    daily_counts = findings.groupBy("status", "date").count().collect()
    counts = {
        status: sum(n for s, _, n in daily_counts if s == status) for status in STATUSES
    }
    report = AuditReport(counts, sorted({day for _, day, _ in daily_counts}), findings)
    log.info("%s", report)
    return report


def find_mismatches(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Diff two silver tables, returning each mismatch's ``status`` and ``differing`` columns."""
    stored = col("stored")
    expected = col("expected")
    pairs = _join_stored_and_expected(stored_df, expected_df)
    wrong = concat_ws(
        ",", *(when(~stored[c].eqNullSafe(expected[c]), c) for c in VALUES)
    )
    stale = concat_ws(
        ",", *(when(_values_differ(stored[c], expected[c]), c) for c in INDICATORS)
    )
    compared = pairs.filter(~stored.eqNullSafe(expected)).withColumns(
        {"wrong": nullif(wrong, lit("")), "stale": nullif(stale, lit(""))}
    )
    status = (
        when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(col("wrong").isNotNull(), "wrong_bar")
        .when(col("stale").isNotNull(), "stale")
    )
    diff_cols = when(
        stored.isNotNull() & expected.isNotNull(), concat_ws(",", "wrong", "stale")
    )
    findings = compared.select(
        *BAR_KEY, status.alias("status"), diff_cols.alias("differing")
    )
    return findings.filter(col("status").isNotNull())


def _join_stored_and_expected(
    stored_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Full outer join each bar's ``stored`` and ``expected`` values, with null for a missing side.

    The join is on whole per-symbol histories, whose size is bounded by the calendar. The expected
    side is already partitioned by symbol, so it needs no additional shuffle.
    """

    def nest_bars(silver: DataFrame, name: str) -> DataFrame:
        bar = struct("date", struct(*VALUES, *INDICATORS).alias("values"))
        return (
            silver.repartition("symbol")
            .groupBy("symbol")
            .agg(collect_list(bar).alias(name))
        )

    def pair_with_expected(day: Column, stored: Column) -> Column:
        expected = get("wanted", array_position("wanted_days", day).cast("int") - 1)[
            "values"
        ]
        return struct(
            day.alias("date"), stored.alias("stored"), expected.alias("expected")
        )

    joined = nest_bars(stored_df, "held").join(
        nest_bars(expected_df, "wanted"), "symbol", "full"
    )
    joined = joined.withColumns(
        {side: coalesce(side, array()) for side in ("held", "wanted")}
    )
    joined = joined.withColumn("wanted_days", col("wanted.date"))
    missing_dates = array_except("wanted_days", "held.date")
    pairs = concat(
        transform("held", lambda bar: pair_with_expected(bar["date"], bar["values"])),
        transform(missing_dates, lambda day: pair_with_expected(day, lit(None))),
    )
    return joined.select("symbol", inline(pairs))


def _values_differ(left: Column, right: Column) -> Column:
    """Flag differences beyond a rounding tolerance. Null, NaN and infinities must match exactly."""
    tolerance = _INDICATOR_TOLERANCE * greatest(lit(1.0), F.abs(left), F.abs(right))
    return when(
        is_finite(left) & is_finite(right), F.abs(left - right) > tolerance
    ).otherwise(~left.eqNullSafe(right))
