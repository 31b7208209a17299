"""The evening report: a screener of all stocks with daily top-mover ranks and MACD crossovers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from marketlake.analytics.market import (
    SCREENER_COLUMNS,
    build_leaderboards_from_silver,
    build_screener_from_latest,
)
from marketlake.analytics.signals import find_macd_crossovers_on_date
from marketlake.functions.clock import today
from marketlake.plans.refresh import RefreshReport, refresh
from marketlake.schemas import DATE, DOUBLE, INT, STRING, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing

_RANK_COLUMNS = {
    "gainers": "gainer_rank",
    "losers": "loser_rank",
    "volume": "volume_rank",
}

EVENING_REPORT = struct(
    struct(as_of=DATE, symbol=STRING, date=DATE, age_days=INT),
    struct(**dict.fromkeys(SCREENER_COLUMNS, DOUBLE), rsi_percentile=DOUBLE),
    struct(**dict.fromkeys(_RANK_COLUMNS.values(), INT), macd_cross=STRING),
)


def evening_reports_table(lake: Lake) -> DatePartitionedTable:
    """Return the table of published reports, partitioned by ``as_of``."""
    return lake.report_table("evening", EVENING_REPORT, "as_of")


def refresh_and_publish(
    landing: Landing, lake: Lake, as_of: date | None = None
) -> RefreshReport:
    """Run the evening refresh and publish its report. Nothing is published if the refresh fails."""
    result = refresh(landing, lake, as_of)
    publish_report(lake, result.as_of)
    return result


def publish_report(lake: Lake, as_of: date | None = None) -> None:
    """Overwrite the report for ``as_of`` using stored silver data up to that date."""
    as_of = as_of or today()
    lake.silver.recover()
    report = _build_report(
        lake.silver.read(last=as_of), lake.silver.read(as_of, as_of), as_of
    )
    evening_reports_table(lake).replace(report, [as_of])


def _build_report(history: DataFrame, as_of_bars: DataFrame, as_of: date) -> DataFrame:
    """Build the report from stored indicator values without recomputing them."""
    latest_columns = (
        max_by(name, "date").alias(name) for name in ("date", *SCREENER_COLUMNS)
    )
    latest = history.groupBy("symbol").agg(*latest_columns)
    ranks = (
        build_leaderboards_from_silver(as_of_bars)
        .groupBy("symbol")
        .pivot("board", list(_RANK_COLUMNS))
        .min("rank")
    )
    crossovers = find_macd_crossovers_on_date(history, as_of)
    return (
        build_screener_from_latest(latest, as_of)
        .join(ranks.withColumnsRenamed(_RANK_COLUMNS), "symbol", "left")
        .join(
            crossovers.select("symbol", col("direction").alias("macd_cross")),
            "symbol",
            "left",
        )
        .withColumn("as_of", lit(as_of))
        .select(EVENING_REPORT.names)
    )
