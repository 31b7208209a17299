"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from marketlake.functions.clock import local_date, month_label, year_label
from marketlake.functions.numbers import is_finite
from marketlake.operators.cleaning import bar_date
from marketlake.operators.indicators import add_indicators

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# Keeps the 2**14 smallest hashes (at most 128 KB): exact up to that count, about 0.8% error above.
_THETA_LOG_ENTRIES = 14
# Enough counters to keep a ticker's count error under 0.1% of all rows, in any input order.
_MAX_TRACKED_TICKERS = 3_000


def estimate_return_quantiles(
    bars: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of all finite daily returns, per month and overall."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("daily_return", fractions, _QUANTILE_ACCURACY)
    estimate_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        add_indicators(bars)
        .filter(is_finite("daily_return"))
        .withColumn("period", explode(array(month_label("date"), lit("all"))))
        .groupBy("period")
        .agg(count("*").alias("returns"), estimates.alias("estimates"))
        .select("*", explode(estimate_by_percentile).alias("percentile", "estimate"))
        .select("period", "percentile", "returns", "estimate")
    )


def build_daily_symbol_sketches(raw_bars: DataFrame) -> DataFrame:
    """Count rows with positive volume per date and build a theta ``sketch`` of their symbols."""
    traded_bars = raw_bars.dropna(subset=["bar_time", "symbol"]).filter(
        col("volume") > 0
    )
    # Hash the symbol first, because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("symbol"), _THETA_LOG_ENTRIES)
    return traded_bars.groupBy(bar_date()).agg(
        count("*").alias("raw_rows"), sketch.alias("sketch")
    )


def estimate_active_symbols(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbol counts per day, month, year and overall by merging daily sketches.

    A theta sketch depends only on the set of symbols, so duplicates and row order have no effect.
    """
    periods = array(
        col("date").cast("string"), month_label("date"), year_label("date"), lit("all")
    )
    symbol_count = theta_sketch_estimate(theta_union_agg("sketch", _THETA_LOG_ENTRIES))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("raw_rows").alias("raw_rows"), symbol_count.alias("symbols"))
    )


def find_heavy_hitter_tickers(feed: DataFrame) -> DataFrame:
    """Find tickers with at least 1% of a year's feed rows, possibly including some just below.

    The threshold is 0.75%, so its margin to both 1% and 0.5% exceeds the sketch's error bound.
    """
    min_share = 0.0075
    candidates = call_function(
        "approx_top_k",
        col("ticker"),
        lit(int(2 / min_share)),
        lit(_MAX_TRACKED_TICKERS),
    )
    return (
        feed.filter(col("ticker").isNotNull())
        .groupBy(year(local_date("fetched_at")).alias("year"))
        .agg(count("*").alias("year_rows"), candidates.alias("candidates"))
        .select("*", inline("candidates").alias("ticker", "estimated_rows"))
        .filter(col("estimated_rows") >= min_share * col("year_rows"))
        .select("year", "ticker", "year_rows", "estimated_rows")
    )
