"""Entry points that run the models on a directory of landing tables.

Trained models and auxiliary tables are written to ``path``, or by default to the session's shared
scratch directory. Metrics are logged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import anomalies, direction, volatility, volume
from marketlake.models.factors import principal_factors
from marketlake.operators.queries import clean_bars
from marketlake.operators.vectors import year_to_date_vectors
from marketlake.schemas import ADJUSTED_CLOSES, CLOSES
from marketlake.settings import AS_OF
from marketlake.sources.landing import Landing, Tables
from marketlake.sources.parquet import replace_table
from marketlake.sources.scratch import new_scratch_path

HELD_OUT_FROM = date(AS_OF.year, 1, 1)


def next_bar_direction(
    spark: SparkSession,
    tables: Tables,
    split: date = HELD_OUT_FROM,
    path: str | None = None,
) -> DataFrame:
    """Return each held-out bar's predicted probability of a higher next close, with the outcome."""
    bars = clean_bars(spark, tables, CLOSES)
    path = path or new_scratch_path(spark, "direction-model")
    return direction.train_and_evaluate(bars, split, path).predictions


def volatility_forecast(
    spark: SparkSession,
    tables: Tables,
    split: date = HELD_OUT_FROM,
    path: str | None = None,
) -> DataFrame:
    """Return the forecast, baseline and actual five-bar volatility for each held-out bar."""
    bars = clean_bars(spark, tables, ADJUSTED_CLOSES)
    path = path or new_scratch_path(spark, "volatility-model")
    return volatility.train_and_evaluate(bars, split, path).predictions


def volume_model_per_symbol(spark: SparkSession, tables: Tables) -> DataFrame:
    """Regress each stock's log volume on the previous bar's log volume."""
    return volume.fit_volume_regressions(clean_bars(spark, tables, CLOSES))


def return_factors(
    spark: SparkSession, tables: Tables, as_of: date = AS_OF, path: str | None = None
) -> DataFrame:
    """Return each stock's loadings on the top three factors of year-to-date returns."""
    bars = clean_bars(spark, tables, ADJUSTED_CLOSES)
    factors = principal_factors(year_to_date_vectors(bars, as_of))
    replace_table(factors.values, path or new_scratch_path(spark, "factor-values"))
    return factors.loadings


def bad_bar_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return an anomaly score for each bar."""
    return anomalies.score_bars(clean_bars(spark, tables))
