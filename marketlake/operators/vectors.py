"""Per-stock return vectors over a date range."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
)

from marketlake.operators.returns import log_returns
from marketlake.sources.scratch import materialize

MIN_RETURNS = 30


@dataclass(frozen=True)
class ReturnVectors:
    """``count`` rows, each with a ``symbol`` and a ``returns`` array aligned with ``dates``."""

    rows: DataFrame
    dates: list[date]
    count: int


def return_vectors(
    bars: DataFrame, start_date: date, end_date: date, min_returns: int = MIN_RETURNS
) -> ReturnVectors:
    """Build a dense log return vector per stock from ``start_date`` to ``end_date``, inclusive.

    Vectors cover every date on which any stock has a return, with missing values filled with 0.
    Stocks with fewer than ``min_returns`` observed returns or a constant vector are excluded.
    """
    entries = collect_list(struct("date", "log_return"))
    sparse = materialize(
        log_returns(bars.where(col("date") <= end_date))
        .where(col("date") >= start_date)
        .groupBy("symbol")
        .agg(map_from_entries(entries).alias("by_date"))
    )
    distinct_dates = sparse.select(explode(map_keys("by_date"))).distinct()
    dates = sorted(day for (day,) in distinct_dates.collect())
    dense = transform(
        lit(dates).cast("array<date>"),
        lambda day: coalesce(try_element_at("by_date", day), lit(0.0)),
    )
    vectors = (
        sparse.where(size("by_date") >= min_returns)
        .select("symbol", dense.alias("returns"))
        .where(array_min("returns") < array_max("returns"))
    )
    return ReturnVectors(vectors, dates, vectors.count())


def year_to_date_vectors(bars: DataFrame, as_of: date) -> ReturnVectors:
    """Build return vectors from 1 January through ``as_of``."""
    return return_vectors(bars, date(as_of.year, 1, 1), as_of)


def unit_vectors(returns: pd.Series) -> np.ndarray:
    """Mean-centre and L2-normalize vectors so that dot products are Pearson correlations."""
    matrix = np.stack(returns.to_numpy())
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
