"""Per-stock autoregressive models of log volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lag,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
)

from marketlake.functions.windows import history_window


def fit_volume_regressions(bars: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Regress each stock's log volume on its lagged value and predict ``next_volume``.

    Univariate least squares is an aggregate, so all stocks are fitted in a single shuffle. Stocks
    whose lagged volumes are all equal have a null slope and are dropped.
    """
    x, y = col("x"), col("y")
    symbol_window = Window.partitionBy("symbol")
    coefficients = {
        "intercept": regr_intercept(y, x).over(symbol_window),
        "slope": regr_slope(y, x).over(symbol_window),
    }
    residual = y - col("intercept") - col("slope") * x
    return (
        bars.filter(col("volume") > 0)
        .withColumn("y", log("volume"))
        .withColumn("x", lag(y).over(history_window()))
        .filter(x.isNotNull())
        .withColumns(coefficients)
        .groupBy("symbol", *coefficients)
        .agg(
            count("*").cast("int").alias("pairs"),
            sqrt(avg(residual * residual)).alias("rmse"),
            exp(col("intercept") + col("slope") * max_by(y, "date")).alias(
                "next_volume"
            ),
        )
        .filter((col("pairs") >= min_pairs) & col("slope").isNotNull())
        .select("symbol", "pairs", "intercept", "slope", "rmse", "next_volume")
    )
