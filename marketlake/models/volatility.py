"""Forecast of each stock's volatility over its next five bars.

Past volatility at several horizons predicts future volatility (Corsi, 2009). The regression is fit
in log space, which keeps forecasts positive and targets the typical outcome rather than the mean.
"""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sqrt,
)

from marketlake.functions.windows import (
    history_window,
    cumulative_window,
    trailing_window,
)
from marketlake.models.features import Evaluation, feature_vector
from marketlake.operators.returns import log_returns
from marketlake.schemas import BAR_KEY
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

PAST_RETURNS = 20
FORECAST_HORIZON = 5

# Larger daily moves are mostly provider errors.
MAX_ABS_RETURN = 0.2

# Avoids log(0) when the price is constant over a window.
_LOG_OFFSET = 0.005


def train_and_evaluate(
    bars: DataFrame, split: date, model_path: str, largest_move: float = MAX_ABS_RETURN
) -> Evaluation:
    """Train on labels known before ``split``, save the model, and score bars from that date on.

    The metric is the mean absolute error, and the baseline is the volatility of the last 20
    returns. If the training set is empty, no model is saved and the baseline is the forecast.

    Features and training labels are clipped at ``largest_move``, which may be infinite. The
    forecast, baseline and actual values used for evaluation are never clipped.
    """
    target_columns = {
        "actual": _root_mean_square(history_window().rowsBetween(1, FORECAST_HORIZON)),
        "known_on": lead("date", FORECAST_HORIZON).over(history_window()),
    }
    examples = materialize(
        _with_features(log_returns(bars).withColumns(target_columns), largest_move)
        .filter(col("known_on").isNotNull())
        .select(*BAR_KEY, "baseline", *target_columns, "features")
    )
    label = _to_log(least("actual", lit(largest_move)))
    train_df = examples.filter(col("known_on") < split).withColumn("label", label)
    test_df = examples.filter(col("date") >= split)
    if train_df.isEmpty():
        scored = test_df.withColumn("forecast", col("baseline"))
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        model.write().overwrite().save(model_path)
        scored = _with_forecast(test_df, model)
    errors = (
        avg(F.abs(col(column) - col("actual"))) for column in ("forecast", "baseline")
    )
    evaluation = Evaluation(
        "mean absolute error",
        *scored.agg(*errors).first(),
        predictions=scored.select(*BAR_KEY, "baseline", "actual", "forecast"),
    )
    log.info("%s", evaluation)
    return evaluation


def score(
    bars: DataFrame, model_path: str, largest_move: float = MAX_ABS_RETURN
) -> DataFrame:
    """Return a saved model's ``forecast`` for every bar with 20+ returns, including the latest."""
    model = LinearRegressionModel.load(model_path)
    examples = _with_features(log_returns(bars), largest_move)
    return _with_forecast(examples, model).select(*BAR_KEY, "forecast")


def _with_features(returns: DataFrame, largest_move: float) -> DataFrame:
    clipped_abs_return = least(F.abs("log_return"), lit(largest_move))
    windows = (
        trailing_window(2),
        trailing_window(FORECAST_HORIZON),
        trailing_window(PAST_RETURNS),
        cumulative_window(),
    )
    return returns.select(
        "*",
        row_number().over(history_window()).alias("returns"),
        _root_mean_square(trailing_window(PAST_RETURNS)).alias("baseline"),
        feature_vector(
            _to_log(avg(clipped_abs_return).over(window)) for window in windows
        ),
    ).filter(col("returns") >= PAST_RETURNS)


def _root_mean_square(frame: WindowSpec) -> Column:
    return sqrt(avg(col("log_return") * col("log_return")).over(frame))


def _to_log(volatility: Column) -> Column:
    return F.log(volatility + _LOG_OFFSET)


def _with_forecast(rows: DataFrame, model: LinearRegressionModel) -> DataFrame:
    forecast = greatest(exp("prediction") - _LOG_OFFSET, lit(0.0))
    return model.transform(rows).withColumn("forecast", forecast)
