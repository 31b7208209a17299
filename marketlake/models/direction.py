"""Classifier that predicts from silver indicators whether a stock's next close will be higher."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, tanh, try_divide

from marketlake.functions.numbers import finite_or
from marketlake.functions.windows import history_window
from marketlake.models.features import Evaluation, feature_vector, log_ratio
from marketlake.operators.indicators import BAND_BARS, add_indicators
from marketlake.schemas import BAR_KEY
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def train_and_evaluate(bars: DataFrame, split: date, model_path: str) -> Evaluation:
    """Train on labels known before ``split``, save the model, and score bars from that date on.

    The metric is the area under the ROC curve, and the baseline ranks bars by their daily return.
    If the training set is empty, no model is saved and every probability is 0.5.
    """
    examples = materialize(_build_examples(bars))
    train_df = examples.filter(col("next_date") < split)
    test_df = examples.filter(col("date") >= split)
    if train_df.isEmpty():
        scored = test_df.withColumn("p_up", lit(0.5))
    else:
        model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
            train_df
        )
        model.write().overwrite().save(model_path)
        scored = _with_probability(test_df, model_path)
    scored = materialize(
        scored.select(*BAR_KEY, "went_up", "label", "baseline", "p_up")
    )
    evaluation = Evaluation(
        "area under the ROC curve",
        *_compute_auc_scores(scored),
        predictions=scored.select(*BAR_KEY, "went_up", "p_up"),
    )
    log.info("%s", evaluation)
    return evaluation


def score(silver: DataFrame, model_path: str) -> DataFrame:
    """Predict ``p_up`` for silver rows, such as today's, using a saved model."""
    return _with_probability(silver.select(*BAR_KEY, _features()), model_path).select(
        *BAR_KEY, "p_up"
    )


def _features() -> Column:
    """Build the feature vector from scale-free indicators.

    Each is soft-clipped at a few times its typical magnitude to limit the effect of bad prices.
    """
    half_band = col("bollinger_upper") - col("sma_20")
    indicators_and_scales = [
        (col("daily_return"), 0.05),
        (col("rsi_14") - 50, 50),
        (try_divide(col("close") - col("sma_20"), half_band), 2),
        (try_divide("macd_histogram", "close"), 0.03),
        (log_ratio("sma_50", "sma_200"), 0.3),
        (F.log("volume_ratio"), 2),
    ]
    return feature_vector(
        tanh(finite_or(value, 0.0) / scale) for value, scale in indicators_and_scales
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    target_columns = {
        "next_date": lead("date").over(history_window()),
        "went_up": lead("close").over(history_window()) > col("close"),
    }
    return (
        add_indicators(bars)
        .withColumns(target_columns)
        .filter((col("bar_number") >= BAND_BARS) & col("next_date").isNotNull())
        .select(
            *BAR_KEY,
            *target_columns,
            col("went_up").cast("double").alias("label"),
            finite_or(col("daily_return"), 0.0).alias("baseline"),
            _features(),
        )
    )


def _with_probability(rows: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add its predicted probability as ``p_up``.

    A freshly fitted model references the session in its training summary, and a session that has
    ever observed a metric cannot be serialised for tasks.
    """
    model = LogisticRegressionModel.load(model_path)
    return model.transform(rows).withColumn("p_up", vector_to_array("probability")[1])


def _compute_auc_scores(scored: DataFrame) -> list[float | None]:
    """Return the ROC AUC of the model and the baseline, or None for both if a class is absent."""
    if scored.select("label").distinct().count() < 2:
        return [None, None]
    return [
        BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(scored)
        for column in ("p_up", "baseline")
    ]
