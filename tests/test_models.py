"""Test the models for holdout accuracy, look-ahead bias and persistence."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count
from pytest import approx

from marketlake.definitions import build_sql_definition
from marketlake.models import direction, queries, volatility
from marketlake.models.anomalies import score_bars
from marketlake.operators.indicators import to_silver
from marketlake.operators.queries import clean_bars
from marketlake.schemas import BAR_KEY, INDEX_BARS
from tests.builders import (
    FIRST_DAY,
    exchange_timestamp,
    make_daily_bars,
    make_dataframe,
)
from tests.compare import assert_same_rows, run_sql

SPLIT_DATE = date(2024, 1, 1)
LATER_DATE = date(2024, 2, 15)


def assert_matches_reference(df, definition_name: str, data_dir: str) -> None:
    expected = run_sql(build_sql_definition(definition_name), data_dir)
    assert_same_rows(df.select(expected.column_names), expected)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_direction_model_auc_is_competitive_with_last_return_baseline(
    spark, market_dir, tmp_path
):
    bars = clean_bars(spark, market_dir)
    evaluation = direction.train_and_evaluate(bars, SPLIT_DATE, str(tmp_path))
    predictions = evaluation.predictions
    assert_matches_reference(predictions, "next_bar_outcomes", market_dir)

    holdout_pdf = predictions.join(to_silver(bars), BAR_KEY).toPandas()
    model_auc = area_under_curve(holdout_pdf["p_up"], holdout_pdf["went_up"])
    last_return = holdout_pdf["daily_return"].where(np.isfinite, 0)
    baseline_auc = area_under_curve(last_return, holdout_pdf["went_up"])
    assert holdout_pdf["p_up"].between(0, 1).all() and model_auc >= baseline_auc - 0.02
    assert (evaluation.model, evaluation.baseline) == approx(
        (model_auc, baseline_auc), abs=0.001
    )

    rescored_df = direction.score(to_silver(bars), str(tmp_path)).join(
        predictions, BAR_KEY, "semi"
    )
    assert_same_rows(rescored_df, predictions.drop("went_up"))


def test_direction_model_scores_in_session_with_observed_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    bars = make_daily_bars(session, {"A": [n * n % 97 + 1 for n in range(60)]})
    evaluation = direction.train_and_evaluate(
        bars, FIRST_DAY + timedelta(days=40), str(tmp_path)
    )
    assert evaluation.predictions.where("p_up > 0 AND p_up < 1").count() == 19


def test_volatility_model_outperforms_baseline_and_best_constant(
    spark, market_dir, tmp_path
):
    bars = clean_bars(spark, market_dir)
    evaluation = volatility.train_and_evaluate(bars, SPLIT_DATE, str(tmp_path))
    predictions = evaluation.predictions
    assert_matches_reference(predictions, "volatility_outcomes", market_dir)

    holdout_pdf = predictions.toPandas()
    assert evaluation.model == approx(
        (holdout_pdf["forecast"] - holdout_pdf["actual"]).abs().mean()
    )
    best_constant_mae = (
        (holdout_pdf["actual"] - holdout_pdf["actual"].median()).abs().mean()
    )
    assert evaluation.model < min(evaluation.baseline, best_constant_mae)

    rescored_df = volatility.score(bars, str(tmp_path)).join(
        predictions, BAR_KEY, "semi"
    )
    assert_same_rows(rescored_df, predictions.drop("baseline", "actual"))


@pytest.mark.parametrize("model", [direction, volatility])
def test_predictions_have_no_look_ahead_bias(spark, market_dir, tmp_path, model):
    bars = clean_bars(spark, market_dir)
    truncated_run = model.train_and_evaluate(
        bars.where(col("date") < LATER_DATE), SPLIT_DATE, str(tmp_path / "a")
    )
    full_run = model.train_and_evaluate(bars, SPLIT_DATE, str(tmp_path / "b"))
    truncated_preds, full_preds = (
        run.predictions.toPandas().set_index(BAR_KEY).iloc[:, -1]
        for run in (truncated_run, full_run)
    )
    assert len(truncated_preds) and truncated_preds.to_numpy() == approx(
        full_preds[truncated_preds.index].to_numpy(), abs=1e-9
    )


@pytest.mark.parametrize("model", [direction, volatility])
def test_models_handle_constant_prices(spark, tmp_path, model):
    bars = make_daily_bars(spark, {"FLAT": [5] * 60})
    evaluation = model.train_and_evaluate(
        bars, FIRST_DAY + timedelta(days=40), str(tmp_path)
    )
    assert evaluation.predictions.toPandas().iloc[:, -1].to_numpy() == approx(0)


def test_volatile_stock_has_high_volatility_forecast(spark, tmp_path):
    bars = make_daily_bars(spark, {"WILD": [1, 2] * 30})
    split_date = FIRST_DAY + timedelta(days=40)
    evaluation = volatility.train_and_evaluate(
        bars, split_date, str(tmp_path), largest_move=np.inf
    )
    assert evaluation.predictions.toPandas()["forecast"].to_numpy() == approx(np.log(2))


def test_most_price_spikes_score_above_98th_percentile(spark, market_dir):
    scored_df = queries.bad_bar_scores(spark, market_dir)
    assert_matches_reference(scored_df, "price_spikes", market_dir)
    scored_pdf = scored_df.toPandas()
    spike_scores = scored_pdf["score"][scored_pdf["spike"]]
    assert (
        len(spike_scores) >= 10
        and (spike_scores > scored_pdf["score"].quantile(0.98)).mean() >= 0.8
    )


def test_anomaly_scores_are_finite_for_all_bars(spark, odd_dir):
    extreme_bars = make_daily_bars(
        spark, {"WILD": [1, math.inf, 1e-300, 1e300, 0, -math.inf]}
    )
    scores = score_bars(clean_bars(spark, odd_dir).union(extreme_bars)).toPandas()[
        "score"
    ]
    assert np.isfinite(scores).all()
