"""Tests for the silver jobs: input ranges, partition overwrites and run modes."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from marketlake.operators.indicators import to_silver
from marketlake.plans.full_frames import extend_silver, rebuild_frames
from marketlake.plans.silver import run_silver
from marketlake.sources.lake import Lake
from tests.builders import (
    FIRST_DAY,
    april,
    make_daily_bars,
    list_data_files,
    make_raw_bar,
    raw_bars,
)
from tests.compare import assert_same_rows


@pytest.fixture
def halted(spark, lake) -> Lake:
    """Return a lake whose stock has one bar just outside the 5 April lookback and one just inside."""
    close_by_date = {
        "2023-09-17": 90.0,
        "2023-09-18": 10.0,
        "2024-04-05": 20.0,
        "2024-04-08": 70.0,
    }
    rows = [make_raw_bar(day, "AAA", close) for day, close in close_by_date.items()]
    lake.store_raw_bars(raw_bars(spark, *rows, make_raw_bar("2024-04-05", None, None)))
    return lake


def read_friday_sma_200(lake: Lake) -> float:
    return lake.silver.read(april(5), april(5)).first().sma_200


def test_daily_mode_overwrites_one_partition_using_lookback_window(halted):
    assert run_silver(halted, "backfill").rows_loaded == 5
    assert read_friday_sma_200(halted) == 40
    files_before = list_data_files(halted.silver.path)

    assert run_silver(halted, as_of=april(5)).rows_loaded == 4
    assert read_friday_sma_200(halted) == 15
    files_after = list_data_files(halted.silver.path)
    assert [day for day in files_after if files_after[day] != files_before[day]] == [
        "year=2024/month=4/day=5"
    ]
    assert [len(files) for files in files_after.values()] == [1] * 4


def test_partitions_without_output_rows_are_not_overwritten(spark, halted):
    run_silver(halted, "backfill")
    files_before = list_data_files(halted.silver.path)
    invalid_df = raw_bars(spark, make_raw_bar("2024-04-05", "AAA", None))
    run_silver(halted, "backfill", bronze=invalid_df)
    run_silver(halted, "daily", april(5), bronze=invalid_df)
    run_silver(halted, "daily", april(6))
    assert list_data_files(halted.silver.path) == files_before


def test_unknown_mode_is_rejected(lake):
    with pytest.raises(ValueError, match="unknown mode"):
        run_silver(lake, "weekly")


def test_full_frames_extend_beyond_lookback_for_out_of_order_runs(halted):
    extend_silver(halted, april(8))
    extend_silver(halted, april(5))
    assert read_friday_sma_200(halted) == 40


def test_full_frames_resume_from_stored_state_and_read_only_new_days(spark, lake):
    bars_df = make_daily_bars(
        spark, {"AAA": [n * n % 97 + 1 for n in range(230)], "GONE": [1, 2]}
    )
    raw_df = bars_df.withColumn("bar_time", col("date").cast("timestamp_ntz")).drop(
        "date"
    )
    start_date = FIRST_DAY + timedelta(days=227)
    end_date = FIRST_DAY + timedelta(days=229)
    rebuild_frames(lake, start_date - timedelta(days=1), raw_df)
    lake.store_raw_bars(raw_df.filter(col("bar_time") >= start_date))

    reports = [
        extend_silver(Lake(spark, lake.root), day)
        for day in (start_date, end_date, end_date)
    ]

    assert [report.rows_loaded for report in reports] == [1, 2, 1]
    assert_same_rows(
        lake.silver.read(),
        to_silver(bars_df).filter(col("date").isin(start_date, end_date)),
    )
