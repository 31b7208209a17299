"""Tests for the shuffle and write costs of the lake's jobs."""

import math
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, row_number

from marketlake.analytics.signals import (
    find_crossovers_from_silver,
    find_macd_crossovers_on_date,
)
from marketlake.functions.windows import history_window
from marketlake.operators.cleaning import clean, clean_by_symbol
from marketlake.operators.feed import late_corrections
from marketlake.operators.indicators import to_silver
from marketlake.plans.audit import audit_silver
from marketlake.plans.corrections import record_corrections, with_quote_ids
from marketlake.plans.queries import bronze_repair_merge
from marketlake.plans.repair import restate_silver
from marketlake.plans.silver import run_silver
from marketlake.schemas import BAR_KEY, BARS, QUOTE_FEED
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.parquet import writer
from marketlake.streaming.alerts import RevisionAlerts
from marketlake.streaming.bars import LiveSilver
from tests import builders
from tests.builders import april, make_raw_bar, raw_bars
from tests.compare import assert_same_rows
from tests.test_physical_plans import get_physical_plan
from tests.test_streaming import land_and_process

WEEK_BARS = [
    make_raw_bar(f"2024-04-0{day}", symbol, day)
    for day in range(1, 6)
    for symbol in "ABC"
]


@pytest.fixture
def writes(spark, monkeypatch, settings) -> list[list[set[str]]]:
    """Record the input columns of each shuffle per write, with auto broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )
    shuffles_per_write = []

    def writer_spy(df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        shuffles_per_write.append(
            [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
        )
        return writer(df)

    for module in ("parquet", "dated_table"):
        monkeypatch.setattr(f"marketlake.sources.{module}.writer", writer_spy)
    return shuffles_per_write


def count_column_shuffles(column: str, writes: list[list[set[str]]]) -> int:
    return sum(column in columns for shuffles in writes for columns in shuffles)


def test_backfill_shuffles_twice_without_shuffling_derived_indicators(
    spark, lake, writes
):
    run_silver(lake, "backfill", bronze=raw_bars(spark, *WEEK_BARS))
    ((_, date_shuffle_columns),) = writes
    assert "sma_200" in date_shuffle_columns and not date_shuffle_columns & {
        "macd",
        "bollinger_upper",
        "volume_ratio",
        "year",
    }


@pytest.mark.parametrize("named", [0, 1])
def test_skewed_symbol_is_partially_aggregated_before_shuffle(
    spark, monkeypatch, named
):
    monkeypatch.setattr("marketlake.operators.cleaning._NAMED_FLOODS", named)
    raw_df = raw_bars(
        spark,
        *WEEK_BARS,
        *WEEK_BARS,
        *(make_raw_bar("2024-04-05", "HOT", n) for n in range(20_001)),
    )
    cleaned_df = clean_by_symbol(raw_df)
    assert re.findall("Exchange|partial_max", get_physical_plan(cleaned_df))[-2:] == [
        "Exchange",
        "partial_max",
    ]
    assert_same_rows(cleaned_df, clean(raw_df))


def test_bronze_and_silver_use_zstd_compression(spark, lake):
    lake.store_raw_bars(raw_bars(spark, *WEEK_BARS))
    run_silver(lake, "backfill")
    footers = map(pq.read_metadata, Path(lake.root).rglob("*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 10


def test_daily_run_shuffles_lookback_window_once(spark, lake, writes):
    run_silver(lake, "daily", april(5), raw_bars(spark, *WEEK_BARS))
    (shuffles,) = writes
    assert ["sma_200" in columns for columns in shuffles] == [False, True]


def test_restatement_shuffles_indicators_once(spark, lake, writes):
    lake.silver.replace(
        to_silver(builders.make_daily_bars(spark, {"A": [1, 2], "B": [3, 4]}))
    )
    writes.clear()
    restate_silver(lake.silver, builders.make_daily_bars(spark, {"A": [5]}))
    assert count_column_shuffles("sma_200", writes) == 1
    corrected_df = builders.make_daily_bars(spark, {"A": [5, 2], "B": [3, 4]})
    assert_same_rows(lake.silver.read(), to_silver(corrected_df))


def test_upsert_preserves_unmatched_rows_with_duplicate_or_null_keys(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), BARS)
    existing_df = builders.make_daily_bars(spark, {"A": [1], "B": [2], None: [3]})
    table.replace(existing_df.union(existing_df))
    table.upsert(builders.make_daily_bars(spark, {"A": [4], None: [5]}), BAR_KEY)
    actual_rows = builders.values(table.read(), "symbol", "close")
    assert actual_rows == [
        (None, 3),
        (None, 3),
        (None, 5),
        ("A", 4),
        ("B", 2),
        ("B", 2),
    ]


def test_merge_reuses_write_shuffles_to_clean_and_replace_bars(spark, odd_dir, writes):
    bronze_repair_merge(spark, odd_dir)
    history_shuffle_count, _, *merge_shuffle_counts = map(len, writes)
    assert history_shuffle_count == 1 and sum(merge_shuffle_counts) == 1


def test_live_silver_does_not_stage_rows_replaced_by_micro_batch(
    spark, tmp_path, monkeypatch
):
    job = LiveSilver(spark, str(tmp_path))
    staged_counts = []
    original_staged_rows = DatePartitionedTable._staged_rows

    def staged_rows_spy(table, staging_path, manifest):
        staged_counts.append(spark.read.parquet(staging_path).count())
        return original_staged_rows(table, staging_path, manifest)

    monkeypatch.setattr(DatePartitionedTable, "_staged_rows", staged_rows_spy)
    land_and_process(job, *WEEK_BARS[3:], table="bronze_bars")
    silver_df = land_and_process(job, *WEEK_BARS[:3], table="bronze_bars")
    assert staged_counts == [12, 15]
    assert_same_rows(silver_df, to_silver(clean(raw_bars(spark, *WEEK_BARS))))


def test_bars_before_earliest_correction_skip_corrections_join(spark, lake):
    revision = builders.make_quote(7, "A.NS", "2023-02-01", "2023-02-03 09:00", 30.0)
    feed_df = builders.make_dataframe(spark, [revision], QUOTE_FEED)
    record_corrections(lake, late_corrections(feed_df, builders.FIRST_DAY))
    lake.silver.replace(to_silver(builders.make_daily_bars(spark, {"A": range(33)})))
    enriched_df = with_quote_ids(lake.silver.read(), lake)
    quote_ids = [
        quote_id for _, quote_id in builders.values(enriched_df, "date", "quote_id")
    ]
    assert quote_ids == [None] * 31 + [7, None]
    assert re.search(
        r"(?s)Union.*Join.*date#\d+ >= 2023-02-01", get_physical_plan(enriched_df)
    )


def test_audit_shuffles_stored_but_not_expected_indicators(spark, lake, writes):
    lake.store_raw_bars(
        raw_bars(spark, *WEEK_BARS, make_raw_bar("2024-04-05", "NEW", 1.0))
    )
    orphan_bars = [make_raw_bar("2024-04-08", symbol, 1.0) for symbol in ("A", "OLD")]
    run_silver(lake, "backfill", bronze=raw_bars(spark, *WEEK_BARS[:-1], *orphan_bars))
    writes.clear()
    assert audit_silver(lake).counts == {
        "missing": 2,
        "orphan": 2,
        "wrong_bar": 0,
        "stale": 0,
    }
    assert [len(shuffles) for shuffles in writes] == [2] and count_column_shuffles(
        "sma_200", writes
    ) == 1


def test_single_day_crossovers_use_partial_aggregation_and_match_full_history(spark):
    macd_histograms = {
        "turns": [1] * 39 + [-1],
        "touches first": [-1] * 34 + [0, None, math.nan, math.inf, 0, 1],
        "sided too early": [-1] * 33 + [0] * 6 + [1],
        "sided late": [0] * 33 + [1] + [0] * 5 + [-1],
        "stays": [1] * 40,
        "halted": [1] * 38 + [-1],
    }
    silver_df = builders.make_daily_bars(spark, macd_histograms).withColumn(
        "macd_histogram", col("close")
    )
    day = builders.FIRST_DAY + timedelta(days=39)
    crossovers_df = find_macd_crossovers_on_date(silver_df, day)
    assert (
        re.findall("Exchange|partial_collect_list", get_physical_plan(crossovers_df))[
            -1
        ]
        != "Exchange"
    )
    numbered_df = silver_df.withColumn(
        "bar_number", row_number().over(history_window())
    )
    assert_same_rows(
        crossovers_df,
        find_crossovers_from_silver(numbered_df, ["macd"]).filter(col("date") == day),
    )
    assert crossovers_df.count() == 3


def test_revision_alerts_use_sort_merge_semi_join_even_with_few_revisions(
    spark, tmp_path, monkeypatch
):
    plans = []

    def writer_spy(df):
        plans.append(get_physical_plan(df))
        return writer(df)

    monkeypatch.setattr("marketlake.sources.parquet.writer", writer_spy)
    quotes = [
        builders.make_quote(n, "A.NS", "2024-04-01", f"2024-04-0{n} 20:30", n)
        for n in (1, 2)
    ]
    assert land_and_process(RevisionAlerts(spark, str(tmp_path)), *quotes).count() == 1
    assert re.search("SortMergeJoin.*LeftSemi", plans[0])
