"""Test in-place table maintenance jobs such as merge, restatement and compaction."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from marketlake.analytics.queries import screener_snapshot
from marketlake.functions.clock import on_or_before
from marketlake.operators.changes import upsert
from marketlake.operators.feed import usable_quotes
from marketlake.operators.indicators import to_silver
from marketlake.operators.revisions import bar_versions
from marketlake.plans.compaction import compact_bronze, day_inventory
from marketlake.plans.full_frames import extend_silver
from marketlake.plans.quarantine import quarantine
from marketlake.plans.repair import RestateReport, merge_bars, restate_silver
from marketlake.plans.revision_history import revision_table, update_revisions
from marketlake.plans.silver import run_silver
from marketlake.schemas import BARS, SILVER
from marketlake.sources.dated_table import (
    MONTHLY_PARTITION_COLUMNS,
    DatePartitionedTable,
)
from marketlake.sources.lake import BronzeTable, Lake, to_bronze_names
from marketlake.sources.landing import Landing
from tests.builders import (
    FIRST_DAY,
    april,
    make_daily_bars,
    list_data_files,
    make_raw_bar,
    raw_bars,
    values,
)
from tests.compare import assert_same_rows
from tests.crashes import SimulatedCrash, crash_while_overwriting


def get_rewritten_partitions(
    files_before: dict, table: DatePartitionedTable
) -> list[str]:
    return [
        name
        for name, files in list_data_files(table.path).items()
        if files != files_before.get(name)
    ]


@pytest.fixture
def stored_bars(spark, tmp_path) -> DatePartitionedTable:
    table = DatePartitionedTable(spark, str(tmp_path / "bars"), BARS)
    table.replace(make_daily_bars(spark, {"A": [math.nan, 2], "B": [5, 6]}))
    return table


def test_merge_rewrites_only_changed_partitions(spark, stored_bars):
    updates_df = make_daily_bars(spark, {"A": [math.nan, 20, 30]})
    files_before = list_data_files(stored_bars.path)
    report = merge_bars(stored_bars, updates_df)
    assert (report.inserted, report.updated, report.unchanged) == (1, 1, 3)
    assert get_rewritten_partitions(files_before, stored_bars) == [
        "year=2023/month=1/day=2",
        "year=2023/month=1/day=3",
    ]

    files_before = list_data_files(stored_bars.path)
    assert merge_bars(stored_bars, updates_df).unchanged == 5
    assert get_rewritten_partitions(files_before, stored_bars) == []


def test_merge_retry_after_crash_loses_no_rows(spark, stored_bars):
    updates_df = make_daily_bars(spark, {"A": [10, 20]})
    with pytest.raises(SimulatedCrash), crash_while_overwriting():
        merge_bars(stored_bars, updates_df)
    merge_bars(stored_bars, updates_df)
    assert_same_rows(
        stored_bars.read(), make_daily_bars(spark, {"A": [10, 20], "B": [5, 6]})
    )


def test_restate_matches_backfill_without_rewriting_earlier_partitions(spark, tmp_path):
    silver = DatePartitionedTable(
        spark, str(tmp_path / "silver"), SILVER, levels=MONTHLY_PARTITION_COLUMNS
    )
    closes = [n * n % 97 + 1 for n in range(290)]
    silver.replace(to_silver(make_daily_bars(spark, {"A": closes, "B": closes})))
    corrected_bars = make_daily_bars(
        spark, {"A": [*closes[:250], 500, *closes[251:], 600], "B": closes}
    )
    corrections = corrected_bars.filter("close >= 500")
    files_before = list_data_files(silver.path)

    assert restate_silver(silver, corrections) == RestateReport(2, 2)
    assert restate_silver(silver, corrections) == RestateReport(0, 0)
    assert get_rewritten_partitions(files_before, silver) == [
        "year=2023/month=10",
        "year=2023/month=9",
    ]
    assert_same_rows(silver.read(), to_silver(corrected_bars))


def test_restate_rewrites_only_partitions_within_200_bar_window(spark, lake):
    """Symbol B has a trading halt longer than the initial search range for adjacent bars."""
    closes = [n * n % 97 + 1 for n in range(600)]
    day_offset = datediff("date", lit(FIRST_DAY))
    all_bars = make_daily_bars(spark, {"A": closes[:230], "B": closes})
    is_a = col("symbol") == "A"
    bars = all_bars.filter(
        when(is_a, day_offset != 10).otherwise((day_offset < 3) | (day_offset > 597))
    )
    lake.silver.replace(to_silver(bars))

    for predicate, partition_count in (
        (is_a & (day_offset == 10), 200),
        (~is_a & (day_offset == 1), 4),
        (day_offset == 599, 1),
    ):
        updates_df = all_bars.filter(predicate).withColumn("close", lit(500.0))
        bars = upsert(bars, updates_df)
        files_before = list_data_files(lake.silver.path)
        assert restate_silver(lake.silver, updates_df) == RestateReport(
            1, partition_count
        )
        assert (
            len(get_rewritten_partitions(files_before, lake.silver)) == partition_count
        )
    assert_same_rows(lake.silver.read(), to_silver(bars))


def test_restate_uses_existing_history_after_multi_year_gap(spark, lake):
    bars = make_daily_bars(spark, {"A": range(1, 1_001)}).filter("close IN (1, 1000)")
    lake.silver.replace(to_silver(bars.filter("close = 1")))
    restate_silver(lake.silver, bars.filter("close = 1000"))
    assert_same_rows(lake.silver.read(), to_silver(bars))


@pytest.fixture
def fragmented(spark, lake) -> Lake:
    """Return a lake with one file for 3 April, two for 4 April and mixed path padding for 5 April."""

    def append_bars(day: int, padded: bool) -> None:
        raw_df = raw_bars(
            spark, *[make_raw_bar(f"2024-04-0{day}", None, 1.0, dividends=0.5)] * 2
        )
        BronzeTable(spark, lake.bronze.path, padded=padded).append(
            to_bronze_names(raw_df)
        )

    for day, padded in ((3, True), (4, True), (4, True), (5, True), (5, False)):
        append_bars(day, padded)
    wrong_partition_df = raw_bars(
        spark, make_raw_bar(None, "A", 1.0), make_raw_bar("2024-04-03", "A", 1.0)
    )
    wrong_partition_df = to_bronze_names(wrong_partition_df).coalesce(1)
    wrong_partition_df.write.parquet(f"{lake.bronze.path}/year=2024/month=04/day=5")
    return lake


@pytest.mark.parametrize("crashes", [False, True])
def test_compaction_preserves_rows_and_columns_in_each_partition(
    spark, fragmented, crashes
):
    path = fragmented.bronze.path
    expected = spark.read.parquet(path).toArrow()
    files_before = list_data_files(path)
    if crashes:
        with pytest.raises(SimulatedCrash), crash_while_overwriting():
            compact_bronze(fragmented)

    assert compact_bronze(fragmented) == ([] if crashes else [april(4), april(5)])

    assert get_rewritten_partitions(files_before, fragmented.bronze) == [
        f"year=2024/month=04/day=0{d}" for d in (4, 5)
    ]
    compacted_files = list_data_files(path)
    assert [len(files) for files in compacted_files.values()] == [1, 1, 1]
    assert_same_rows(spark.read.parquet(path), expected)
    assert compact_bronze(fragmented) == [] and list_data_files(path) == compacted_files


def test_day_inventory_counts_files_and_rows_per_partition(fragmented):
    columns = ("date", "files", "bars", "symbols", "null_closes")
    expected = [(april(3), 1, 2, 0, 0), (april(4), 2, 4, 0, 0), (april(5), 3, 6, 1, 0)]
    assert values(day_inventory(fragmented), *columns) == expected
    compact_bronze(fragmented)
    assert values(day_inventory(fragmented), *columns) == [
        (d, 1, *rest) for d, _, *rest in expected
    ]


@pytest.mark.parametrize("job", [run_silver, extend_silver])
def test_silver_recovers_interrupted_compaction_before_reading(spark, lake, job):
    for day, close in ((4, 10.0), (4, 10.0), (5, 20.0)):
        lake.bronze.append(
            to_bronze_names(
                raw_bars(spark, make_raw_bar(f"2024-04-0{day}", "A", close))
            )
        )
    with pytest.raises(SimulatedCrash), crash_while_overwriting():
        compact_bronze(lake)
    job(lake, as_of=april(5))
    assert values(lake.silver.read(), "sma_20") == [(15.0,)]


def test_quarantine_accounts_for_every_row_and_rerun_overwrites_output(
    spark, odd_dir, tmp_path
):
    raw_df = Landing(spark, odd_dir).bronze_bars
    result = quarantine(raw_df, str(tmp_path))
    assert result.clean.count() + sum(result.counts.values()) == raw_df.count()

    rows = [make_raw_bar("2024-04-05", "A", 1.0)] * 3 + [make_raw_bar(None, None, None)]
    result = quarantine(raw_bars(spark, *rows), str(tmp_path))
    assert result.counts == {"duplicate": 2, "no_date": 1}
    assert values(result.clean, "symbol") == [("A",)]


def test_screener_snapshot_overwrites_previous_snapshot(spark, odd_dir, tmp_path):
    for day in (5, 1):
        screener_snapshot(spark, odd_dir, april(day), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).agg(F.max("date")).first()[0] == april(1)


def test_incremental_revision_update_matches_full_rebuild(spark, odd_dir, tmp_path):
    feed = Landing(spark, odd_dir).quote_feed
    table = revision_table(spark, str(tmp_path))
    update_revisions(table, feed.filter(on_or_before("fetched_at", april(3))))
    files_before = list_data_files(table.path)
    update_revisions(table, feed, fetched_since=april(4))
    assert_same_rows(table.read(), bar_versions(usable_quotes(feed)))
    assert 0 < len(get_rewritten_partitions(files_before, table)) < len(files_before)
    assert table.read().filter(col("version") > 2).count()
