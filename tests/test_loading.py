"""Test the daily ingest, backfill and refresh jobs as a scheduler would run them."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import dayofmonth, raise_error, when

from marketlake import cli
from marketlake.operators.feed import as_raw_bars
from marketlake.plans.backfill import BackfillReport, backfill
from marketlake.plans.evening import evening_reports_table
from marketlake.plans.failures import BACKFILL, DAILY, failures_table
from marketlake.plans.ingest import (
    IngestReport,
    ingest_day,
    ingest_days,
    missing_tickers_table,
)
from marketlake.plans.refresh import RefreshError, catch_up, refresh
from marketlake.plans.top_up import TopUpReport, top_up
from marketlake.schemas import QUOTE_FEED
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from tests.builders import (
    april,
    make_arrow_table,
    exchange_timestamp,
    list_data_files,
    make_listings,
    make_quote,
    make_raw_bar,
    raw_bars,
    make_response,
    values,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.crashes import SimulatedCrash

_DAYS = ["2024-04-04", "2024-04-05"]
TABLES = {
    "listings": make_listings("AAA", "B&B", "CCC", "DDD", "EEE"),
    "index_bars": [{"bar_ts": exchange_timestamp(day)} for day in _DAYS],
    "quote_responses": [
        make_response(1, "2024-04-04 20:30", ["AAA.NS"], _DAYS[:1], {None: [9.0]}),
        make_response(
            2,
            "2024-04-05 20:30",
            ["AAA.NS", "B&B.NS"],
            _DAYS,
            {"AAA.NS": [9, 10], "B&B.NS": []},
        ),
        make_response(
            3, "2024-04-05 20:30", ["CCC.NS", "DDD.NS"], _DAYS, {"CCC.NS": [29, 30]}
        ),
        make_response(4, "2024-04-05 20:30", ["EEE.NS"], _DAYS[:1], {None: [49.0]}),
        make_response(5, "2024-04-05 20:31", ["DDD.NS"], [], {}),
        make_response(
            6, "2024-04-06 20:30", ["AAA.NS"], ["2024-04-06"], {None: [11.0]}
        ),
    ],
    "quote_feed": [
        make_quote(d, "AAA.NS", f"2024-04-0{d}", "2024-04-09", d)
        for d in (1, 3, 4, 5, 8)
    ],
}


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, write_tables(tmp_path / "landing", **TABLES))


def test_ingest_overwrites_only_target_partition_and_returns_report(
    spark, landing, lake
):
    existing_bars = [
        make_raw_bar(day, f"OLD{n}", 1.0) for day in _DAYS for n in range(5)
    ]
    lake.store_raw_bars(raw_bars(spark, *existing_bars))
    previous_day_files = list_data_files(lake.bronze.path)["year=2024/month=04/day=04"]

    report = ingest_day(landing, lake, april(5))

    assert report == IngestReport(april(5), True, 3, 2, 5, rows_written=3, missing=2)
    loaded_rows = values(lake.raw_bars_on(april(5)), "symbol", "close")
    assert loaded_rows == [("AAA", 10.0), ("B&B", None), ("CCC", 30.0)]
    assert (
        list_data_files(lake.bronze.path)["year=2024/month=04/day=04"]
        == previous_day_files
    )
    missing_tickers = values(
        missing_tickers_table(lake).read(), "ticker", "empty_response"
    )
    assert missing_tickers == [("DDD.NS", False), ("DDD.NS", True)]


@pytest.mark.parametrize("emptied", ["index_bars", "listings", "quote_responses"])
def test_ingest_writes_no_partition_when_required_table_is_empty(
    spark, tmp_path, lake, emptied
):
    landing = Landing(
        spark, write_tables(tmp_path / "landing", **TABLES | {emptied: []})
    )
    assert ingest_day(landing, lake, april(5)).rows_written == 0
    assert not Path(lake.bronze.path).exists()


def test_ingest_records_failed_symbols_and_rerun_overwrites_them(
    spark, landing, tmp_path, lake
):
    def ingest_and_get_failures(response: dict) -> list[tuple]:
        tables = TABLES | {
            "listings": make_listings("AAA", "DDD"),
            "quote_responses": [response],
        }
        ingest_day(
            Landing(spark, write_tables(tmp_path / "rerun", **tables)), lake, april(5)
        )
        return values(failures_table(lake, DAILY).read(april(5)), "symbol", "reason")

    ingest_days(landing, lake, april(4), april(5))
    failures = values(failures_table(lake, DAILY).read(april(5)), "symbol", "reason")
    assert failures == [("DDD", "absent"), ("EEE", "out_of_range")]
    failed_response = make_response(1, "2024-04-05 20:30", ["AAA.NS"], [], {})
    assert ingest_and_get_failures(failed_response) == [
        ("AAA", "failed_response"),
        ("DDD", "not_requested"),
    ]
    complete_response = make_response(
        1, "2024-04-05 20:30", [], _DAYS, {"AAA.NS": [], "DDD.NS": []}
    )
    assert ingest_and_get_failures(complete_response) == []
    assert failures_table(lake, DAILY).read(last=april(4)).count() == 4


def test_backfill_write_failure_preserves_committed_partitions(landing, lake):
    def fail_on_april_4(feed):
        bars = as_raw_bars(feed)
        is_april_4 = dayofmonth("bar_time") == 4
        return bars.withColumn(
            "close", when(~is_april_4, 1.0).otherwise(raise_error("no room"))
        )

    with patch("marketlake.plans.backfill.as_raw_bars", fail_on_april_4):
        with pytest.raises(Exception, match="no room"):
            backfill(landing, lake, as_of=april(5), days_per_commit=2)
    assert lake.bronze.stored_days() == {april(1), april(3)}
    assert backfill(landing, lake, as_of=april(5)) == BackfillReport(1, 4, 2, 2, 0)
    failures = values(failures_table(lake, BACKFILL).read(), "symbol", "reason")
    assert failures == [(symbol, "absent") for symbol in ("B&B", "CCC", "DDD", "EEE")]


def test_backfill_skips_existing_partitions_and_resumes(spark, landing, lake):
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-04", "HALF", 1.0)))
    assert backfill(landing, lake, as_of=april(5), max_days=1) == BackfillReport(
        1, 4, 1, 1, 2
    )
    committed_files = list_data_files(lake.bronze.path)
    incomplete_partition = Path(lake.bronze.path, "year=2024/month=04/day=03")
    incomplete_partition.mkdir()
    for name in ("_SUCCESS", "data.parquet"):
        (incomplete_partition / name).touch()

    assert backfill(landing, lake, as_of=april(5)) == BackfillReport(1, 4, 2, 2, 0)
    final_files = list_data_files(lake.bronze.path)
    assert backfill(landing, lake, as_of=april(5)) == BackfillReport(1, 4, 0, 4, 0)

    assert (
        list_data_files(lake.bronze.path)
        == final_files
        == final_files | committed_files
    )
    stored_rows = values(lake.raw_bars(), "day", "symbol")
    assert stored_rows == [(1, "AAA"), (3, "AAA"), (4, "HALF"), (5, "AAA")]


def test_backfill_rejects_unknown_period(landing, lake):
    with pytest.raises(ValueError, match="unknown period"):
        backfill(landing, lake, "5Y")


def test_catch_up_after_silver_failure_matches_nightly_refreshes(landing, lake):
    with patch("marketlake.plans.refresh.build_days", side_effect=SimulatedCrash):
        with pytest.raises(RefreshError, match="failed in silver"):
            catch_up(landing, lake, april(4), april(6))
    reports = catch_up(landing, lake, april(4), april(6))
    assert [report.status for report in reports] == ["loaded", "loaded", "skipped"]

    nightly_lake = Lake(lake.spark, f"{lake.root}-nightly")
    for day in (4, 5, 6):
        refresh(landing, nightly_lake, april(day))
    assert_same_rows(lake.raw_bars(), nightly_lake.raw_bars())
    assert_same_rows(lake.silver.read(), nightly_lake.silver.read())


def test_refresh_builds_silver_when_ingest_is_skipped(spark, landing, lake):
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-06", "KEPT", 1.0)))
    assert refresh(landing, lake, april(6)).status == "skipped"
    assert values(lake.silver.read(), "symbol") == [("KEPT",)]


def test_top_up_fills_gaps_only_in_existing_partitions_and_is_idempotent(
    spark, landing, lake
):
    assert top_up(landing, lake, april(1)) == TopUpReport(0, [])
    existing_bars = [
        make_raw_bar("2024-04-04", "AAA", 8.0),
        make_raw_bar("2024-04-04", "CCC", None),
    ]
    lake.store_raw_bars(raw_bars(spark, *existing_bars))

    assert top_up(landing, lake, april(1)) == TopUpReport(2, [april(4)])
    assert top_up(landing, lake, april(1)) == TopUpReport(0, [])
    stored_rows = values(lake.raw_bars(), "symbol", "close")
    assert stored_rows == [("AAA", 8.0), ("CCC", None), ("CCC", 29.0), ("EEE", 49.0)]


def run_command(capsys, *args: str) -> tuple[int, dict]:
    exit_code = cli.main(args)
    return exit_code, json.loads(capsys.readouterr().out)


def test_cli_bootstrap_reports_success(landing, lake, capsys):
    path_args = ["--landing", landing.folder, "--lake", lake.root]
    exit_code, result = run_command(
        capsys, "bootstrap", *path_args, "--as-of", "2024-04-05"
    )
    bronze_report, silver_report = result["report"]
    assert (exit_code, result["status"]) == (0, "success")
    assert (
        bronze_report["dates_written"]
        == silver_report["rows_loaded"]
        == lake.silver.read().count()
        == 4
    )


def test_cli_lists_queries_and_exports_results(spark, landing, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "top_movers" in capsys.readouterr().out

    output_path = str(tmp_path / "symbols")
    command = [
        "query",
        "--landing",
        landing.folder,
        "--name",
        "first_symbols",
        "--output",
        output_path,
    ]
    assert run_command(capsys, *command)[0] == 0
    assert "PATH_ALREADY_EXISTS" in run_command(capsys, *command)[1]["error"]
    assert spark.read.parquet(output_path).count() == 5


def test_cli_query_reads_refreshed_lake(spark, landing, lake, tmp_path, capsys):
    refresh(landing, lake, april(4))
    for name, date_args in (
        ("screener_snapshot", ["--as-of", "2024-04-07"]),
        ("stored_dates", []),
    ):
        path_args = ["--lake", lake.root, "--output", str(tmp_path / name)]
        assert (
            run_command(capsys, "query", "--name", name, *path_args, *date_args)[0] == 0
        )
        assert values(spark.read.parquet(str(tmp_path / name)), "date") == [(april(4),)]
    assert spark.read.parquet(str(tmp_path / "screener_snapshot")).first().age_days == 3


def test_evening_report_is_overwritten_per_day_and_not_published_on_failure(
    landing, lake, capsys
):
    def run_evening_job(landing_dir: str, day: int) -> dict:
        path_args = ["--landing", landing_dir, "--lake", lake.root]
        run_command(capsys, "evening", *path_args, "--as-of", str(april(day)))
        return list_data_files(evening_reports_table(lake).path)

    initial_files = run_evening_job(landing.folder, 4)
    assert run_evening_job(f"{lake.root}/absent", 5) == initial_files
    assert run_evening_job(landing.folder, 5).items() > initial_files.items()
    run_command(capsys, "report", "--lake", lake.root, "--as-of", "2024-04-04")
    assert values(
        evening_reports_table(lake).read(), "as_of", "symbol", "close", "gainer_rank"
    ) == [
        (april(4), "AAA", 9.0, None),
        (april(5), "AAA", 10.0, 1),
        (april(5), "CCC", 30.0, None),
    ]


def test_cli_stream_processes_only_new_files(spark, landing, lake, capsys):
    stream_landing = Landing(spark, f"{landing.folder}-arriving")
    landing.listings.write.parquet(stream_landing.path("listings"))
    for day in _DAYS:
        quotes = [make_quote(int(day[-1]), "AAA.NS", day, f"{day} 20:30", 1.0)]
        batch_df = spark.createDataFrame(
            make_arrow_table(quotes, QUOTE_FEED), QUOTE_FEED
        )
        batch_df.write.mode("append").parquet(stream_landing.path("quote_feed"))
        path_args = ["--landing", stream_landing.folder, "--lake", lake.root]
        assert run_command(capsys, "stream", *path_args, "--job", "bronze")[0] == 0
    assert values(lake.raw_bars(), "day", "symbol") == [(4, "AAA"), (5, "AAA")]


def test_cli_refresh_reports_ingest_failure_and_skips_silver(spark, lake, capsys):
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "AAA", 1.0)))
    path_args = ["--landing", f"{lake.root}/absent", "--lake", lake.root]
    exit_code, result = run_command(
        capsys, "refresh", *path_args, "--as-of", "2024-04-05"
    )
    assert (exit_code, result["status"]) == (1, "failed")
    assert "failed in bronze" in result["error"] and "PATH_NOT_FOUND" in result["error"]
    assert not Path(lake.silver.path).exists()
