"""Tests that corrections persist across later silver jobs and that the audit detects stale data."""

import pytest

from marketlake.plans.audit import audit_silver
from marketlake.plans.full_frames import extend_silver
from marketlake.plans.refresh import refresh
from marketlake.plans.repair import RestateReport, apply_late_corrections
from marketlake.plans.silver import run_silver
from marketlake.sources.lake import Lake
from marketlake.sources.landing import Landing
from tests.builders import (
    april,
    list_data_files,
    make_quote,
    make_raw_bar,
    raw_bars,
    values,
    write_tables,
)
from tests.test_loading import run_command

REVISION = make_quote(7, "A.NS", "2024-04-03", "2024-04-05 09:00", 30.0, volume=1)


@pytest.fixture
def stored(spark, lake) -> Lake:
    closes = {3: 10.0, 4: 20.0, 5: 40.0}
    rows = [
        make_raw_bar(f"2024-04-0{day}", "A", close, volume=9)
        for day, close in closes.items()
    ]
    lake.store_raw_bars(raw_bars(spark, *rows))
    run_silver(lake, "backfill")
    return lake


def run_corrections(lake: Lake, landing_dir, *quotes: dict) -> RestateReport:
    landing = Landing(lake.spark, write_tables(landing_dir, quote_feed=quotes))
    return apply_late_corrections(landing, lake, april(1))


def test_correction_persists_across_silver_jobs(spark, stored, tmp_path, empty_dir):
    extend_silver(stored, april(4))
    bronze_files = list_data_files(stored.bronze.path)
    assert run_corrections(stored, tmp_path / "feed", REVISION) == RestateReport(1, 3)
    for job in (
        lambda lake: refresh(Landing(spark, empty_dir), lake, april(5)),
        lambda lake: extend_silver(lake, april(5)),
        lambda lake: run_silver(lake, "backfill"),
    ):
        files_before = list_data_files(stored.silver.path)
        job(Lake(spark, stored.root))
        assert list_data_files(stored.silver.path) != files_before
        assert values(stored.silver.read(), "date", "sma_20")[-1] == (april(5), 30.0)
    assert list_data_files(stored.bronze.path) == bronze_files
    assert audit_silver(stored).days_to_rerun == []


def test_duplicate_and_older_corrections_are_ignored(stored, tmp_path):
    older_quote = make_quote(8, "A.NS", "2024-04-03", "2024-04-04 09:00", 99.0)
    run_corrections(stored, tmp_path / "first", REVISION)
    assert run_corrections(stored, tmp_path / "again", REVISION) == RestateReport(0, 0)
    assert run_corrections(stored, tmp_path / "older", older_quote) == RestateReport(
        0, 0
    )
    assert values(stored.corrections.read(), "quote_id", "close") == [(7, 30.0)]


def test_audit_reports_days_to_rerun_after_bronze_reload(spark, stored, capsys):
    reloaded = [
        make_raw_bar("2024-04-04", "A", 21.0, volume=9),
        make_raw_bar("2024-04-04", "B", 1.0),
    ]
    stored.store_raw_bars(raw_bars(spark, *reloaded))
    files_before = list_data_files(stored.silver.path)
    assert run_command(capsys, "audit", "--lake", stored.root)[1]["report"] == {
        "counts": {"missing": 1, "orphan": 0, "wrong_bar": 1, "stale": 1},
        "days_to_rerun": ["2024-04-04", "2024-04-05"],
    }
    assert list_data_files(stored.silver.path) == files_before
