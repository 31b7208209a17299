"""Test in-place reads, compaction and import of bronze files written by other tools."""

from pathlib import Path

import pandas as pd
import pytest

from marketlake.plans.adoption import ImportReport, import_files, read_imported_rows
from marketlake.plans.compaction import compact_bronze
from marketlake.plans.silver import run_silver
from tests.builders import (
    april,
    list_data_files,
    make_raw_bar,
    raw_bars,
    values,
    write_tables,
)
from tests.crashes import SimulatedCrash, crash_while_overwriting
from tests.test_loading import run_command


def write_with_pandas(root: str) -> None:
    """Write two partitions with nanosecond timestamps; a null in one makes its volumes doubles."""
    for day, volumes, extra_columns in (
        (4, [7, 8], {"Stock Splits": 2.0}),
        (5, [9, None], {}),
    ):
        partition_dir = Path(root, f"year=2024/month=04/day=0{day}")
        partition_dir.mkdir(parents=True)
        dates = pd.to_datetime([str(april(day))] * 2).as_unit("ns")
        bars = pd.DataFrame(
            {"Date": dates, "Symbol": ["A", "B"], "Close": 1.5, "Volume": volumes}
        )
        bars.assign(**extra_columns).to_parquet(
            partition_dir / "data.parquet", index=False
        )


@pytest.mark.parametrize("mode", ["daily", "backfill"])
def test_silver_reads_pandas_written_bronze_in_place(lake, mode):
    write_with_pandas(lake.bronze.path)
    paths_before = sorted(Path(lake.bronze.path).rglob("*"))
    assert run_silver(lake, mode, april(5)).rows_loaded == 4
    volume_ratios = values(lake.silver.read(april(5)), "symbol", "volume_ratio")
    assert volume_ratios == [("A", 9 / 8), ("B", None)]
    assert sorted(Path(lake.bronze.path).rglob("*")) == paths_before


def test_compaction_handles_partition_with_mixed_schemas(spark, lake):
    write_with_pandas(lake.bronze.path)
    lake.bronze.append(lake.bronze.read(last=april(4)))
    assert compact_bronze(lake) == [april(4)]
    compacted_df = spark.read.parquet(f"{lake.bronze.path}/year=2024/month=04/day=04")
    assert values(compacted_df, "Volume", "Stock Splits") == [
        (7, None),
        (7, 2.0),
        (8, None),
        (8, 2.0),
    ]


def test_cli_import_preserves_stock_splits(tmp_path, lake, capsys):
    write_with_pandas(f"{tmp_path}/old")
    _, result = run_command(
        capsys, "import", "--lake", lake.root, "--source", f"{tmp_path}/old"
    )
    assert ImportReport(**result["report"]) == ImportReport("old", read=4, stored=4)
    assert values(read_imported_rows(lake).where("symbol = 'A'"), "stock_splits") == [
        (None,),
        (2.0,),
    ]
    run_command(capsys, "silver", "--lake", lake.root, "--as-of", "2024-04-05")
    assert values(lake.silver.read(), "symbol", "volume_ratio") == [
        ("A", 9 / 8),
        ("B", None),
    ]


def test_import_retry_after_crash_accounts_for_every_row(spark, tmp_path, lake):
    # The malformed values are synthetic.
    text_rows = [
        {
            "bar_time": "2024-04-05",
            "symbol": "A",
            "close_price": "1,5",
            "dividends": "2",
        },
        {"bar_time": "NaT", "symbol": "B", "close_price": "3"},
    ]
    sources = {
        "a/b": f"{write_tables(tmp_path, bronze_text=text_rows)}/bronze_text.parquet"
    }
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "LOADED", 1.0)))
    with pytest.raises(SimulatedCrash), crash_while_overwriting():
        import_files(lake, sources)

    assert import_files(lake, sources) == [ImportReport("a/b", 2, 1, 1, damaged=2)]

    assert values(lake.raw_bars(), "symbol") == [("A",), ("LOADED",)]
    assert [len(files) for files in list_data_files(lake.bronze.path).values()] == [1]
    stored_row, undated_row = read_imported_rows(lake).orderBy("route").collect()
    assert (stored_row.close, stored_row.dividends, undated_row.close) == (
        None,
        2.0,
        3.0,
    )
    assert '"1,5"' in stored_row.original and '"NaT"' in undated_row.original
