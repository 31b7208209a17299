"""Tests for lake storage: partition layout, reads and recovery from interrupted writes."""

import os
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from marketlake.operators.catalog import bronze_files
from marketlake.schemas import BARS
from marketlake.sources.dated_table import (
    MONTHLY_PARTITION_COLUMNS,
    DatePartitionedTable,
    IncompleteRewriteError,
)
from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.lake import BronzeTable
from marketlake.sources.layouts import group_by_layout, read_any_layout
from marketlake.sources.listing import list_data_directories, list_parquet_files
from marketlake.sources.scratch import materialize, materialized, get_shared_dir
from tests.builders import (
    FIRST_DAY,
    april,
    exchange_timestamp,
    make_daily_bars,
    list_data_files,
    make_raw_bar,
    raw_bars,
    values,
)
from tests.crashes import SimulatedCrash, crash_while_overwriting


def write_dummy_files(table_path: str, *relative_paths: str) -> None:
    """Write placeholder files that are not valid Parquet under ``table_path``."""
    for relative_path in relative_paths:
        file = Path(table_path, relative_path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("not a Parquet file")


def test_bronze_writes_one_file_with_provider_columns_per_zero_padded_partition(
    spark, lake
):
    rows = [make_raw_bar("2024-04-05 23:59", f"S{n}", 1.0) for n in range(50)]
    lake.store_raw_bars(
        raw_bars(spark, *rows, make_raw_bar(None, "A", 1.0)).repartition(4)
    )
    ((partition_dir, (filename,)),) = list_data_files(lake.bronze.path).items()
    assert partition_dir == "year=2024/month=04/day=05"
    schema = pq.read_schema(f"{lake.bronze.path}/{partition_dir}/{filename}")
    assert schema.names == [
        "Date",
        "Symbol",
        "Open",
        "High",
        "Low",
        "Close",
        "Adj Close",
        "Volume",
    ]


def test_bronze_writes_one_file_per_day_regardless_of_size_and_evaluates_input_once(
    spark, lake, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"})
    evaluations = spark.sparkContext.accumulator(0)
    rows = [make_raw_bar("2024-04-04", "HOT", n) for n in range(20_000)]
    rows = raw_bars(spark, *rows, make_raw_bar("2024-04-05", "A", 1.0)).repartition(8)
    lake.store_raw_bars(
        rows.mapInArrow(lambda batches: evaluations.add(1) or batches, rows.schema)
    )
    assert [len(files) for files in list_data_files(lake.bronze.path).values()] == [
        1,
        1,
    ]
    assert lake.raw_bars().count() == 20_001 and evaluations.value == 8


def test_missing_partition_or_lake_reads_as_empty_with_same_schema(spark, lake):
    empty_df = lake.raw_bars_on(april(5))
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "A", 1.0)))
    assert (
        empty_df.dtypes
        == lake.raw_bars_on(april(4)).dtypes
        == lake.raw_bars_on(april(5)).dtypes
    )
    assert empty_df.count() == lake.raw_bars_on(april(4)).count() == 0


@pytest.mark.parametrize(
    ("size", "complaint"), [(0, "is empty"), (15, "not a Parquet file")]
)
def test_empty_or_corrupt_file_fails_only_reads_of_its_partition(
    spark, lake, size, complaint
):
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "A", 1.0)))
    write_dummy_files(lake.bronze.path, "year=2024/month=04/day=04/data.parquet")
    os.truncate(f"{lake.bronze.path}/year=2024/month=04/day=04/data.parquet", size)
    assert (
        lake.raw_bars_on(april(5)).count() == lake.raw_bars(first=april(5)).count() == 1
    )
    with pytest.raises(Exception, match=complaint):
        lake.raw_bars_on(april(4)).collect()


def test_bronze_ignores_invalid_partition_paths_and_temporary_files(spark, lake):
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "A", 1.0)))
    write_dummy_files(
        lake.bronze.path,
        "stray.parquet",
        "year=2024/data.parquet",
        "year=2024/month=Jun/day=03/data.parquet",
        "year=2024/month=04/day=31/data.parquet",
        "year=2024/month=13/day=01/data.parquet",
        "tmp/year=2024/month=04/day=01/data.parquet",
        "year=2024/month=04/day=02/data.parquet.tmp",
        "year=2024/month=04/day=03/_temporary/0/part.parquet",
    )
    assert lake.bronze.stored_days() == {april(5)}
    assert lake.bronze.sizes(lake.raw_bars()) == {april(5): 1}


def test_directory_listing_can_be_used_as_file_inventory(spark, tmp_path):
    root = str(tmp_path / "my lake")
    keys = [
        "_a b.parquet",
        "year=2024/month=04/day=05/data.parquet",
        "year=2024/month=4/day=4/.x/y.parquet",
    ]
    write_dummy_files(f"{root}/bronze/stocks", *keys, "notes.txt")
    os.truncate(f"{root}/bronze/stocks/{keys[1]}", 0)
    files_df = bronze_files(list_parquet_files(spark, root))
    assert values(files_df, "object_key", "date", "canonical") == [
        (f"bronze/stocks/{keys[0]}", None, False),
        (f"bronze/stocks/{keys[1]}", april(5), True),
        (f"bronze/stocks/{keys[2]}", april(4), False),
    ]


def collect_file_inventory(spark, root: str) -> list[tuple]:
    files_df = list_parquet_files(spark, root).withColumn(
        "millis", unix_millis("modified_at")
    )
    return values(files_df, "object_key", "size_bytes", "millis")


def test_distributed_listing_matches_directory_walk(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "é 100%25 #1")
    write_dummy_files(
        root,
        *(f"{'_a b/' * depth}.{n}%20é.parquet" for depth in range(8) for n in range(2)),
    )
    os.truncate(f"{root}/.0%20é.parquet", 0)
    expected_files = sorted(HadoopDirectory(spark, root).walk())
    monkeypatch.delattr(HadoopDirectory, "walk")
    assert (
        collect_file_inventory(spark, root) == expected_files
        and len(expected_files) == 16
    )
    assert collect_file_inventory(spark, f"{root}/missing") == []


def test_lists_all_files_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marketlake.sources.listing._FILES_AT_ONCE", 2)
    write_dummy_files(str(tmp_path), "a.parquet", "_b/c.parquet", "d/e/.f.parquet")
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.inventory.link./lake", tmp_path.as_uri())
    expected_files = sorted(HadoopDirectory(spark, str(tmp_path)).walk())
    assert collect_file_inventory(session, "viewfs://inventory/lake") == expected_files


def test_overwriting_partition_archives_its_unpadded_directory(spark, lake):
    lake.store_raw_bars(
        raw_bars(spark, *(make_raw_bar(f"2024-04-0{d}", "OLD", 1.0) for d in (4, 5)))
    )
    BronzeTable(spark, lake.bronze.path, padded=False).append(lake.bronze.read())
    lake.store_raw_bars(raw_bars(spark, make_raw_bar("2024-04-05", "NEW", 1.0)))
    assert values(lake.raw_bars(), "day", "symbol") == [
        (4, "OLD"),
        (4, "OLD"),
        (5, "NEW"),
    ]
    assert len(list(Path(lake.bronze.path).glob("_superseded/**/*.parquet"))) == 1


def test_interrupted_rewrite_is_recovered_exactly_once(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "bars"), BARS)
    table.replace(make_daily_bars(spark, {"A": [1, 2]}))
    with pytest.raises(SimulatedCrash), crash_while_overwriting():
        table.rewrite(table.read().withColumn("close", col("close") * 10))
    with pytest.raises(IncompleteRewriteError):
        table.read()
    table.replace(make_daily_bars(spark, {"A": [7]}))
    table.recover()
    assert values(table.read(), "close") == [(7.0,), (20.0,)]


def test_rewrite_clears_partition_with_no_remaining_rows(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path / "bars"), BARS, levels=MONTHLY_PARTITION_COLUMNS
    )
    table.replace(make_daily_bars(spark, {"A": range(32)}))
    table.rewrite(table.read().filter("close = 31"), [FIRST_DAY])
    assert values(table.read(), "date") == [(date(2023, 2, 1),)]


def test_files_with_different_schemas_are_normalized_on_read(spark, tmp_path):
    midnight = datetime(2024, 4, 5)
    files = {
        "nanos [1]": {
            "Date": pa.array([midnight], pa.timestamp("ns")),
            "Volume": [12.9],
        },
        "zoned": {
            "Date": pa.array(
                [exchange_timestamp("2024-04-05")], pa.timestamp("ns", "UTC")
            ),
            "Volume": [12],
        },
        "instant": {
            "Date": [exchange_timestamp("2024-04-05")],
            "Volume": pa.array([12], pa.int32()),
        },
        "dated": {
            "Volume": [12],
            "Date": [april(5)],
            "Dividends": [1.0],
            "Adj Close": [None],
        },
        "text": {"bar_time": ["2024-04-05 00:00:00+05:30"], "volume": ["1.2e1"]},
    }
    for name, columns in files.items():
        table = pa.table(
            {"Symbol": [name], "Close": pa.array([1.5], pa.float32()), **columns}
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    df = read_any_layout(spark, str(tmp_path))
    assert values(df, "symbol", "bar_time", "close", "adj_close", "volume") == [
        (name, midnight, 1.5, None, 12) for name in sorted(files)
    ]


def test_directories_are_scanned_as_one_path_unless_file_schemas_differ(
    spark, tmp_path
):
    timestamps_ns = pa.array([datetime(2024, 4, 5)], pa.timestamp("ns"))
    for directory, volumes in {"even": [1] * 40, "mixed": [1, 2.0]}.items():
        (tmp_path / directory).mkdir()
        for n, volume in enumerate(volumes):
            table = pa.table({"Date": timestamps_ns, "Volume": [volume]})
            pq.write_table(table, tmp_path / directory / f"{n}.parquet")
    groups = group_by_layout(
        spark, list_data_directories(spark, str(tmp_path))
    ).values()
    assert [[path.split(f"{tmp_path}/")[1] for path in paths] for paths in groups] == [
        ["even", "mixed/0.parquet"],
        ["mixed/1.parquet"],
    ]
    assert read_any_layout(spark, str(tmp_path)).agg(F.sum("volume")).first()[0] == 43


def test_scratch_tables_use_shared_dir_and_context_manager_deletes_only_its_own(spark):
    def list_input_files(df) -> list[Path]:
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    retained_files = list_input_files(materialize(spark.range(3)))
    with materialized(spark.range(3)) as df:
        temp_files = list_input_files(df)
    shared_dir = urlparse(get_shared_dir(spark)).path
    assert temp_files and all(
        file.is_relative_to(shared_dir) for file in retained_files + temp_files
    )
    assert all(file.exists() for file in retained_files) and not any(
        file.exists() for file in temp_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
