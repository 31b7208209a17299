"""The data lake: a raw bronze layer and a cleaned silver layer with indicators."""

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlake.functions.lake_keys import parse_key_date
from marketlake.schemas import (
    BRONZE,
    BRONZE_NAMES,
    CORRECTIONS,
    FULL_BRONZE,
    INT,
    SILVER,
    struct,
)
from marketlake.settings import BRONZE_PREFIX, CORRECTIONS_PREFIX, SILVER_PREFIX
from marketlake.sources.dated_table import (
    DAILY_PARTITION_COLUMNS,
    MONTHLY_PARTITION_COLUMNS,
    DatePartitionedTable,
    parse_partition_date,
)
from marketlake.sources.layouts import Layout, normalize_column_name, group_by_layout
from marketlake.sources.listing import (
    DATA_FILE_GLOB,
    DataDirectory,
    list_committed_files,
)

_UNPADDED_PARTITION_GLOB = (
    "{month=[0-9]/day=[0-9],month=[0-9]/day=[0-9][0-9],month=[0-9][0-9]/day=[0-9]}"
)
_SUPERSEDED_DIR = "_superseded"


def to_bronze_names(raw_bars: DataFrame) -> DataFrame:
    """Rename raw bar columns to the names used in bronze files."""
    return raw_bars.withColumnsRenamed(BRONZE_NAMES)


def from_bronze_names(bronze_df: DataFrame) -> DataFrame:
    """Rename bronze file columns to the names used for raw bars."""
    return bronze_df.withColumnsRenamed(
        {bronze_name: name for name, bronze_name in BRONZE_NAMES.items()}
    )


@dataclass(frozen=True)
class BronzeTable(DatePartitionedTable):
    """Raw bars with the provider's column names, stored in zero-padded daily partitions.

    Partitions written by other tools may have different columns and types, which are converted on
    read. An empty or unreadable file in a requested partition is an error, never a missing day.

    Other tools may also write unpadded paths such as ``month=4``, and reads include both forms.
    Overwriting a partition archives its unpadded copies under ``_superseded`` to avoid duplicates.
    """

    schema: StructType = BRONZE
    date_column: str = BRONZE_NAMES["bar_time"]
    padded: bool = True

    def files(self) -> DataFrame:
        """List ``object_key``, ``size_bytes`` and ``date`` of committed files with a valid date."""
        files_df = list_committed_files(self.spark, self.path).withColumn(
            "date", parse_key_date("object_key")
        )
        return files_df.filter(col("date").isNotNull())

    def stored_days(self) -> set[date]:
        """Return the dates that have a committed data file, using only the file listing."""
        return {row.date for row in self.files().select("date").distinct().collect()}

    def with_columns(self, schema: StructType) -> "BronzeTable":
        """Return a table at the same path that reads and writes with ``schema``."""
        return dataclasses.replace(self, schema=schema)

    def stored_columns(self, days: Collection[date]) -> StructType:
        """Return the merged schema of the files for ``days``, including partition columns."""
        declared_fields = {
            normalize_column_name(field.name): field for field in FULL_BRONZE
        }
        layouts = self._layouts(list(self.months()), lambda day: day in days)
        stored_fields = {
            normalize_column_name(field.name): field
            for layout in layouts
            for field in layout.fields
        }
        fields = [
            declared_fields.get(name, field)
            for name, field in stored_fields.items()
            if name not in DAILY_PARTITION_COLUMNS
        ]
        return struct(StructType(fields), **dict.fromkeys(DAILY_PARTITION_COLUMNS, INT))

    def _scan_months(
        self, months: list[str], date_filter: Callable[[date], bool], schema: StructType
    ) -> DataFrame:
        layouts = self._layouts(months, date_filter)
        if all(layout.fits(self.schema) for layout in layouts):
            return super()._scan_months(months, date_filter, schema)
        data_fields = [
            field for field in schema if field.name not in DAILY_PARTITION_COLUMNS
        ]
        scans = (
            layout.scan(
                self.spark, paths, *DAILY_PARTITION_COLUMNS, basePath=self.path
            ).select(*map(layout.converted, data_fields), *DAILY_PARTITION_COLUMNS)
            for layout, paths in layouts.items()
        )
        return reduce(DataFrame.union, scans)

    def _layouts(
        self, months: list[str], date_filter: Callable[[date], bool]
    ) -> dict[Layout, list[str]]:
        files_by_dir = defaultdict(list)
        for month in months:
            for name, size in self.folder.sizes(
                f"{month}/day=*/{DATA_FILE_GLOB}"
            ).items():
                partition_dir = name.rpartition("/")[0]
                if (day := parse_partition_date(partition_dir)) and date_filter(day):
                    if not size:
                        raise OSError(f"{self.path}/{name} is empty; load {day} again")
                    files_by_dir[f"{self.folder.path}/{partition_dir}"].append(
                        f"{self.folder.path}/{name}"
                    )
        directories = [
            DataDirectory(path, min(files), len(files))
            for path, files in files_by_dir.items()
        ]
        return group_by_layout(self.spark, directories)

    def _overwrite(self, df: DataFrame, partitions: Collection[date]) -> None:
        dir_names = self.folder.glob(f"year=*/{_UNPADDED_PARTITION_GLOB}")
        unpadded_partitions = {
            name: day for name in dir_names if (day := parse_partition_date(name))
        }
        previous_files = {
            day: self._file_names(day) for day in unpadded_partitions.values()
        }
        super()._overwrite(df, partitions)
        archive_dir = f"{_SUPERSEDED_DIR}/{uuid4().hex}"
        for name, day in unpadded_partitions.items():
            if self._file_names(day) != previous_files[day]:
                self.folder.make(archive_dir)
                self.folder.move(name, f"{archive_dir}/{name.replace('/', ',')}")


@dataclass(frozen=True)
class Lake:
    """The tables under one root directory. A missing root is treated as an empty lake."""

    spark: SparkSession
    root: str

    @cached_property
    def bronze(self) -> BronzeTable:
        """The raw layer."""
        return BronzeTable(self.spark, f"{self.root}/{BRONZE_PREFIX}")

    @cached_property
    def silver(self) -> DatePartitionedTable:
        """The cleaned bars with their 14 indicators, in unpadded daily partitions."""
        return DatePartitionedTable(self.spark, f"{self.root}/{SILVER_PREFIX}", SILVER)

    @cached_property
    def corrections(self) -> DatePartitionedTable:
        """The late and revised bars that override bronze, partitioned by the bar's month."""
        path = f"{self.root}/{CORRECTIONS_PREFIX}"
        return DatePartitionedTable(
            self.spark, path, CORRECTIONS, levels=MONTHLY_PARTITION_COLUMNS
        )

    def report_table(
        self, name: str, schema: StructType, date_column: str
    ) -> DatePartitionedTable:
        """Return a table under ``reports``, partitioned by run date."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/reports/{name}", schema, date_column
        )

    def store_raw_bars(self, raw_bars: DataFrame) -> None:
        """Overwrite only the bronze partitions for the dates present in ``raw_bars``."""
        self.bronze.replace(to_bronze_names(raw_bars).select(BRONZE.names))

    def raw_bars(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read bronze from ``first`` through ``last``, including partition columns."""
        return from_bronze_names(self.bronze.scan(first, last))

    def raw_bars_on(self, *days: date) -> DataFrame:
        """Read the bronze partitions for ``days`` without scanning any others.

        A missing partition yields no rows. An unreadable file raises an error.
        """
        return from_bronze_names(self.bronze.read_partitions(set(days)))
