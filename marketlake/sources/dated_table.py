"""Parquet tables partitioned by day or by month."""

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    isnull,
    lpad,
    make_date,
    trunc,
)
from pyspark.sql.types import StructType

from marketlake.functions.clock import date_parts
from marketlake.functions.lake_keys import DATA_SUFFIX
from marketlake.schemas import INT, struct
from marketlake.sources.folder import HadoopDirectory, ManagedDirectory
from marketlake.sources.parquet import (
    ZSTD_WRITE_OPTIONS,
    create_table,
    create_empty_dataframe,
    writer,
)

DAILY_PARTITION_COLUMNS = ("year", "month", "day")
MONTHLY_PARTITION_COLUMNS = ("year", "month")

_PARTITION_PATTERN = re.compile(
    r"year=([0-9]{4})/month=([0-9]{1,2})(?:/day=([0-9]{1,2}))?"
)
_STAGED_DIR = "_changes/staged"
_APPLIED_DIR = "_changes/applied"
_MANIFEST_FILE = "_manifest.json"
_ORIGIN = "staged_from"


class IncompleteRewriteError(RuntimeError):
    """A table rewrite is in progress or was interrupted, so partitions may be missing."""


def parse_partition_date(partition_path: str) -> date | None:
    """Parse a partition path into a date (day 1 for a monthly partition), or None if invalid."""
    if match := _PARTITION_PATTERN.fullmatch(partition_path):
        try:
            return date(*map(int, match.groups(1)))
        except ValueError:
            pass
    return None


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with Hive-style ``year=/month=[/day=]`` partitions, readable by any Spark job.

    A row's partition is derived from ``date_column``, a date or timestamp, unless the row already
    has year, month and day columns. ``padded`` zero-pads partition values, as in ``month=04``.
    Each write produces exactly one file per daily partition, while the file count of a monthly
    partition depends on its size. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "date"
    levels: tuple[str, ...] = DAILY_PARTITION_COLUMNS
    padded: bool = False

    @cached_property
    def folder(self) -> HadoopDirectory:
        """The table's root directory, which may not exist yet."""
        return HadoopDirectory(self.spark, self.path)

    def months(self) -> dict[str, date]:
        """Map each month directory's relative path to the first day of that month."""
        paths = self.folder.glob("year=*/month=*")
        return {path: month for path in paths if (month := parse_partition_date(path))}

    def partition_of(self, day: date) -> date:
        """Return the partition containing ``day``, identified by its start date."""
        return day if self.levels == DAILY_PARTITION_COLUMNS else day.replace(day=1)

    def partition_folder(self, partition: date) -> str:
        """Return a partition's path relative to the table root."""
        width = 2 if self.padded else 1
        return "/".join(
            f"{level}={getattr(partition, level):0{width}}" for level in self.levels
        )

    def partition_column(self, df: DataFrame) -> Column:
        """Return an expression for the partition date of each row in ``df``."""
        if set(DAILY_PARTITION_COLUMNS) <= set(df.columns):
            day = make_date(*DAILY_PARTITION_COLUMNS)
        else:
            day = col(self.date_column).cast("date")
        return day if self.levels == DAILY_PARTITION_COLUMNS else trunc(day, "month")

    def sizes(self, df: DataFrame) -> dict[date, int]:
        """Count the rows of ``df`` per partition. At most one row per date is collected."""
        counts = df.groupBy(self.partition_column(df)).count().collect()
        return {partition: row_count for partition, row_count in counts if partition}

    def scan(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the partitions covering ``first`` through ``last``, including partition columns.

        Months outside the range are pruned before file listing. Files in out-of-range daily
        partitions, or in partitions with an invalid date, are not opened.
        """
        first = self.partition_of(first)
        df = self._scan(
            lambda month: first.replace(day=1) <= month <= last,
            lambda day: first <= day <= last,
        )
        return df.filter(f"{self._folder_date} BETWEEN '{first}' AND '{last}'")

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the partitions covering ``first`` through ``last``, or all of them by default."""
        return self.scan(first, last).select(self.schema.names)

    def read_partitions(self, partitions: Collection[date]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        if not partitions:
            return create_empty_dataframe(self.spark, self.schema)
        months = {partition.replace(day=1) for partition in partitions}
        date_literals = ", ".join(
            f"DATE '{self.partition_of(day)}'" for day in partitions
        )
        df = self._scan(lambda month: month in months, lambda day: day in partitions)
        return df.filter(f"{self._folder_date} IN ({date_literals})").select(
            self.schema.names
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to co-locate each day's rows in one task. No-op for monthly tables.

        Per-day transformations can follow without causing another shuffle on write.
        """
        if self.levels == MONTHLY_PARTITION_COLUMNS:
            return df
        # An explicit partition count stops AQE from coalescing thousands of small days into one task.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions, *self._folder_key(df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Rows with a null date are dropped."""
        self.recover()
        self._writer(df).mode("append").save(self.path)

    def replace(self, df: DataFrame, partitions: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df``, each in a single step.

        Any of ``partitions`` that receives no rows is truncated; all others are unchanged. Rows
        with a null date are dropped.
        """
        self.recover()
        self._overwrite(df, partitions)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[date] = (),
        change_id: str | None = None,
    ) -> None:
        """Overwrite partitions like :meth:`replace`, with data derived from this table.

        An interrupted overwrite can lose the rows needed for a retry, so the new data is staged
        first. After an interruption, reads fail until :meth:`recover` completes the change.
        ``change_id`` identifies the change in :meth:`applied_changes`.
        """
        change_id = change_id or uuid4().hex
        staging_dir = ManagedDirectory(
            self.spark, f"{self.path}/{_STAGED_DIR}", change_id
        )
        staged_df = create_table(
            df.select(self.schema.names), staging_dir.path, **ZSTD_WRITE_OPTIONS
        )
        manifest = {"change": change_id, "partitions": [str(day) for day in partitions]}
        staging_dir.write_text(_MANIFEST_FILE, json.dumps(manifest))
        self._apply(change_id, staged_df, partitions)
        staging_dir.discard()

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> Collection[date]:
        """Upsert ``df`` on ``key_columns`` and return the affected partitions.

        The change is staged as in :meth:`rewrite`, but incoming and existing rows are staged
        separately and merged in the shuffle the write already needs. ``df`` is evaluated once.
        """
        self.recover()
        change_id = uuid4().hex
        staging_dir = ManagedDirectory(
            self.spark, f"{self.path}/{_STAGED_DIR}", change_id
        )
        df = create_table(
            df.to(self.schema),
            f"{staging_dir.path}/{_ORIGIN}=incoming",
            **ZSTD_WRITE_OPTIONS,
        )
        if row_counts := self.sizes(df):
            existing_df = self.read_partitions(row_counts)
            # If most existing rows may be replaced, an anti join is cheaper than staging them.
            if sum(row_counts.values()) >= existing_df.count():
                existing_df = existing_df.join(
                    df, list(key_columns), "left_anti"
                ).select(self.schema.names)
            create_table(
                existing_df,
                f"{staging_dir.path}/{_ORIGIN}=stored",
                **ZSTD_WRITE_OPTIONS,
            )
            manifest = {"change": change_id, "partitions": [], "key": list(key_columns)}
            staging_dir.write_text(_MANIFEST_FILE, json.dumps(manifest))
            self._apply(change_id, self._staged_rows(staging_dir.path, manifest), ())
        staging_dir.discard()
        return row_counts.keys()

    def recover(self) -> None:
        """Complete any :meth:`rewrite` or :meth:`upsert` that was interrupted after staging."""
        for staging_path, manifest in self._unfinished_changes().items():
            partitions = [date.fromisoformat(day) for day in manifest["partitions"]]
            self._apply(
                manifest["change"],
                self._staged_rows(staging_path, manifest),
                partitions,
            )

    def applied_changes(self, pattern: str) -> list[str]:
        """Return the IDs of the applied changes that match a glob pattern."""
        return [
            path.rpartition("/")[2]
            for path in self.folder.glob(f"{_APPLIED_DIR}/{pattern}")
        ]

    def _unfinished_changes(self) -> dict[str, dict]:
        """Return the manifests of staged but unapplied changes, keyed by staging path."""
        paths = self.folder.glob(f"{_STAGED_DIR}/*/{_MANIFEST_FILE}")
        manifests = {path: json.loads(self.folder.read_text(path)) for path in paths}
        return {
            f"{self.path}/{path.removesuffix(_MANIFEST_FILE)}": manifest
            for path, manifest in manifests.items()
            if not self.applied_changes(manifest["change"])
        }

    def _staged_rows(self, staging_path: str, manifest: dict) -> DataFrame:
        """Read a change's staged rows, merging them by key for an upsert. Null keys never match."""
        df = self.spark.read.parquet(staging_path)
        if not (key_columns := manifest.get("key")):
            return df
        is_incoming = col(_ORIGIN) == "incoming"
        has_key = ~array_contains(array(*map(isnull, key_columns)), True)
        key_window = Window.partitionBy(*self._folder_key(df), *key_columns)
        should_keep = is_incoming | ~bool_or(is_incoming & has_key).over(key_window)
        return (
            self.gathered(df)
            .withColumn(_ORIGIN, should_keep)
            .filter(col(_ORIGIN))
            .drop(_ORIGIN)
        )

    def _apply(
        self, change_id: str, staged_df: DataFrame, partitions: Collection[date]
    ) -> None:
        self._overwrite(staged_df, partitions)
        self.folder.write_text(f"{_APPLIED_DIR}/{change_id}", "")

    def _overwrite(self, df: DataFrame, partitions: Collection[date]) -> None:
        files_before = {
            partition: self._file_names(partition) for partition in partitions
        }
        overwrite_writer = self._writer(df).mode("overwrite")
        overwrite_writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        for partition, file_names in files_before.items():
            if file_names and file_names == self._file_names(partition):
                empty_writer = writer(
                    create_empty_dataframe(self.spark, self.schema).drop(*self.levels)
                )
                empty_writer.mode("overwrite").save(
                    f"{self.path}/{self.partition_folder(partition)}"
                )

    def _file_names(self, partition: date) -> list[str]:
        """List a partition's data files. Names are unique per write, so overwrites are detectable."""
        return self.folder.glob(f"{self.partition_folder(partition)}/*{DATA_SUFFIX}")

    @property
    def _folder_date(self) -> str:
        day = "day" if self.levels == DAILY_PARTITION_COLUMNS else 1
        return f"date(try_make_timestamp_ntz(year, month, {day}, 0, 0, 0))"

    def _scan(
        self, month_filter: Callable[[date], bool], day_filter: Callable[[date], bool]
    ) -> DataFrame:
        if self._unfinished_changes():
            raise IncompleteRewriteError(
                f"{self.path} has an unfinished rewrite; rerun its job"
            )
        partition_fields = {
            level: INT for level in self.levels if level not in self.schema.names
        }
        schema = struct(self.schema, **partition_fields)
        month_dirs = [
            path for path, month in self.months().items() if month_filter(month)
        ]
        if not month_dirs:
            return create_empty_dataframe(self.spark, schema)
        return self._scan_months(month_dirs, day_filter, schema)

    def _scan_months(
        self,
        month_dirs: list[str],
        day_filter: Callable[[date], bool],
        schema: StructType,
    ) -> DataFrame:
        """Read the given month directories. Subclasses may use ``day_filter`` to prune days."""
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{month_dir}" for month_dir in month_dirs]
        return reader.parquet(*paths, pathGlobFilter=f"*{DATA_SUFFIX}")

    def _folder_key(self, df: DataFrame) -> tuple[Column | str, ...]:
        return (
            self.levels
            if set(DAILY_PARTITION_COLUMNS) <= set(df.columns)
            else (self.partition_column(df),)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_date = self.partition_column(df)
        partition_values = date_parts(partition_date)
        if set(DAILY_PARTITION_COLUMNS) <= set(df.columns):
            partition_values = {
                level: col(level).cast("int") for level in DAILY_PARTITION_COLUMNS
            }
        if self.padded:
            partition_values |= {
                level: lpad(partition_values[level], 2, "0")
                for level in ("month", "day")
            }
        output_df = self.gathered(df.filter(partition_date.isNotNull()))
        output_df = output_df.withColumns(
            {level: partition_values[level] for level in self.levels}
        )
        if self.levels == MONTHLY_PARTITION_COLUMNS:
            output_df = output_df.hint("rebalance", *self.levels)
        return writer(output_df).options(**ZSTD_WRITE_OPTIONS).partitionBy(*self.levels)
