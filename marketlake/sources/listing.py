"""List files and their metadata without opening them."""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, substr

from marketlake.functions.lake_keys import DATA_SUFFIX
from marketlake.schemas import LAKE_OBJECTS
from marketlake.sources.folder import FileInfo, HadoopDirectory
from marketlake.sources.parquet import create_empty_dataframe
from marketlake.sources.scratch import materialize, new_scratch_path

# Matches the data files that a scan reads. Uncommitted files start with ``_`` or ``.``.
DATA_FILE_GLOB = f"[^_.]*{DATA_SUFFIX}"

# Repartition at the layer, table, year and month levels. Below that, tasks list whole subtrees.
_DISTRIBUTED_LISTING_DEPTH = 4
_FILES_AT_ONCE = 50_000


class DataDirectory(NamedTuple):
    """A directory's full path, the full path of its first data file, and its data file count."""

    path: str
    first_file: str
    files: int


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Return an object store inventory of all Parquet files, with keys relative to ``root``.

    Empty and hidden files are included. A missing root yields no rows. The listing runs on the
    executors and is written to a scratch table. If Arrow cannot access the store, the driver walks
    it instead, holding one batch of files in memory at a time.
    """
    root_dir = HadoopDirectory(spark, root)
    if not root_dir.exists():
        return create_empty_dataframe(spark, LAKE_OBJECTS)
    if (
        spark.sparkContext.parallelize([root_dir.path], 1)
        .map(_is_accessible_directory)
        .first()
    ):
        return materialize(_list_files_distributed(spark, root_dir.path))
    inventory_path = new_scratch_path(spark, "inventory")
    create_empty_dataframe(spark, LAKE_OBJECTS).write.parquet(inventory_path)
    for batch in _to_record_batches(
        file for file in root_dir.walk() if file.name.endswith(DATA_SUFFIX)
    ):
        spark.createDataFrame(pa.table(batch), LAKE_OBJECTS).write.parquet(
            inventory_path, mode="append"
        )
    return spark.read.schema(LAKE_OBJECTS).parquet(inventory_path)


def list_committed_files(spark: SparkSession, root: str) -> DataFrame:
    """Like :func:`list_parquet_files`, but skip the empty or hidden files of aborted writes."""
    root_dir = HadoopDirectory(spark, root)
    if not root_dir.exists():
        return create_empty_dataframe(spark, LAKE_OBJECTS)
    return _scan_file_metadata(spark, root_dir.path).select(
        substr("path", lit(len(root_dir.path) + 2)).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def list_data_directories(spark: SparkSession, path: str) -> list[DataDirectory]:
    """List the directories that contain the committed Parquet files at or under ``path``."""
    files_by_dir = _scan_file_metadata(spark, path).groupBy(
        regexp_replace("path", "/[^/]*$", "")
    )
    return sorted(
        DataDirectory(*row)
        for row in files_by_dir.agg(F.min("path"), count("*")).collect()
    )


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which is an unescaped URI, to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(root, safe="/:@"))


def _is_accessible_directory(root: str) -> bool:
    try:
        filesystem, path = _resolve_filesystem(root)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_files_distributed(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` breadth-first, replacing directory rows (null size) with their entries."""
    entries_df = spark.createDataFrame([("", None, None)], LAKE_OBJECTS)
    for depth in range(_DISTRIBUTED_LISTING_DEPTH + 1):
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(_expand_directories, root, depth == _DISTRIBUTED_LISTING_DEPTH),
            LAKE_OBJECTS,
        )
    return entries_df


def _expand_directories(
    root: str, recursive: bool, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)
    base_path = f"{base_path.rstrip('/')}/"

    def list_entries(directories: list[str]) -> Iterator[FileInfo]:
        while directories:
            for entry in filesystem.get_file_info(
                fs.FileSelector(base_path + directories.pop())
            ):
                relative_path = entry.path.removeprefix(base_path)
                if entry.type == fs.FileType.Directory and recursive:
                    directories.append(relative_path)
                elif entry.type == fs.FileType.Directory:
                    yield FileInfo(relative_path, None, None)
                elif entry.is_file and relative_path.endswith(DATA_SUFFIX):
                    yield FileInfo(
                        relative_path, entry.size, entry.mtime_ns // 1_000_000
                    )

    for batch in rows:
        yield batch.filter(batch["size_bytes"].is_valid())
        directories = (
            batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
        )
        yield from (
            entry_batch.cast(batch.schema)
            for entry_batch in _to_record_batches(list_entries(directories))
        )


def _to_record_batches(files: Iterator[FileInfo]) -> Iterator[pa.RecordBatch]:
    arrow_types = (pa.string(), pa.int64(), pa.timestamp("ms", "UTC"))
    while chunk := list(islice(files, _FILES_AT_ONCE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), arrow_types)), names=LAKE_OBJECTS.names
        )


def _scan_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Scan file metadata, coalescing because Spark sizes tasks by bytes that are never read."""
    files_df = spark.read.load(
        path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{DATA_SUFFIX}",
    )
    return files_df.coalesce(spark.sparkContext.defaultParallelism)
