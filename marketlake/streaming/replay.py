"""Read and replay landing tables as streams."""

import math
import time

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.landing import TABLE_SCHEMAS, Landing, with_short_price_names
from marketlake.sources.parquet import writer
from marketlake.sources.scratch import new_scratch_path

_MIN_ROWS_PER_SLICE = 25_000


def read_landing_stream(
    spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landing table's Parquet files as they arrive in ``path``, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_short_price_names(reader.parquet(path))


def replay(landing: Landing, table: str, increments: int = 3) -> DataFrame:
    """Replay a whole table in storage order as a stream of about ``increments`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into smaller files.
    """
    spark, path = landing.spark, landing.path(table)
    num_files = len(landing.read(table).inputFiles())
    if num_files <= increments:
        path, num_files = _write_replay_slices(landing, table, increments)
    return read_landing_stream(spark, table, path, math.ceil(num_files / increments))


def _write_replay_slices(
    landing: Landing, table: str, increments: int
) -> tuple[str, int]:
    """Copy a table, without a shuffle, into enough files for each micro-batch to use all cores."""
    spark = landing.spark
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(landing.path(table))
    rows_per_batch = math.ceil(df.count() / increments)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_SLICE))
    output_dir = HadoopDirectory(spark, new_scratch_path(spark, table))
    writer(df).option("maxRecordsPerFile", rows_per_file).save(output_dir.path)

    # Stagger modification times: the file source orders by them, and all files were written at once.
    file_names = output_dir.glob("*.parquet")
    now = int(time.time())
    for age_seconds, file_name in enumerate(reversed(file_names)):
        output_dir.set_modified(file_name, (now - age_seconds) * 1000)
    return output_dir.path, len(file_names)
