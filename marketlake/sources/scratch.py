"""Scratch storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.folder import ManagedDirectory
from marketlake.sources.parquet import create_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    A single-machine session without the setting gets a temporary folder. On a cluster no such
    folder would be shared, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return _create_scratch_dir(spark, label).path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the planner its actual size.
    ``options`` are passed to the Parquet writer.
    """
    return create_table(rows, new_scratch_path(rows.sparkSession, "rows"), **options)


@contextmanager
def materialized(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    scratch_dir = _create_scratch_dir(rows.sparkSession, "rows")
    try:
        yield create_table(rows, scratch_dir.path, **options)
    finally:
        scratch_dir.discard()


@contextmanager
def working_tables(**options: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows, **options))


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="marketlake-")


def _create_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    return ManagedDirectory(spark, f"{get_shared_dir(spark)}/marketlake", label)
