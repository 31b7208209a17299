"""Helpers for plain Parquet tables and shared writer options."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType, StructType

# Spark's default codec, Snappy, barely compresses prices and indicators.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for ``rows`` with dictionary encoding disabled for double columns.

    Prices and indicators rarely repeat within a file, so building dictionaries would waste time.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{field.name}": "false"
        for field in rows.schema
        if isinstance(field.dataType, DoubleType)
    }
    return rows.write.format("parquet").options(**dictionary_options)


def create_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to ``path``, which must not exist, and read the table back."""
    writer(rows).save(path, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    writer(rows).mode("overwrite").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return spark.createDataFrame([], schema).limit(0)
