"""Read current and legacy bronze files in place and normalize them to one schema.

Older files have schema drift: all-string columns, nanosecond timestamps, volume widened to double.
A single Spark scan cannot read such a mix, so directories are grouped by Parquet footer schema and
each group is scanned with its own schema. All access goes through the session's file systems.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from marketlake.functions.clock import micros_to_timestamp_ntz, local_time
from marketlake.functions.lake_keys import DATA_SUFFIX
from marketlake.functions.numbers import truncate_to_long
from marketlake.functions.parsing import parse_date, parse_number, parse_whole_number
from marketlake.schemas import (
    BRONZE_NAMES,
    FULL_RAW_BARS,
    INT,
    LANDED_NAMES,
    STRING,
    struct,
)
from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.listing import (
    DATA_FILE_GLOB,
    DataDirectory,
    list_data_directories,
)
from marketlake.sources.parquet import create_empty_dataframe

CONVERTED_BARS = struct(FULL_RAW_BARS, unreadable=INT, original=STRING)

# Maps each known stored column name, lowercased, to its canonical raw bar name.
_COLUMN_ALIASES = {
    alias.lower(): name
    for name, bronze_name in BRONZE_NAMES.items()
    for alias in (name, bronze_name, LANDED_NAMES.get(name, name))
}

# Spark has no nanosecond type, but reads such a column when it is declared as a bigint.
_TIMESTAMP_NANOS_NTZ = "TIMESTAMP(NANOS,false)"
_TIMESTAMP_NANOS_UTC = "TIMESTAMP(NANOS,true)"
_MAX_CONCURRENT_FOOTER_READS = 8


def normalize_column_name(stored_name: str) -> str:
    """Return the canonical raw bar name of a stored column. Unknown names are left unchanged."""
    return _COLUMN_ALIASES.get(stored_name.lower(), stored_name)


@dataclass(frozen=True)
class Layout:
    """A file's schema as Spark can read it, with the logical type of each column."""

    fields: tuple[StructField, ...]
    kinds: tuple[str, ...]

    def fits(self, schema: StructType) -> bool:
        """Return whether files with this layout can be read with ``schema`` without conversion."""
        stored_fields = {
            normalize_column_name(field.name): field for field in self.fields
        }
        return all(
            stored_fields.get(normalize_column_name(field.name), field) == field
            for field in schema
        )

    def scan(
        self,
        spark: SparkSession,
        paths: list[str],
        *partition_columns: str,
        **options: str,
    ) -> DataFrame:
        """Read files and directories with their stored schema plus ``partition_columns``."""
        schema = struct(
            StructType(list(self.fields)), **dict.fromkeys(partition_columns, INT)
        )
        reader = spark.read.schema(schema).options(
            pathGlobFilter=f"*{DATA_SUFFIX}", **options
        )
        return reader.parquet(*map(_escape_glob, paths))

    def stored(self, name: str) -> tuple[Column, str]:
        """Return the stored column for ``name`` and its logical type; null if it is missing."""
        for field, logical_type in zip(self.fields, self.kinds):
            if normalize_column_name(field.name) == normalize_column_name(name):
                return col(f"`{field.name}`"), logical_type
        return lit(None), "void"

    def converted(self, field: StructField) -> Column:
        """Cast the stored column for ``field`` to that field's type. Invalid values become null."""
        value = _convert_column(
            normalize_column_name(field.name), *self.stored(field.name)
        )
        return value.try_cast(field.dataType).alias(field.name)


def group_by_layout(
    spark: SparkSession, directories: list[DataDirectory]
) -> dict[Layout, list[str]]:
    """Group the paths to scan by layout, splitting mixed-schema directories into individual files.

    The driver reads one footer per directory. The executors then check whether the directory's
    other files have the same schema.
    """
    footer_reader = _FooterSchemaReader(spark)
    dirs_by_layout = defaultdict(list)
    paths_by_layout = defaultdict(list)
    for directory, layout in zip(
        directories,
        footer_reader.layouts(directory.first_file for directory in directories),
    ):
        dirs_by_layout[layout].append(directory)

    def assign_paths(layout: Layout, multi_file_dirs: list[str]) -> None:
        if not multi_file_dirs or footer_reader.agree(multi_file_dirs, layout):
            paths_by_layout[layout] += multi_file_dirs
        elif len(multi_file_dirs) > 1:
            assign_paths(layout, multi_file_dirs[: len(multi_file_dirs) // 2])
            assign_paths(layout, multi_file_dirs[len(multi_file_dirs) // 2 :])
        else:
            files = [
                f"{multi_file_dirs[0]}/{name}"
                for name in HadoopDirectory(spark, multi_file_dirs[0]).glob(
                    DATA_FILE_GLOB
                )
            ]
            for file, file_layout in zip(files, footer_reader.layouts(files)):
                paths_by_layout[file_layout].append(file)

    for layout, layout_dirs in dirs_by_layout.items():
        paths_by_layout[layout] += [
            directory.first_file for directory in layout_dirs if directory.files == 1
        ]
        assign_paths(
            layout, [directory.path for directory in layout_dirs if directory.files > 1]
        )
    return paths_by_layout


def read_any_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read raw bars, with dividends and splits, from all Parquet files under ``path``.

    Missing columns are null. ``unreadable`` counts a row's values that could not be converted, and
    if there are any, ``original`` holds the stored row as JSON.
    """

    def read_layout(layout: Layout, paths: list[str]) -> DataFrame:
        converted_columns = {
            field.name: layout.converted(field) for field in FULL_RAW_BARS
        }
        unreadable_count = sum(
            (column.isNull() & layout.stored(name)[0].isNotNull()).cast("int")
            for name, column in converted_columns.items()
        )
        df = layout.scan(spark, paths).select(
            *converted_columns.values(),
            unreadable_count.alias("unreadable"),
            F.struct("*").alias("original"),
        )
        return df.withColumn(
            "original", when(col("unreadable") > 0, to_json("original"))
        )

    layout_dfs = [
        read_layout(layout, paths)
        for layout, paths in group_by_layout(
            spark, list_data_directories(spark, path)
        ).items()
        if any(field.name.lower() in _COLUMN_ALIASES for field in layout.fields)
    ]
    return reduce(
        DataFrame.unionByName, layout_dfs, create_empty_dataframe(spark, CONVERTED_BARS)
    )


class _FooterSchemaReader:
    """Reads footer schemas via Spark's Parquet classes in a cloned session with ``nanosAsLong``."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._session = spark._jsparkSession.cloneSession()
        self._session.conf().set("spark.sql.legacy.parquet.nanosAsLong", "true")
        self._known: dict[str, Layout] = {}

    def layouts(self, files: Iterable[str]) -> list[Layout]:
        parquet = self._jvm.org.apache.parquet
        path_class = self._jvm.org.apache.hadoop.fs.Path
        read_footer = parquet.hadoop.ParquetFileReader.readFooter
        skip_row_groups = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        hadoop_conf = self._session.sessionState().newHadoopConf()

        def get_layout(file: str) -> Layout:
            footer = read_footer(hadoop_conf, path_class(file), skip_row_groups)
            parquet_schema = footer.getFileMetaData().getSchema()
            if (cache_key := parquet_schema.toString()) not in self._known:
                self._known[cache_key] = self._describe(parquet_schema)
            return self._known[cache_key]

        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            return list(pool.map(get_layout, files))

    def agree(self, directories: list[str], layout: Layout) -> bool:
        reader = self._session.read().option("mergeSchema", True)
        reader = reader.option("pathGlobFilter", f"*{DATA_SUFFIX}")
        try:
            merged_df = reader.parquet(
                self._jvm.PythonUtils.toSeq(list(map(_escape_glob, directories)))
            )
        except (Py4JJavaError, PySparkException):
            # Errors other than a schema mismatch resurface when the files are read individually.
            return False
        return set(_fields(merged_df.schema())) == set(layout.fields)

    def _describe(self, parquet_schema) -> Layout:
        package = self._jvm.org.apache.spark.sql.execution.datasources.parquet
        converter = package.ParquetToSparkSchemaConverter(
            self._session.sessionState().conf()
        )
        annotations = [
            str(column.getLogicalTypeAnnotation())
            for column in parquet_schema.getFields()
        ]
        logical_types = {
            field: (
                annotation
                if annotation in (_TIMESTAMP_NANOS_NTZ, _TIMESTAMP_NANOS_UTC)
                else field.dataType.simpleString()
            )
            for field, annotation in zip(
                _fields(converter.convert(parquet_schema)), annotations
            )
            if annotation != "UNKNOWN"
        }
        return Layout(tuple(logical_types), tuple(logical_types.values()))


def _fields(jvm_schema) -> list[StructField]:
    schema = StructType.fromJson(json.loads(jvm_schema.json()))
    return [StructField(field.name, field.dataType) for field in schema]


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _convert_column(name: str, value: Column, logical_type: str) -> Column:
    """Apply the conversions that a plain cast would get wrong."""
    if logical_type in (_TIMESTAMP_NANOS_NTZ, _TIMESTAMP_NANOS_UTC):
        micros = call_function("div", value - pmod(value, 1000), lit(1000))
        return (
            micros_to_timestamp_ntz(micros)
            if logical_type == _TIMESTAMP_NANOS_NTZ
            else local_time(timestamp_micros(micros))
        )
    if name not in BRONZE_NAMES or name == "symbol":
        return value
    if logical_type == "timestamp":
        return local_time(value)
    if logical_type == "string":
        return {"bar_time": parse_date, "volume": parse_whole_number}.get(
            name, parse_number
        )(value)
    if name == "volume" and logical_type in ("float", "double"):
        return truncate_to_long(value)
    return value
