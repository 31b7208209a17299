"""Import bronze data written by other tools, with row counts for reconciliation."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from marketlake.plans.unify import read_sources
from marketlake.schemas import FULL_BRONZE, INT, STRING, struct
from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.lake import Lake, from_bronze_names, to_bronze_names
from marketlake.sources.parquet import replace_table
from marketlake.sources.scratch import materialized

log = logging.getLogger(__name__)

IMPORTED = struct(FULL_BRONZE, origin=STRING, unreadable=INT, original=STRING)

_UNDATED_PATH = "bronze/undated"


@dataclass(frozen=True)
class ImportReport:
    """Row counts for one origin. ``damaged`` counts rows with an unparseable value."""

    origin: str
    read: int = 0
    stored: int = 0
    set_aside: int = 0
    damaged: int = 0


def import_files(lake: Lake, sources: Mapping[str, str]) -> list[ImportReport]:
    """Import Parquet files of any layout into bronze, including dividends and splits.

    ``sources`` maps each origin name to a flat export or legacy lake, which is never modified. No
    rows are dropped or cleaned. Unparseable values become null, and the row keeps the raw text in
    ``original``. Rows without a date are quarantined under ``bronze/undated``.

    In each affected date partition, the import replaces rows from its own origins and keeps all
    others. This makes it idempotent, even when rerun after an interruption.
    """
    bronze = lake.bronze.with_columns(IMPORTED)
    has_date = col("Date").isNotNull()
    bronze.recover()
    with materialized(to_bronze_names(read_sources(lake.spark, sources))) as df:
        counts = df.groupBy("origin").agg(
            count("*"), count_if(has_date), count_if(~has_date), count("original")
        )
        reports = {row.origin: ImportReport(*row) for row in counts.collect()}
        other_origin = col("origin").isNull() | ~col("origin").isin(*sources)
        bronze.rewrite(
            bronze.read_partitions(bronze.sizes(df))
            .filter(other_origin)
            .unionByName(df)
        )
        for origin in sources:
            undated = df.filter(~has_date & (col("origin") == origin))
            replace_table(
                undated, f"{lake.root}/{_UNDATED_PATH}/from-{quote(origin, safe='')}"
            )
    ordered_reports = [reports.get(origin, ImportReport(origin)) for origin in sources]
    log.info("%s", ordered_reports)
    return ordered_reports


def read_imported_rows(lake: Lake) -> DataFrame:
    """Read all imported rows as raw bars, with ``route`` set to ``stored`` or ``undated``."""
    stored = lake.bronze.with_columns(IMPORTED).read().filter(col("origin").isNotNull())
    undated_dir = HadoopDirectory(lake.spark, f"{lake.root}/{_UNDATED_PATH}")
    paths = [f"{undated_dir.path}/{name}" for name in undated_dir.glob("from-*")]
    undated = (
        lake.spark.read.schema(IMPORTED)
        .parquet(*paths)
        .withColumn("route", lit("undated"))
    )
    return from_bronze_names(
        stored.withColumn("route", lit("stored")).unionByName(undated)
    )
