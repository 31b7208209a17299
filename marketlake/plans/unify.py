"""Merge bronze files with legacy and current layouts into one deduplicated table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlake.operators.cleaning import filter_complete_rows, deduplicate_bars
from marketlake.sources.layouts import read_any_layout
from marketlake.sources.parquet import replace_table


def read_sources(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Union raw bars from sources of any layout, recording each source's name in ``origin``."""
    source_dfs = [
        read_any_layout(spark, path).withColumn("origin", lit(origin))
        for origin, path in sources.items()
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def unify_layouts(
    spark: SparkSession, sources: Mapping[str, str], target_path: str
) -> DataFrame:
    """Clean and merge the sources into one table at ``target_path``, and return it.

    The usual deduplication order applies across sources; ties go to the source that sorts last.
    """
    raw_bars = filter_complete_rows(read_sources(spark, sources))
    return replace_table(deduplicate_bars(raw_bars, "origin"), target_path)
