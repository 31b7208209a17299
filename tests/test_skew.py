"""Tests for skew-handling operators against their single-task equivalents."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    median,
    row_number,
    spark_partition_id,
)

from marketlake.definitions import build_sql_definition
from marketlake.operators import skew
from marketlake.operators.feed import usable_quotes
from marketlake.operators.revisions import bar_versions
from marketlake.sources.landing import Landing
from tests.builders import exchange_timestamp, make_quote, values, write_tables
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def rows(spark, settings):
    """Return skewed groups of 1 to 30,000 rows, in which a third of the values are identical."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    return spark.range(1, 60_001, numPartitions=5).selectExpr(
        "id",
        "CAST(log2(id) AS INT) AS label",
        "CAST(if(id % 3 = 0, 7, hash(id) % 1000 + 60 * label) AS DOUBLE) AS x",
    )


def test_positions_are_consecutive_across_range_partitions(rows):
    window = Window.partitionBy("label")
    expected_df = rows.withColumns(
        {
            "position": row_number().over(window.orderBy("x", "id")).cast("long"),
            "group_total": count("*").over(window),
        }
    )
    assert_same_rows(skew.with_position(rows, ["x", "id"], ["label"]), expected_df)


def test_salted_aggregates_match_window_aggregates(rows):
    window = Window.partitionBy("x")
    assert_same_rows(
        skew.with_group_aggregates(
            rows, "x", "id", low=(F.min, col("id")), n=(F.sum, lit(1))
        ),
        rows.withColumns(
            {"low": F.min("id").over(window), "n": count("*").over(window)}
        ),
    )


@pytest.mark.parametrize("value", ["x", "CAST(hash(id) AS DOUBLE)"])
def test_medians_are_exact(rows, value):
    rows = rows.withColumn("x", expr(value))
    expected_df = rows.groupBy("label").agg(median("x").alias("median"))
    assert_same_rows(skew.exact_medians(rows, "x", ["label"]), expected_df)


def test_repeat_rows_distributes_large_counts_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    counts_df = spark.sql(
        "VALUES ('none', 0L), ('one', 1L), ('many', 1001L) AS t(name, copies)"
    )
    repeated_df = skew.repeat_rows(counts_df, "copies", chunk=100)
    assert values(repeated_df.groupBy("name").count(), "name", "count") == [
        ("many", 1001),
        ("one", 1),
    ]
    assert (
        repeated_df.filter("name = 'many'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_hot_key_bar_versions_are_merged_across_minute_buckets(spark, tmp_path):
    closes = [1.0] * 30 + [2.0, 1.0, 1.0, 3.0] * 20 + [4.0] * 40 + [1.0]
    quotes = [
        make_quote(n, "AAA.NS", "2024-04-05", "2024-04-05", close)
        | {
            "fetched_at": exchange_timestamp("2024-04-05 09:15")
            + timedelta(seconds=10 * (n - n // 7))
        }
        for n, close in enumerate(closes)
    ]
    landing_dir = write_tables(tmp_path, quote_feed=quotes)
    versions_df = bar_versions(usable_quotes(Landing(spark, landing_dir).quote_feed))
    assert_same_rows(
        versions_df, run_sql(build_sql_definition("bar_revision_history"), landing_dir)
    )
