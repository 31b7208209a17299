"""Check physical plans for performance problems that small inputs would not reveal."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketlake.analytics.queries import top_movers
from marketlake.operators.feed import history_bars, usable_quotes
from marketlake.operators.indicators import to_silver
from marketlake.operators.queries import clean_bars, rsi_components, unpivot_quotes
from marketlake.operators.revisions import bar_versions
from marketlake.operators.universe import only_listed, with_listing
from marketlake.sources.landing import Landing
from marketlake.sources.scratch import materialize
from tests.builders import april


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_aggregates_before_shuffle_and_uses_no_python_udfs(spark, market_dir):
    plan = get_physical_plan(to_silver(clean_bars(spark, market_dir)))
    assert re.findall("Window|Exchange|partial_max|Python", plan) == [
        "Window",
        "Window",
        "Exchange",
        "Exchange",
        "partial_max",
    ]
    assert "dividends" not in plan


def test_unused_indicators_are_pruned(spark, market_dir):
    plan = get_physical_plan(rsi_components(spark, market_dir))
    assert not re.search("std_20|block_sum|open_price|adj_close", plan)


def test_silver_codegen_methods_stay_below_jit_size_limit(spark, market_dir, settings):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    settings({"spark.sql.adaptive.enabled": False})
    stages = (
        to_silver(clean_bars(spark, market_dir))
        ._jdf.queryExecution()
        .debug()
        .codegenToSeq()
    )
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8_000
    )


def test_responses_are_unpivoted_without_a_shuffle(spark, market_dir):
    assert "Exchange" not in get_physical_plan(unpivot_quotes(spark, market_dir))


def test_top_movers_applies_window_group_limit_before_shuffle(spark, market_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(top_movers(spark, market_dir))
    )


def test_period_filter_is_pushed_down_to_feed_scan(spark, market_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    landing = Landing(spark, market_dir)
    plan = get_physical_plan(
        history_bars(landing.quote_feed, landing.listings, "1mo", april(5))
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(bar_ts.*LessThan\(bar_ts", plan
    )


def test_bar_versions_scans_feed_once(spark, odd_dir):
    plans = []

    def record_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return materialize(df)

    with patch(
        "marketlake.operators.revisions.materialize", record_plan_and_materialize
    ):
        record_plan_and_materialize(
            bar_versions(usable_quotes(Landing(spark, odd_dir).quote_feed))
        )
    assert len(re.findall(r"FileScan parquet \[quote_id", "".join(plans))) == 1
    assert "".join(plans).count("Exchange hash") <= 5


@pytest.mark.parametrize("join", [only_listed, with_listing])
def test_skew_join_splits_hot_key_when_listings_are_not_broadcast(
    spark, settings, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    ids = spark.range(50_000, numPartitions=8)
    quotes = ids.withColumn("symbol", expr("string(if(id % 3 > 0, 0, id))"))
    joined_df = join(quotes, spark.range(100).selectExpr("string(id) AS symbol"))
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
