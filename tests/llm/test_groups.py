"""Tests for salted groups and connected components against single-task reference results."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from marketlake.llm.components import with_components
from marketlake.llm.groups import SaltedGroups, with_group_totals
from marketlake.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.texts import find_connected_components


@pytest.fixture
def rows(spark, settings):
    """Skewed DataFrame in which one hot key accounts for half of the rows."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return spark.range(8_000, numPartitions=4).withColumn(
        "key", expr("id % 2 * (id % 501)")
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_totals_are_correct_without_partition_skew(rows):
    totals = with_group_totals(rows, "key", "id", least=F.min("id"))
    expected = rows.select(
        "key", "id", F.min("id").over(Window.partitionBy("key")).alias("least")
    )
    assert_same_rows(totals, expected)
    assert max_partition_size(totals) < 2_000


def test_hot_key_ranks_are_consecutive_without_partition_skew(rows):
    groups = SaltedGroups(rows, col("key"), ["id"])
    ranked = groups.numbered(rows, "place", groups.sizes())
    group_ranks = (
        ranked.groupBy("key", "place.rows").agg(collect_list("place.rank")).collect()
    )
    assert all(sorted(ranks) == list(range(size)) for _, size, ranks in group_ranks)
    assert max_partition_size(ranked) < 2_000


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((150, n) for n in range(100, 200)),
        (300, 300),
        (150, 101),
    ]
    nodes = [*range(-20, 20), *range(100, 200), 300, 400]
    components = with_components(
        spark.createDataFrame([(node,) for node in nodes], "id long"),
        spark.createDataFrame(edges, "one long, other long"),
        materialize,
    )
    assert {
        row.id: row.component_id for row in components.collect()
    } == find_connected_components(nodes, edges)
