"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from marketlake.llm.groups import with_group_totals
from marketlake.sources.scratch import Materializer


def with_components(
    nodes: DataFrame, raw_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``component_id``, the minimum reachable ``id``, and ``kept``, true for that minimum node.

    ``raw_edges`` has two id columns and may contain duplicates, reversed edges and self-loops.
    Each iteration is materialized, and the iteration count is logarithmic in the longest path.
    """
    src, dst = raw_edges.columns
    edges = raw_edges.select(
        greatest(src, dst).alias("id"), least(src, dst).alias("parent")
    )
    edges = materialize(edges.filter(col("id") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    component = coalesce("parent", "id")
    return (
        nodes.join(edges, "id", "left")
        .withColumns({"component_id": component, "kept": component == col("id")})
        .drop("parent")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, parent, parent, id) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    return not degrees.filter("degree > 1 AND least < node").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", least=F.min("neighbour")
    )
    return neighbours.filter("neighbour > node").select(
        col("neighbour").alias("id"), least("node", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_totals(edges, "id", "parent", least=F.min("parent"))
    child_id = when(col("parent") == col("least"), col("id")).otherwise(col("parent"))
    return smaller_neighbours.select(
        child_id.alias("id"), col("least").alias("parent")
    ).distinct()
