"""Exact top-k inner-product search over shards, using a ball tree within each shard.

Queries search the shards in rounds, starting with one shard and growing the total eightfold each
round. Results are merged between rounds, and the kth score is passed to the next shards as a lower
bound. They prune with it from the first node and return only the few rows that beat it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from marketlake.llm import ball_tree
from marketlake.llm.groups import hash_bucket
from marketlake.llm.vectors import as_matrix, count_and_dimension, vectors_by_id
from marketlake.sources.scratch import materialize, working_tables

_MIN_SHARDS = 8
_ROUND_GROWTH_FACTOR = 8
_NO_ID = np.iinfo(np.int64).max


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    task_components: int = 4_000_000,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, id and ``score``.

    Scores are exact longs if both sides contain integers, and doubles otherwise. Ties go to the
    smaller id, and a candidate with the query's own id is skipped. Each task holds about
    ``task_components`` vector components per side; neither side is broadcast or collected.

    Null ids, null vectors and vectors with a null or non-finite component are excluded. Duplicate
    ids are resolved by keeping the greatest vector. Shorter vectors are zero-padded, other columns
    are ignored, and the result is empty if either side is empty.
    """
    with working_tables() as store:
        queries, candidates = (
            store(vectors_by_id(df, id_col, vector_col).filter("vector IS NOT NULL"))
            for df in (queries, candidates)
        )
        (num_queries, num_candidates), dims = zip(
            count_and_dimension(queries), count_and_dimension(candidates)
        )
        rows_per_task = max(task_components // max(dims), 1)
        num_shards = max(math.ceil(num_candidates / rows_per_task), _MIN_SHARDS)
        is_integral = _has_integer_elements(queries) and _has_integer_elements(
            candidates
        )
        hit_schema = (
            f"query_id long, id long, score {'long' if is_integral else 'double'}"
        )
        search_shard = _make_shard_search(
            k, max(dims), np.int64 if is_integral else np.float64
        )

        top_hits = queries.sparkSession.createDataFrame(
            [], f"{hit_schema}, rank int"
        ).limit(0)
        shards_searched = 0
        while shards_searched < num_shards:
            shard_offsets = range(
                shards_searched,
                min(max(shards_searched * _ROUND_GROWTH_FACTOR, 1), num_shards),
            )
            num_blocks = max(
                math.ceil(
                    num_queries * len(shard_offsets) / num_shards / rows_per_task
                ),
                1,
            )
            routed_queries = _route_queries_to_shards(
                queries,
                top_hits.filter(col("rank") == k),
                shard_offsets,
                num_shards,
                num_blocks,
            )
            sharded_candidates = candidates.select(
                hash_bucket("id", num_shards).alias("shard"),
                explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"),
                "*",
            )
            cogrouped = routed_queries.groupBy("shard", "block").cogroup(
                sharded_candidates.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(search_shard, hit_schema).unionByName(
                top_hits.drop("rank")
            )
            top_hits, shards_searched = store(_top_k_hits(hits, k)), shard_offsets.stop
        return materialize(
            top_hits.select("query_id", "rank", col("id").alias(id_col), "score")
        )


def _has_integer_elements(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def _route_queries_to_shards(
    queries: DataFrame,
    kth_hits: DataFrame,
    shard_offsets: range,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Replicate each query and its lower bound to the shards at ``shard_offsets`` from its own."""
    lower_bounds = kth_hits.selectExpr(
        "query_id AS id", "score AS floor_score", "id AS floor_id"
    )
    offset = explode(sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1)))
    return (
        queries.join(lower_bounds, "id", "left")
        .withColumn("step", offset)
        .select(
            ((hash_bucket("id", num_shards) + col("step")) % num_shards).alias("shard"),
            hash_bucket(xxhash64("id"), num_blocks).alias("block"),
            *("id", "vector", "floor_score", "floor_id"),
        )
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _make_shard_search(k: int, dim: int, dtype: type):
    min_score = -np.inf if dtype is np.float64 else -np.iinfo(dtype).max

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = query_block["id"].to_numpy()
        floor_ids = query_block["floor_id"].fill_null(_NO_ID).to_numpy()
        floor_scores = query_block["floor_score"].fill_null(min_score).to_numpy()
        results = ball_tree.TopKResults(floor_scores, floor_ids, k)
        if len(query_block) and len(shard):
            points, queries = (
                as_matrix(table["vector"], dim, dtype) for table in (shard, query_block)
            )
            ball_tree.search(
                points, shard["id"].to_numpy(), queries, query_ids, results
            )
        is_hit = (results.ids != floor_ids[:, None]) | (
            results.scores != floor_scores[:, None]
        )
        hit_query_ids = np.repeat(query_ids, is_hit.sum(axis=1))
        return pa.table(
            {
                "query_id": hit_query_ids,
                "id": results.ids[is_hit],
                "score": results.scores[is_hit],
            }
        )

    return search_shard
