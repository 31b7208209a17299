"""Blockwise pairwise comparison of the stocks in a bucket, without creating a row per pair.

Each bucket is hash-partitioned into blocks of bounded size, and each pair of blocks forms one
*tile*. Spark distributes the tiles across the cluster. Each tile is evaluated with a single matrix
multiplication, and only the required results are emitted as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Tiles are compute-heavy for their size, so set the partition count by cores rather than bytes.
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class Tile:
    """A pair of blocks, each sorted by symbol. ``diagonal`` is true if both are the same block."""

    left: pd.DataFrame
    right: pd.DataFrame
    diagonal: bool


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[Tile], pd.DataFrame],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` to every tile. Requires ``symbol``, ``bucket`` and ``bucket_size``."""

    def process_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        pdf = pdf.sort_values("symbol")
        left = pdf[pdf["block"] == low]
        right = pdf[pdf["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame()
        return compare(Tile(left, right, diagonal=low == high))

    num_blocks = ceil(col("bucket_size") / block_size)
    keys = ("bucket", "low", "high")
    return (
        members.where(col("bucket_size") > 1)
        .withColumn("block", pmod(xxhash64("symbol"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(
            _TASKS_PER_CORE * members.sparkSession.sparkContext.defaultParallelism,
            *keys,
        )
        .groupBy(*keys)
        .applyInPandas(process_tile, schema)
    )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``func`` to every pair of ``left`` and ``right`` blocks with the same ``key``.

    Right blocks are passed sorted by symbol. ``key`` must have low cardinality, because the block
    counts per key are broadcast.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / block_size).alias(f"{block_col}s"))

    counts = broadcast(
        count_blocks(left, "guest_block").join(count_blocks(right, "host_block"), key)
    )
    tile_key = (key, "guest_block", "host_block")
    num_partitions = (
        _TASKS_PER_CORE * right.sparkSession.sparkContext.defaultParallelism
    )

    def group_by_tile(df: DataFrame, block_col: str, other_col: str) -> GroupedData:
        return (
            df.join(counts, key)
            .withColumn(block_col, pmod(xxhash64("symbol"), col(f"{block_col}s")))
            .withColumn(other_col, explode(sequence(lit(0), col(f"{other_col}s") - 1)))
            .select(
                *(col(name).alias(name) for name in (*df.columns, block_col, other_col))
            )
            .repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
        )

    def process_tile(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return pd.DataFrame()
        return func(left_pdf, right_pdf.sort_values("symbol"))

    tiles = group_by_tile(left, *tile_key[1:]).cogroup(
        group_by_tile(right, *reversed(tile_key[1:]))
    )
    return tiles.applyInPandas(process_tile, schema)
