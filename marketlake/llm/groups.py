"""Group operations for heavily skewed keys. No single task processes an entire large group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from marketlake.llm.tables import content_hash, unique_column_name
from marketlake.sources.scratch import materialize

_MASK_BITS = 64
_RANK_SALTS = 1024


def hash_bucket(key: Column | str, num_buckets: Column | int) -> Column:
    """Hash a key into one of ``num_buckets`` roughly equal buckets, numbered from 0."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key`` but without the skew.

    Partial aggregation runs before the shuffle. Each group also records its rows' salts in a
    bitmask and is joined back once per salt. Groups that fail ``having`` are dropped.
    """
    salted = rows.withColumn("salt", hash_bucket(salt_by, _MASK_BITS))
    groups = salted.groupBy(key).agg(
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    all_salts = explode(sequence(lit(0), lit(_MASK_BITS - 1)))
    groups = groups.withColumn("salt", all_salts).filter(bit_get("salts", "salt") == 1)
    return salted.join(groups, [key, "salt"]).drop("salt", "salts")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join on a salted key, replicating ``lookup`` rows once per salt that their key uses."""
    salted = rows.withColumn("salt", hash_bucket(salt_by, _MASK_BITS))
    salt_masks = salted.groupBy(key).agg(
        bit_or(expr("shiftleft(1L, salt)")).alias("salts")
    )
    salts = expr(f"filter(sequence(0, {_MASK_BITS - 1}), n -> bit_get(salts, n) = 1)")
    lookup = (
        lookup.join(salt_masks, key).withColumn("salt", explode(salts)).drop("salts")
    )
    # Force a sort-merge join, as the planner could broadcast based on the pre-replication size.
    return salted.join(lookup.hint("merge"), [key, "salt"]).drop("salt")


def replicate_to_tiles(rows: DataFrame, block: Column, num_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its block with blocks 0 to ``num_blocks`` - 1.

    A tile is keyed by its ``low`` and ``high`` block. Rows of the low block form its ``probe`` side
    and rows of the high block its ``target`` side. On diagonal tiles, rows are on both sides.
    """
    replicated = rows.withColumn(
        "partner", explode(sequence(lit(0), num_blocks.cast("int") - 1))
    )
    other_block = col("partner")
    return replicated.withColumns(
        {
            "low": least(block, other_block),
            "high": greatest(block, other_block),
            "probe": block <= other_block,
            "target": block >= other_block,
        }
    ).drop("partner")


class SaltedGroups:
    """Counts and ranks the rows of each group using salted partitions that are sorted separately.

    The ``order`` columns identify rows within a group. Their hash determines the salt, so the
    ranking is pseudorandom but deterministic. Null is treated as a regular key.
    """

    def __init__(self, rows: DataFrame, key: Column, order: Sequence[str]):
        salt = hash_bucket(struct(*order), _RANK_SALTS)
        salted_key = struct(key.alias("key"), salt.alias("salt"))
        self._parts = materialize(rows.groupBy(salted_key.alias("part")).count())
        # Cast to the exact materialized type so that the join can reuse the window's partitioning.
        self._order, self._part = order, salted_key.cast(
            self._parts.schema["part"].dataType
        )

    def sizes(self) -> DataFrame:
        """Return each ``key`` with its row count as ``rows``."""
        return self._parts.groupBy(col("part.key").alias("key")).agg(
            F.sum("count").alias("rows")
        )

    def numbered(
        self, rows: DataFrame, output_col: str, lookup: DataFrame | None = None
    ) -> DataFrame:
        """Add a struct of zero-based ``rank`` and per-key ``lookup`` fields to the counted rows."""
        offset_window = Window.partitionBy("key").orderBy("part.salt")
        offsets = self._parts.withColumn("key", col("part.key")).withColumn(
            "rank", F.sum("count").over(offset_window) - col("count")
        )
        if lookup is not None:
            offsets = offsets.join(lookup, "key")
        partition_col = unique_column_name(rows, "part")
        row_num_col = unique_column_name(rows, "place")
        fields = offsets.drop("part", "key", "count").columns
        offsets = offsets.select(
            col("part").alias(partition_col), struct(*fields).alias(output_col)
        )

        row_window = Window.partitionBy(partition_col).orderBy(
            *self._order, content_hash(rows)
        )
        indexed = rows.withColumn(partition_col, self._part).withColumn(
            row_num_col, row_number().over(row_window)
        )
        rank_struct = col(output_col).withField(
            "rank", col(output_col)["rank"] + col(row_num_col) - 1
        )
        return (
            indexed.join(offsets, partition_col)
            .withColumn(output_col, rank_struct)
            .drop(partition_col, row_num_col)
        )
