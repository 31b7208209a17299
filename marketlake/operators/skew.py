"""Skew-tolerant joins, ranks, totals and medians for groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from marketlake.functions.numbers import clamp
from marketlake.sources.scratch import materialize

SALT_BUCKETS = 4096

_COPIES_PER_CHUNK = 100_000
# At this accuracy, the approximate quantile's rank error is at most a tenth of the median margin.
_SKETCH_ACCURACY = 10_000
_MEDIAN_MARGIN = 0.001


def salt(*columns: str) -> Column:
    """Return a deterministic salt that splits a hot key into up to ``SALT_BUCKETS`` keys."""
    return pmod(xxhash64(*columns), lit(SALT_BUCKETS))


def prepare_for_skewed_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it, on its grouping key, to possibly skewed data.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle, so
    the join must not reuse the aggregate's partitioning.
    """
    return aggregated.hint("rebalance")


def with_position(
    df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group as ``position``, and the group size as ``group_total``.

    ``order`` must be unique within a group, and the ``groups`` columns must not be null.
    """
    position = col("offset") + col("row_id") - col("first_row_id") + 1
    partitioned = _range_partition_with_offsets(df, lit(1), order, groups)
    return partitioned.select(*df.columns, position.alias("position"), "group_total")


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of ``weight`` per group; the weighted form of :func:`with_position`."""
    range_window = Window.partitionBy(*groups, "range_id").orderBy("row_id")
    running_total = col("offset") + F.sum(weight).over(range_window)
    partitioned = _range_partition_with_offsets(df, weight, order, groups)
    return partitioned.select(
        *df.columns, running_total.alias(output_col), "group_total"
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add per-``key`` aggregates to every row, salting hot keys by the unique column ``salt_by``.

    Each aggregate is a (function, input column) pair. The function must be able to merge its own
    partial results, as ``min``, ``max`` and ``sum`` can.
    """
    salted = df.withColumn("salt", salt(salt_by))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "salt"]).select(*df.columns, *aggregates)


def exact_medians(df: DataFrame, value_col: str, groups: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group, averaging the middle two values.

    Approximate percentiles give a narrow band guaranteed to contain the median. Clamping values to
    that band preserves the median and leaves few distinct values to sort. The bands are broadcast,
    so ``groups`` must be fixed, low-cardinality labels, not keys that grow with the data.
    """
    percentiles = [0.5 - _MEDIAN_MARGIN, 0.5 + _MEDIAN_MARGIN]
    bands = df.groupBy(*groups).agg(
        percentile_approx(value_col, percentiles, _SKETCH_ACCURACY).alias("band")
    )
    counts = (
        df.join(broadcast(bands), list(groups))
        .groupBy(
            *groups, clamp(value_col, col("band")[0], col("band")[1]).alias("value")
        )
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_running_total(counts, "up_to", col("copies"), ["value"], groups)
    count_below = col("up_to") - col("copies")
    is_middle_value = col("group_total").between(2 * count_below, 2 * col("up_to"))
    return (
        ranked.filter(is_middle_value)
        .groupBy(*groups)
        .agg(avg("value").alias("median"))
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by its ``count_col`` value, splitting large counts across tasks."""
    count = col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "done", explode(sequence(lit(0), count - 1, lit(chunk)))
    )
    copies_in_chunk = least(count - col("done"), lit(chunk)).cast("int")
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy", explode(array_repeat(lit(True), copies_in_chunk)))
        .drop(count_col, "done", "copy")
    )


def _range_partition_with_offsets(
    df: DataFrame, weight: Column, order: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows, adding the group's weight in prior partitions as ``offset``.

    A plain window would send each group through a single task, so only partition subtotals are
    windowed. Range boundaries come from sampling, so the rows are materialized to keep them stable.
    """
    ordered = df.repartitionByRange(*groups, *order).sortWithinPartitions(
        *groups, *order
    )
    id_columns = {
        "range_id": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    partitioned = materialize(ordered.withColumns(id_columns))
    window = Window.partitionBy(*groups)
    offsets = (
        partitioned.groupBy(*groups, "range_id")
        .agg(F.sum(weight).alias("subtotal"), F.min("row_id").alias("first_row_id"))
        .withColumns(
            {
                "offset": F.sum("subtotal").over(window.orderBy("range_id"))
                - col("subtotal"),
                "group_total": F.sum("subtotal").over(window),
            }
        )
    )
    return partitioned.join(offsets, [*groups, "range_id"])
