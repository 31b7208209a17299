"""The symbol universe: list order, request batches and per-batch coverage.

The list grows with the market, so no join here forces a broadcast. Spark broadcasts it while it is
small; beyond that, AQE splits the skewed partitions of a hot ticker. AQE cannot do so if the join
feeds a grouping by symbol, so callers aggregate first and join to the list afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    struct,
)

from marketlake.functions.tickers import symbol_to_ticker
from marketlake.operators.skew import prepare_for_skewed_join, with_position


def list_entries(listings: DataFrame) -> DataFrame:
    """Return each non-null ``symbol`` with its 1-based ``position`` in source order.

    Duplicate and empty symbols are kept.
    """
    entries = with_position(listings.filter(col("symbol").isNotNull()), ["list_pos"])
    return entries.select("position", "symbol")


def list_preview(listings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` entries, with row number ``n`` and the ``total`` entry count."""
    entries = listings.filter(col("symbol").isNotNull())
    head = entries.orderBy("list_pos").limit(limit)
    return head.select(
        expr("row_number() OVER (ORDER BY list_pos)").alias("n"),
        "symbol",
        entries.agg(count("*")).scalar().alias("total"),
    )


def distinct_listed_symbols(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in the list."""
    return listings.select("symbol").dropna().distinct()


def only_listed(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep only the rows whose ``symbol`` is listed."""
    return rows.join(listings.select("symbol"), "symbol", "left_semi").select(
        rows.columns
    )


def with_listing(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag for each row's ``symbol``."""
    symbols = listings.select("symbol", lit(True).alias("is_listed")).distinct()
    return rows.join(prepare_for_skewed_join(symbols), "symbol", "left").fillna(
        {"is_listed": False}
    )


def batch_number(batch_size: Column | int) -> Column:
    """Return the 1-based request batch number of a list entry."""
    return (floor((col("position") - 1) / batch_size) + 1).alias("batch")


def request_batches(entries: DataFrame, batch_sizes: Sequence[int]) -> DataFrame:
    """Build provider requests per batch size, with space-separated ``tickers`` in list order."""
    exploded = entries.withColumn("batch_size", explode(lit(list(batch_sizes))))
    members = sort_array(
        collect_list(struct("position", symbol_to_ticker("symbol").alias("name")))
    )
    return exploded.groupBy("batch_size", batch_number(col("batch_size"))).agg(
        count("*").cast("int").alias("symbols"),
        array_join(members["name"], " ").alias("tickers"),
    )


def batch_members(entries: DataFrame, batch_size: int) -> DataFrame:
    """Return each batch's distinct symbols, with their occurrence count as ``entries``."""
    return entries.groupBy(batch_number(batch_size), "symbol").agg(
        count("*").alias("entries")
    )


def coverage_by_batch(
    entries: DataFrame, loaded: DataFrame, batch_size: int
) -> DataFrame:
    """Count the ``requested``, ``returned`` and ``failed`` symbols in each batch.

    A symbol counts as returned if it has any row in ``loaded``, even one without values. Duplicate
    entries within a batch count as failed.
    """
    returned = loaded.select("symbol").distinct().withColumn("was_returned", lit(True))
    return (
        batch_members(entries, batch_size)
        .join(returned, "symbol", "left")
        .groupBy("batch")
        .agg(
            F.sum("entries").cast("int").alias("requested"),
            count("was_returned").cast("int").alias("returned"),
        )
        .withColumn("failed", col("requested") - col("returned"))
    )
