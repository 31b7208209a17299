"""Change detection and upserts between incoming and stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from marketlake.operators.cleaning import PRECEDENCE, filter_complete_rows
from marketlake.schemas import BAR_KEY, BARS, VALUES


def changed_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or changed incoming bars, with an ``action`` of inserted or updated.

    The comparison with ``stored`` is null-safe, and NaN equals NaN.
    """
    values = struct(*VALUES)
    stored_values = stored.select(*BAR_KEY, values.alias("before"))
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    return (
        incoming.join(stored_values, BAR_KEY, "left")
        .filter(~values.eqNullSafe(col("before")))
        .select(*BARS.names, action.alias("action"))
    )


def greater_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming bars that are new or rank above the stored bar by ``PRECEDENCE``."""
    values = struct(*PRECEDENCE)
    stored_values = stored.select(*BAR_KEY, values.alias("before"))
    takes_precedence = col("before").isNull() | (values > col("before"))
    return (
        incoming.join(stored_values, BAR_KEY, "left")
        .filter(takes_precedence)
        .select(BARS.names)
    )


def find_missing_bars(raw_bars: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming bars whose symbol and date match no raw bar with a close."""
    return incoming.join(
        filter_complete_rows(raw_bars).select(BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, keeping the stored columns.

    An incoming bar replaces the whole matching row, even where its values are null.
    """
    unmatched = stored.join(incoming.select(BAR_KEY), BAR_KEY, "left_anti")
    return incoming.select(stored.columns).unionByName(unmatched)
