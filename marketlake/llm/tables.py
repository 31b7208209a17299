"""DataFrame helpers for size-checked broadcasts, deterministic sampling and unique column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

BROADCAST_ROWS = 1_000_000
_UNIFORM_RESOLUTION = 2**53


def broadcast_if_small(df: DataFrame, num_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small.

    Larger tables use a shuffle join. Pass ``num_entries`` if row count does not reflect the size.
    """
    num_entries = df.count() if num_entries is None else num_entries
    return broadcast(df) if num_entries <= BROADCAST_ROWS else df


def uniform_draw(*keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the keys."""
    return (
        pmod(xxhash64(lit("draw"), *keys), lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )


def bounded_sample(df: DataFrame, limit: int, key_col: str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows from across the table."""
    draw = uniform_draw(key_col)
    return (
        df.filter(draw * df.count() < 1.25 * limit)
        .orderBy(draw, *df.columns)
        .limit(limit)
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all non-map columns, for use as a deterministic tiebreaker when ordering rows."""
    escaped_names = [
        name.replace("`", "``") for name, dtype in df.dtypes if "map<" not in dtype
    ]
    return xxhash64(*(f"`{name}`" for name in escaped_names))


def text_or_empty(text_col: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
