"""Builders for small test datasets. All symbols and prices are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.schemas import BARS, BRONZE_BARS
from marketlake.settings import UTC_OFFSET
from marketlake.sources.landing import TABLE_SCHEMAS, with_short_price_names

FIRST_DAY = date(2023, 1, 1)


def april(day: int) -> date:
    return date(2024, 4, day)


def exchange_timestamp(local_time: str) -> datetime:
    """Parse an ISO date or datetime in the exchange's time zone."""
    return datetime.fromisoformat(local_time).replace(tzinfo=timezone(UTC_OFFSET))


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return with_short_price_names(
        spark.createDataFrame(make_arrow_table(rows, schema), schema)
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables to a directory. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_listings(*symbols: str | None) -> list[dict]:
    return [{"list_pos": 10 * n, "symbol": symbol} for n, symbol in enumerate(symbols)]


def make_raw_bar(
    local_time: str | None, symbol: str | None, close: float | None, **overrides
) -> dict:
    bar_time = local_time and datetime.fromisoformat(local_time)
    return {"bar_time": bar_time, "symbol": symbol, "close_price": close, **overrides}


def raw_bars(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, rows, BRONZE_BARS)


def make_quote(
    quote_id: int,
    ticker: str,
    bar_time: str,
    fetch_time: str,
    close: float,
    **overrides,
) -> dict:
    timestamps = {
        "bar_ts": exchange_timestamp(bar_time),
        "fetched_at": exchange_timestamp(fetch_time),
    }
    return {
        "quote_id": quote_id,
        "ticker": ticker,
        "close_price": close,
        **timestamps,
        **overrides,
    }


def make_response(
    response_id: int, fetch_time: str, requested: list, days: list[str], closes: dict
) -> dict:
    """Build a provider response with a ``Close`` column for each ticker in ``closes``."""
    return {
        "response_id": response_id,
        "fetched_at": exchange_timestamp(fetch_time),
        "requested": requested,
        "bar_times": [exchange_timestamp(day) for day in days],
        "series": [
            {"ticker": ticker, "field_name": "Close", "cells": prices}
            for ticker, prices in closes.items()
        ],
    }


def make_daily_bars(
    spark: SparkSession,
    closes: dict[str, Sequence[float]],
    volumes: Sequence | None = None,
) -> DataFrame:
    """Build one bar per calendar day from each symbol's closes, starting at ``FIRST_DAY``."""
    rows = (
        {
            "date": FIRST_DAY + timedelta(days=n),
            "symbol": symbol,
            "close": close,
            "adj_close": close,
            "volume": volumes[n] if volumes else 100,
        }
        for symbol, series in closes.items()
        for n, close in enumerate(series)
    )
    return make_dataframe(spark, rows, BARS)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def list_data_files(table_path: str) -> dict[str, list[str]]:
    """List a table's non-hidden Parquet file names by partition. Every write generates new names."""
    files: dict[str, list[str]] = {}
    for file in sorted(Path(table_path).glob("year=*/**/*.parquet")):
        partition_dir = str(file.parent.relative_to(table_path))
        if "/_" not in partition_dir:
            files.setdefault(partition_dir, []).append(file.name)
    return files
