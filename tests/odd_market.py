"""A small market dataset with data quality issues. All data, even corrupted text, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from marketlake.schemas import LANDED_NAMES, PROVIDER_NAMES, VALUES
from tests.builders import april, exchange_timestamp, make_listings

SYMBOLS = ["AAA", "aaa", "AAA ", "B&B", "C.NS", "", "Émile", "\U0001d538", "Ａ"]
PRICE_COLUMNS = [*LANDED_NAMES.values(), "adj_close"]
HOLIDAY = april(2)

_OLD_DAYS = [date(2019, 4, 4), date(2019, 4, 5), date(2023, 3, 12), date(2023, 4, 6)]
_LOOKBACK_BOUNDARY_DAYS = [date(2023, 9, 15) + timedelta(days=n) for n in range(4)] + [
    date(2023, 12, 31)
]
_RECENT_DAYS = [april(9) - timedelta(days=n) for n in range(64)]
DAYS = sorted(
    _OLD_DAYS
    + _LOOKBACK_BOUNDARY_DAYS
    + [day for day in _RECENT_DAYS if day.weekday() < 5]
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every landing table, keyed by table name."""
    rng = random.Random(11)
    return {
        "listings": make_listings(
            "AAA", None, "B&B", "", "AAA", "C.NS", "NEVER", "Ａ", "b&b\xa0"
        ),
        "bronze_bars": _make_bronze_bars(rng),
        "bronze_text": _make_bronze_text(rng),
        "quote_feed": _make_quote_feed(rng),
        "quote_responses": [_make_quote_response(rng, n) for n in range(120)],
        "index_bars": _make_index_bars(rng),
        "lake_objects": _make_lake_objects(rng),
        "run_requests": _make_run_requests(rng),
    }


def _random_price(rng: random.Random) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([None, math.nan, 0.0, -1.0, 9_000.0])
    return rng.randrange(360, 440) / 4


def _random_bar_values(rng: random.Random) -> dict:
    volume = rng.choice([None, 0, -1, 5_000_000_000, *range(100, 2_100, 100)])
    return {name: _random_price(rng) for name in PRICE_COLUMNS} | {"volume": volume}


def _inject_faults(
    rng: random.Random, rows: list[dict], *nullable_columns: str
) -> list[dict]:
    for column in nullable_columns:
        for row in rng.sample(rows, 8):
            row[column] = None
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_bronze_bars(rng: random.Random) -> list[dict]:
    rows = [
        {
            "bar_time": datetime.combine(
                day, rng.choice([time(0), time(9, 15), time(23, 59)])
            ),
            "symbol": symbol,
            "dividends": rng.choice([None, 0.0, 0.0, 1.5, math.nan]),
            "stock_splits": rng.choice([None, 2.0, -1.0, math.inf] + [0.0] * 30),
            **_random_bar_values(rng),
            **({"close_price": 50.0} if symbol == "aaa" and day.month == 3 else {}),
        }
        for day in DAYS
        for symbol in SYMBOLS
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 2, 4]))
        if day.day != 13
    ]
    return _inject_faults(rng, rows, "bar_time", "symbol")


def _make_bronze_text(rng: random.Random) -> list[dict]:
    dates = [
        "2019-04-05",
        " 2019-4-4 ",
        "2019-04-05T09:15:00",
        "2019-04-03 00:00:00+05:30",
        "2019",
    ]
    dates += ["2019-02", "2019-02-30", "05/04/2019", "NaT", "Date", "", None]
    numbers = [
        "10.5",
        " 11 ",
        "1.5e3",
        "-2.9",
        ".5",
        "7.",
        "NaN",
        "Infinity",
        "1,000",
        "₹9",
        "5d",
    ]
    numbers += ["9223372036854775807", "9223372036854775808", "n/a", "", None]
    return [
        {"bar_time": rng.choice(dates), "symbol": rng.choice([*SYMBOLS, None])}
        | {name: rng.choice(numbers) for name in (*PRICE_COLUMNS, "volume")}
        for _ in range(300)
    ]


def _make_quote_feed(rng: random.Random) -> list[dict]:
    events = []
    for day in DAYS:
        midnight = exchange_timestamp(str(day))
        for ticker in [f"{symbol}.NS" for symbol in SYMBOLS] + ["AAA", "AAA.ns"]:
            for hours in rng.choices(
                [-1, 20, 20, 20, 24, 140, 141, 900], k=rng.randrange(4)
            ):
                events.append((ticker, midnight, midnight + timedelta(hours=hours)))
        for minutes in rng.choices(range(555, 930, 5), k=14):
            polled_at = midnight + timedelta(minutes=minutes)
            events.append(
                (
                    "AAA.NS",
                    polled_at,
                    polled_at + timedelta(seconds=rng.choice([0, 1, 2])),
                )
            )
    rng.shuffle(events)
    rows = [
        {"quote_id": n, "ticker": ticker, "bar_ts": bar_ts, "fetched_at": fetched_at}
        | _random_bar_values(rng)
        | rng.choice([{}, {"close_price": 100.0, "volume": None}])
        for n, (ticker, bar_ts, fetched_at) in enumerate(events)
    ]
    return _inject_faults(rng, rows, "ticker", "bar_ts")


def _make_quote_response(rng: random.Random, response_id: int) -> dict:
    tickers = [f"{symbol}.NS" for symbol in SYMBOLS] + [None]
    fields = [PROVIDER_NAMES[value] for value in VALUES] + ["Dividends", "close", None]
    midnight = exchange_timestamp(str(april(rng.randint(1, 8))))
    requested = rng.choices(tickers, k=rng.choice([0, 1, 1, 4]))
    series = [
        {
            "ticker": ticker,
            "field_name": field,
            "cells": rng.choice(
                [None] + [[_random_price(rng) for _ in range(n)] for n in range(1, 6)]
            ),
        }
        for ticker in ([None] if len(requested) == 1 else rng.sample(tickers, 4))
        for field in rng.choices(fields, k=12)
    ]
    bar_times = [midnight - timedelta(days=1), midnight, None]
    return {
        "response_id": response_id,
        "fetched_at": midnight + timedelta(hours=rng.choice([0, 20, 20, 24])),
        "requested": requested,
        "bar_times": rng.choice([None, []] + [bar_times] * 12),
        "series": rng.choice([None, [], [None]] + [[*series, None]] * 12),
    }


def _make_index_bars(rng: random.Random) -> list[dict]:
    return [
        {
            "bar_ts": exchange_timestamp(str(day)) + timedelta(hours=hours),
            **_random_bar_values(rng),
        }
        for day in DAYS
        for hours in rng.choice([[0], [0, 0], [0, 14]])
        if day != HOLIDAY
    ]


def _make_lake_objects(rng: random.Random) -> list[dict]:
    partition_paths = [
        f"year=2024/month={m}/day={d}"
        for m in ("04", "4")
        for d in ("01", "2", "5", "31")
    ]
    partition_paths += [
        "year=2024",
        "year=2024/month=Apr/day=05",
        "tmp/year=2024/month=04/day=05",
    ]
    filenames = [
        "data.parquet",
        "retry/a.parquet",
        "DATA.PARQUET",
        "_SUCCESS",
        "data.parquet.tmp",
    ]
    return [
        {
            "object_key": f"{layer}/{partition_path}/{filename}",
            "size_bytes": rng.randrange(3),
            "modified_at": exchange_timestamp("2024-04-09")
            + timedelta(hours=rng.randrange(3)),
        }
        for layer in ("bronze/stocks", "silver/stocks", "bronze/stocks_old")
        for partition_path in partition_paths
        for filename in rng.sample(filenames, 2)
    ]


def _make_run_requests(rng: random.Random) -> list[dict]:
    times = [
        "2019-01-01",
        "2024-03-31 23:59:59",
        "2024-02-29",
        "2024-04-02",
        "2024-04-05 20:30",
    ]
    jobs = ["refresh", "ingest", "silver", "backfill", "Silver", "", None]
    arguments = [
        None,
        "daily",
        "backfill",
        "1d",
        "1mo",
        "1y",
        "10y",
        "ytd",
        "max",
        "5Y",
        " 5y",
    ]
    pairs = [(job, argument) for job in jobs for argument in arguments]
    return [
        {
            "run_id": n,
            "fired_at": exchange_timestamp(rng.choice(times)),
            "job_name": job,
            "job_arg": argument,
        }
        for n, (job, argument) in enumerate(pairs * 3)
    ]
