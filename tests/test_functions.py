"""Edge-case tests for the column functions."""

import math
from datetime import date, datetime, timezone

from pyspark.sql.functions import col

from marketlake.functions import clock, parsing
from marketlake.functions.lake_keys import parse_key_date
from marketlake.functions.numbers import truncate_to_long
from marketlake.functions.periods import calendar_start
from marketlake.functions.tickers import ticker_to_symbol
from marketlake.schemas import DOUBLE, INSTANT, STRING, struct
from tests.builders import make_dataframe


def evaluate(spark, data_type, inputs, expression) -> list:
    df = make_dataframe(spark, ({"x": x} for x in inputs), struct(x=data_type))
    return [result for (result,) in df.select(expression).collect()]


def assert_maps(spark, data_type, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, data_type, cases, expression), strict=True))
        == cases
    )


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_local_date_rolls_over_at_1830_utc(spark):
    cases = {
        utc_timestamp("2024-01-01 18:29:59.999999"): date(2024, 1, 1),
        utc_timestamp("2024-01-01 18:30:00"): date(2024, 1, 2),
        utc_timestamp("1969-12-31 18:29:59.5"): date(1969, 12, 31),
        None: None,
    }
    assert_maps(spark, INSTANT, clock.local_date("x"), cases)


def test_local_time_ignores_dst_overlap_in_session_time_zone(spark):
    cases = {
        utc_timestamp("2023-11-05 05:30"): datetime(2023, 11, 5, 11),
        utc_timestamp("2023-11-05 06:30"): datetime(2023, 11, 5, 12),
    }
    assert_maps(spark, INSTANT, clock.local_time("x"), cases)


def test_parse_date_handles_valid_and_malformed_strings(spark):
    # The malformed values in this test and the next two are synthetic.
    valid_cases = {
        " 2019-2-3 ": date(2019, 2, 3),
        "2019-02-03T23:59:00-08:00": date(2019, 2, 3),
        "2019-02": date(2019, 2, 1),
        "2019": date(2019, 1, 1),
    }
    malformed_inputs = [
        "2019-02-30",
        "03/02/2019",
        "20190203",
        "+2019-02-03",
        "2019-02-03x",
        "NaT",
        "",
    ]
    assert_maps(
        spark,
        STRING,
        parsing.parse_date(col("x")),
        valid_cases | dict.fromkeys(malformed_inputs),
    )


def test_parse_number_handles_valid_and_malformed_strings(spark):
    cases = {" 1.5 ": 1.5, "-2E2": -200.0, ".5": 0.5, "-Infinity": -math.inf}
    cases |= dict.fromkeys(["1,000.5", "₹5", "5d", "0x1p3", "n/a", ""])
    assert_maps(spark, STRING, parsing.parse_number(col("x")), cases)


def test_parse_whole_number_preserves_integer_precision(spark):
    cases = {"12.9": 12, "-12.9": -12, "1.5e3": 1500, "1e-999999999": 0}
    cases |= {"9007199254740993.5": 2**53 + 1, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1e999999999", "NaN", "1,000"])
    assert_maps(spark, STRING, parsing.parse_whole_number(col("x")), cases)


def test_truncate_to_long_handles_fractions_overflow_and_nan(spark):
    cases = {12.9: 12, -0.9: 0, -(2.0**63): -(2**63), 2.0**63: None, math.nan: None}
    assert_maps(spark, DOUBLE, truncate_to_long(col("x")), cases)


def test_ticker_to_symbol_requires_exact_suffix(spark):
    cases = {
        "A.NS": "A",
        "A.NS.NS": "A.NS",
        ".NS": "",
        "A.ns": None,
        "A.NS ": None,
        "A": None,
    }
    assert_maps(spark, STRING, ticker_to_symbol("x"), cases)


def test_parse_key_date_requires_valid_partition_path(spark):
    cases = {
        "a/year=2024/month=4/day=05/x/y.parquet": date(2024, 4, 5),
        "a/year=2023/month=02/day=29/y.parquet": None,
        "a/year=２０２４/month=04/day=05/y.parquet": None,
        "a/year=2024/month=04/day=005/y.parquet": None,
        "a/b/year=2024/month=04/day=05/y.parquet": None,
    }
    assert_maps(spark, STRING, parse_key_date("x", "a/"), cases)


def test_calendar_start_clamps_to_month_end(spark):
    cases = {
        "1mo": date(2024, 2, 29),
        "6mo": date(2023, 9, 30),
        "ytd": date(2024, 1, 1),
    }
    cases |= dict.fromkeys(["5d", "max"])
    assert_maps(spark, STRING, calendar_start(col("x"), date(2024, 3, 31)), cases)
