"""Schema definitions for the landing and lake tables.

Two schemas are used throughout the library. *Raw bars* have ``bar_time``, ``symbol`` and six value
columns, and may be incomplete or duplicated. *Bars* have ``date`` instead of ``bar_time`` and are
unique per symbol and date, so a symbol's row count is bounded by the number of calendar days.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
INT = IntegerType()
LOCAL_TIME = TimestampNTZType()
LONG = LongType()
STRING = StringType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named nullable columns."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PRICES = ("open", "high", "low", "close", "adj_close")
VALUES = (*PRICES, "volume")
BAR_KEY = ["symbol", "date"]

# Column subsets sufficient for most analyses.
CLOSES = ("close", "volume")
ADJUSTED_CLOSES = ("close", "adj_close", "volume")

PRICE_INDICATORS = (
    "sma_20",
    "sma_50",
    "sma_200",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "macd_histogram",
    "rsi_14",
    "bollinger_upper",
    "bollinger_lower",
    "daily_return",
)
INDICATORS = (*PRICE_INDICATORS, "volume_sma_20", "volume_ratio")

# Maps raw bar columns to the provider's column names, which bronze files also use.
PROVIDER_NAMES = {
    "bar_time": "Date",
    "symbol": "Symbol",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# Legacy bronze files also include dividend and split columns.
BRONZE_NAMES = PROVIDER_NAMES | {
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}

# Landing table column names for the unadjusted OHLC prices.
LANDED_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}

BAR_VALUES = struct(**dict.fromkeys(PRICES, DOUBLE), volume=LONG)
RAW_BARS = struct(struct(bar_time=LOCAL_TIME, symbol=STRING), BAR_VALUES)
BARS = struct(struct(date=DATE, symbol=STRING), BAR_VALUES)
BRONZE = struct(**{PROVIDER_NAMES[field.name]: field.dataType for field in RAW_BARS})
FULL_RAW_BARS = struct(RAW_BARS, dividends=DOUBLE, stock_splits=DOUBLE)
FULL_BRONZE = struct(
    **{BRONZE_NAMES[field.name]: field.dataType for field in FULL_RAW_BARS}
)
BAR_VERSIONS = struct(BARS, quote_id=LONG, fetched_at=INSTANT)
CORRECTIONS = struct(BAR_VERSIONS, batch=INT)
SILVER = struct(BARS, **dict.fromkeys(INDICATORS, DOUBLE), year=INT, month=INT, day=INT)

_LANDING_PRICE_FIELDS = struct(**dict.fromkeys(LANDED_NAMES.values(), DOUBLE))
_LANDING_VALUE_FIELDS = struct(_LANDING_PRICE_FIELDS, adj_close=DOUBLE, volume=LONG)

LISTINGS = struct(list_pos=LONG, symbol=STRING)
QUOTE_FEED = struct(
    struct(quote_id=LONG, ticker=STRING, bar_ts=INSTANT),
    _LANDING_VALUE_FIELDS,
    fetched_at=INSTANT,
)
QUOTE_RESPONSES = struct(
    response_id=LONG,
    fetched_at=INSTANT,
    requested=ArrayType(STRING),
    bar_times=ArrayType(INSTANT),
    series=ArrayType(struct(ticker=STRING, field_name=STRING, cells=ArrayType(DOUBLE))),
)
INDEX_BARS = struct(struct(bar_ts=INSTANT), _LANDING_PRICE_FIELDS, volume=LONG)
BRONZE_BARS = struct(
    struct(bar_time=LOCAL_TIME, symbol=STRING),
    _LANDING_VALUE_FIELDS,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)
BRONZE_TEXT = struct(**dict.fromkeys(BRONZE_BARS.names, STRING))
LAKE_OBJECTS = struct(object_key=STRING, size_bytes=LONG, modified_at=INSTANT)
RUN_REQUESTS = struct(run_id=LONG, fired_at=INSTANT, job_name=STRING, job_arg=STRING)
