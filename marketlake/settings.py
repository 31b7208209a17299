"""Shared settings for the exchange, the price provider and the lake."""

from datetime import date, timedelta

# The exchange time zone, Asia/Kolkata, has had this fixed offset (no DST) since 1945.
UTC_OFFSET = timedelta(hours=5, minutes=30)
SESSIONS_PER_YEAR = 252

# A provider ticker is the symbol plus this suffix. Batch sizes are in tickers per request.
TICKER_SUFFIX = ".NS"
DAILY_BATCH_SIZE = 100
BACKFILL_BATCH_SIZE = 50

# Paths of the bronze, silver and corrections tables, relative to the lake root.
BRONZE_PREFIX = "bronze/stocks"
SILVER_PREFIX = "silver/stocks"
CORRECTIONS_PREFIX = "corrections/stocks"

# A daily silver run reads this many calendar days of bronze; a backfill rebuilds everything.
LOOKBACK_DAYS = 200
SILVER_MODES = ("daily", "backfill")
DEFAULT_SILVER_MODE = "daily"

# Default business date for the predefined queries.
AS_OF = date(2024, 4, 5)
