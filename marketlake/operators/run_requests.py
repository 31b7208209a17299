"""Validation of job run requests, using the same rules as the entry points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, lit, when

from marketlake.functions.clock import local_date
from marketlake.functions.periods import DEFAULT_PERIOD, PERIODS, calendar_start
from marketlake.settings import DEFAULT_SILVER_MODE, LOOKBACK_DAYS, SILVER_MODES


def with_business_date(requests: DataFrame) -> DataFrame:
    """Add ``as_of``, the exchange-local date on which the request was triggered."""
    return requests.withColumn("as_of", local_date("fired_at"))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's mode or period (``setting``) and read start date (``read_from``).

    For an unknown job or argument, ``accepted`` is false and ``read_from`` is null. ``read_from``
    is also null when the job reads the full history or the start date depends on the feed.
    """
    job = col("job_name")
    setting = col("setting")
    as_of = col("as_of")
    mode = coalesce("job_arg", lit(DEFAULT_SILVER_MODE))
    period = coalesce("job_arg", lit(DEFAULT_PERIOD))
    resolved_setting = (
        when(job.isin("ingest", "refresh"), "daily")
        .when((job == "silver") & mode.isin(*SILVER_MODES), mode)
        .when((job == "backfill") & period.isin(*PERIODS), period)
    )
    read_from = (
        when(job == "ingest", as_of)
        .when(setting == "daily", date_sub(as_of, LOOKBACK_DAYS))
        .otherwise(calendar_start(setting, as_of))
    )
    return (
        with_business_date(requests)
        .withColumn("setting", resolved_setting)
        .select(
            "run_id",
            "as_of",
            setting.isNotNull().alias("accepted"),
            "setting",
            read_from.alias("read_from"),
        )
    )
