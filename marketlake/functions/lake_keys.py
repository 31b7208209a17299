"""Build and parse object keys for date-partitioned tables."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    dayofmonth,
    format_string,
    lit,
    month,
    regexp_extract,
    regexp_extract_all,
    year,
)

from marketlake.functions.parsing import parse_date
from marketlake.settings import BRONZE_PREFIX

DATA_SUFFIX = ".parquet"

_DAY_PARTITION_PATTERN = r"year=\d{4}/month=\d{1,2}/day=\d{1,2}"


def padded_partition_path(day: Column | str) -> Column:
    """Format a date as the zero-padded partition path ``year=YYYY/month=MM/day=DD``."""
    return format_string(
        "year=%04d/month=%02d/day=%02d", year(day), month(day), dayofmonth(day)
    )


def bronze_key(day: Column | str) -> Column:
    """Build the canonical object key of a date's bronze file."""
    return concat(
        lit(f"{BRONZE_PREFIX}/"), padded_partition_path(day), lit(f"/data{DATA_SUFFIX}")
    )


def parse_key_date(key: Column | str, prefix: str = "") -> Column:
    """Parse the partition date, zero-padded or not, that directly follows ``prefix`` in a key.

    Returns null for non-matching keys and invalid dates.
    """
    partition_path = regexp_extract(
        key, rf"\A{re.escape(prefix)}({_DAY_PARTITION_PATTERN})/", 1
    )
    return parse_date(
        array_join(regexp_extract_all(partition_path, lit(r"(\d+)")), "-")
    )
