"""Parsers for dates and numbers stored as strings. Malformed input returns null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

# Spark's casts also accept signed years, hexadecimal floats and suffixes as in "5d", so input is
# first validated against the formats expected in a price file.
_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*\z"
_NUMBER_PATTERN = r"\A\s*([+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*\z"


def parse_date(text: Column) -> Column:
    """Parse a leading year-month-day date, ignoring any trailing time or offset.

    A missing month or day defaults to 1.
    """
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning null if it is NaN or overflows a long.

    Fractions and exponents are cast via decimal, since a double loses precision beyond 2**53.
    """
    magnitude = F.abs(parse_number(text))
    truncated = text.try_cast("decimal(38, 18)").try_cast("long")
    return coalesce(
        text.try_cast("long"), when(magnitude < 1, 0).when(magnitude < 1e19, truncated)
    )
