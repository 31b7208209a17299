"""Clean bronze data and quarantine rejected rows so that none are silently dropped."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketlake.operators.cleaning import (
    filter_complete_rows,
    deduplicate_bars,
    has_close,
)
from marketlake.operators.skew import repeat_rows
from marketlake.schemas import RAW_BARS
from marketlake.sources.parquet import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """Rejected row counts by reason, and both output tables as read back from storage."""

    counts: dict[str, int]
    clean: DataFrame = field(repr=False)
    rejected: DataFrame = field(repr=False)


def quarantine(raw_bars: DataFrame, folder: str) -> QuarantineResult:
    """Split raw bars into the ``clean`` and ``rejected`` tables in ``folder``, overwriting both.

    A rejected row's ``reason`` is the first of ``no_date``, ``no_symbol``, ``no_close`` and
    ``duplicate`` that applies. A clean bar keeps the ``bar_time`` of its source row.
    """
    complete = filter_complete_rows(raw_bars)
    clean = replace_table(deduplicate_bars(complete, "bar_time"), f"{folder}/clean")
    removed = _incomplete_rows(raw_bars).unionByName(_duplicate_rows(complete, clean))
    rejected = replace_table(removed, f"{folder}/rejected")
    result = QuarantineResult(
        dict(rejected.groupBy("reason").count().collect()), clean, rejected
    )
    log.info("%s", result)
    return result


def _incomplete_rows(raw_bars: DataFrame) -> DataFrame:
    reason = (
        when(col("bar_time").isNull(), "no_date")
        .when(col("symbol").isNull(), "no_symbol")
        .when(~has_close(), "no_close")
    )
    return raw_bars.filter(reason.isNotNull()).select(
        *RAW_BARS.names, reason.alias("reason")
    )


def _duplicate_rows(complete: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return dropped duplicates. Avoids ``exceptAll``, which emits a row's copies in one task."""
    added = complete.select(*RAW_BARS.names, lit(1).alias("copies"))
    subtracted = deduplicated.select(*RAW_BARS.names, lit(-1).alias("copies"))
    counts = (
        added.unionByName(subtracted)
        .groupBy(RAW_BARS.names)
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(counts, "copies").withColumn("reason", lit("duplicate"))
