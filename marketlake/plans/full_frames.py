"""An incremental daily silver job that produces the same values as a backfill.

Instead of using a calendar lookback, it checkpoints each symbol's window frame: its last 200 bars,
regardless of age. Checkpoints hold one row per symbol and alternate between two directories, so
after an interrupted write the job can resume from the previous checkpoint.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.types import ArrayType

from marketlake.functions.clock import today
from marketlake.operators.changes import upsert
from marketlake.operators.cleaning import clean
from marketlake.operators.feed import latest_versions
from marketlake.operators.indicators import (
    FRAME_COLUMNS,
    LONGEST_FRAME,
    indicators_from_frame,
    latest_with_frame,
    select_silver_columns,
)
from marketlake.plans.corrections import last_batch, with_corrections
from marketlake.plans.silver import SilverReport
from marketlake.schemas import BARS, CLOSES, STRING, struct
from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import replace_table

log = logging.getLogger(__name__)

_FRAME_TYPE = ArrayType(struct(**{name: BARS[name].dataType for name in FRAME_COLUMNS}))
_CHECKPOINT_SCHEMA = struct(symbol=STRING, frame=_FRAME_TYPE)
_CHECKPOINT_MARKER = "_frames"
_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True, order=True)
class _Checkpoint:
    """Checkpoint metadata: the last bronze date and the last correction batch it includes."""

    generation: int
    through: date
    corrections: int = 0

    @property
    def slot(self) -> str:
        return f"slot={self.generation % 2}"


def extend_silver(lake: Lake, as_of: date | None = None) -> SilverReport:
    """Write one day of silver from the checkpointed frames and unprocessed bronze partitions.

    Only the first run, or a run for a date before the checkpoint, scans all of bronze. The latest
    day can be rerun, and nothing is written for a day without bars.
    """
    as_of = as_of or today()
    lake.bronze.recover()
    checkpoint = _latest_checkpoint(lake)
    if checkpoint is None or checkpoint.through > as_of:
        rebuild_frames(lake, as_of - _ONE_DAY)
        checkpoint = _latest_checkpoint(lake)

    start_date = min(checkpoint.through + _ONE_DAY, as_of)
    raw_bars = lake.raw_bars(start_date, as_of)
    is_pending = (col("date") >= start_date) | (col("batch") > checkpoint.corrections)
    corrections = lake.corrections.read(last=as_of).filter(
        is_pending & (col("date") <= as_of)
    )
    row_counts = lake.silver.sizes(raw_bars)
    if as_of in row_counts or not corrections.filter(col("date") == as_of).isEmpty():
        bars = upsert(clean(raw_bars), latest_versions(corrections))
        state = lake.spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
            f"{_checkpoint_folder(lake).path}/{checkpoint.slot}"
        )
        with _staged_checkpoint(
            lake, _update_frames(state, bars, start_date), as_of
        ) as frames:
            rows = indicators_from_frame(frames.filter(col("date") == as_of))
            lake.silver.replace(select_silver_columns(rows))

    report = SilverReport(as_of, sum(row_counts.values()))
    log.info("%s", report)
    return report


def rebuild_frames(lake: Lake, through: date, bronze: DataFrame | None = None) -> None:
    """Rebuild the frames from the full history. Run this after changing past bronze partitions.

    Raw bars are read from the lake's bronze layer unless a ``bronze`` DataFrame is given.
    Recorded corrections do not require a rebuild: the next run applies them.
    """
    lake.bronze.recover()
    raw_bars = lake.raw_bars(last=through) if bronze is None else bronze
    bars = with_corrections(clean(raw_bars, CLOSES), lake).filter(
        col("date") <= through
    )
    with _staged_checkpoint(lake, latest_with_frame(bars), through):
        log.info("rebuilt the frames through %s", through)


def _update_frames(state: DataFrame, bars: DataFrame, start_date: date) -> DataFrame:
    """Merge ``bars`` into each symbol's frame, and return it with the symbol's latest input bar.

    ``bars`` replaces all frame entries from ``start_date`` on; earlier bars are upserted by date.
    """

    def should_retain(bar: Column) -> Column:
        is_replaced = coalesce(array_contains("frame.date", bar["date"]), lit(False))
        return (bar["date"] < start_date) & ~is_replaced

    joined = latest_with_frame(bars).join(
        state.toDF("symbol", "carried"), "symbol", "full"
    )
    frame = flatten(array_compact(array("frame", F.filter("carried", should_retain))))
    return joined.withColumn("frame", sort_array(frame, asc=False)).drop("carried")


def _checkpoint_folder(lake: Lake) -> HadoopDirectory:
    return HadoopDirectory(lake.spark, f"{lake.root}/silver/frames")


def _latest_checkpoint(lake: Lake) -> _Checkpoint | None:
    folder = _checkpoint_folder(lake)
    markers = [
        folder.read_text(name).split()
        for name in folder.glob(f"slot=*/{_CHECKPOINT_MARKER}")
    ]
    checkpoints = (
        _Checkpoint(int(generation), date.fromisoformat(day), *map(int, rest))
        for generation, day, *rest in markers
    )
    return max(checkpoints, default=None)


@contextmanager
def _staged_checkpoint(
    lake: Lake, framed: DataFrame, through: date
) -> Iterator[DataFrame]:
    """Stage frames in the inactive slot and commit them only if the ``with`` block succeeds."""
    latest = _latest_checkpoint(lake)
    folder = _checkpoint_folder(lake)
    staged = _Checkpoint(
        latest.generation + 1 if latest else 0, through, last_batch(lake)
    )
    trimmed = framed.withColumn("frame", F.slice("frame", 1, LONGEST_FRAME))
    yield replace_table(trimmed, f"{folder.path}/{staged.slot}")
    folder.write_text(
        f"{staged.slot}/{_CHECKPOINT_MARKER}", " ".join(map(str, astuple(staged)))
    )
