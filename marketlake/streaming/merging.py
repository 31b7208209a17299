"""Merge-on-read table for streaming results, where each micro-batch writes only a delta."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketlake.functions.clock import is_on_dates
from marketlake.schemas import LONG, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.sources.folder import HadoopDirectory
from marketlake.sources.parquet import create_empty_dataframe, writer

_COMPACTED_PREFIX = "through-"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table merged by an associative, commutative ``combine``, such as latest version or count.

    Each micro-batch is pre-aggregated and written as a delta to a ring buffer of ``slots``
    directories. Reads merge the deltas with the base table, ``settled``. A full buffer is compacted
    into the affected date partitions, by default the dates of its rows. A replayed micro-batch
    overwrites its own slot, so it is never double-counted.
    """

    settled: DatePartitionedTable
    combine: Callable[[DataFrame], DataFrame]
    slots: int
    days_touched: Callable[[DatePartitionedTable, DataFrame], Collection[date]] = (
        DatePartitionedTable.sizes
    )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a delta. Batch IDs start at 0."""
        self.settled.recover()
        if batch_id - self._folded_through() > self.slots:
            self._fold(batch_id - 1)
        delta = self.combine(batch_df.select(self.settled.schema.names)).to(
            self.settled.schema
        )
        batch_metadata = {
            "increment": lit(batch_id).cast("long"),
            "slot": lit(batch_id % self.slots),
        }
        slot_writer = (
            writer(delta.withColumns(batch_metadata))
            .partitionBy("slot")
            .mode("overwrite")
        )
        slot_writer.option("partitionOverwriteMode", "dynamic").save(self._ring)

    def read(self) -> DataFrame:
        """Return the merged rows of all micro-batches. Only dates affected by deltas are shuffled."""
        deltas = self._recent()
        columns = self.settled.schema.names
        if not self.settled.months():
            return self.combine(deltas).select(columns)
        affected_dates = self.days_touched(self.settled, deltas)
        merged = self.combine(
            self.settled.read_partitions(affected_dates).union(deltas)
        ).select(columns)
        return merged.union(
            self.settled.read().filter(
                ~is_on_dates(self.settled.date_column, affected_dates)
            )
        )

    @property
    def _ring(self) -> str:
        return f"{self.settled.path}_recent"

    def _folded_through(self) -> int:
        changes = self.settled.applied_changes(f"{_COMPACTED_PREFIX}*")
        return max(
            (int(change.removeprefix(_COMPACTED_PREFIX)) for change in changes),
            default=-1,
        )

    def _recent(self) -> DataFrame:
        spark = self.settled.spark
        schema = self.settled.schema
        if not HadoopDirectory(spark, self._ring).exists():
            return create_empty_dataframe(spark, schema)
        deltas = spark.read.schema(struct(schema, increment=LONG)).parquet(self._ring)
        return deltas.filter(col("increment") > self._folded_through()).select(
            schema.names
        )

    def _fold(self, last_batch_id: int) -> None:
        deltas = self._recent()
        affected_dates = self.days_touched(self.settled, deltas)
        merged = self.combine(
            self.settled.read_partitions(affected_dates).union(deltas)
        )
        self.settled.rewrite(
            merged, affected_dates, f"{_COMPACTED_PREFIX}{last_batch_id}"
        )
