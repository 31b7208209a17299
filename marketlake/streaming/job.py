"""Base class for streaming jobs, with helpers for exactly-once micro-batch appends and merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.schemas import LONG, struct
from marketlake.sources.dated_table import DatePartitionedTable
from marketlake.streaming.merging import MergeOnReadTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    Restarting with the same folder resumes from the checkpoint. Jobs with a merge-on-read table
    buffer up to ``fold_every`` micro-batches, then compact them together into the date partitions.
    """

    spark: SparkSession
    folder: str
    fold_every: int = field(default=64, kw_only=True)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all micro-batches written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: StructType, date_column: str = "date"
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, date_column
        )

    def _merging_table(
        self,
        name: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        **options,
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self._table(name, schema), combine, self.fold_every, **options
        )

    def _remember(self, quotes: DataFrame, batch_id: int) -> DataFrame:
        """Store quotes deduplicated by ``quote_id`` and return all rows of the affected partitions.

        ``is_new`` flags quotes first seen in this micro-batch, even when the batch is replayed.
        """
        seen_table = self._table("seen", struct(quotes.schema, increment=LONG))
        partitions = append_if_absent(
            seen_table, quotes.withColumn("increment", lit(batch_id)), "quote_id"
        )
        is_new = col("increment") == batch_id
        return seen_table.read_partitions(partitions).withColumn("is_new", is_new)


def append_if_absent(
    table: DatePartitionedTable, df: DataFrame, *key_columns: str
) -> Collection[date]:
    """Append rows whose key is not yet in the table and return the partitions of all input rows.

    Rows with the same key must be exact duplicates. They then share a partition, so only the
    input's partitions need to be scanned for existing keys.
    """
    partition_sizes = table.sizes(df)
    existing_keys = table.read_partitions(partition_sizes).select(*key_columns)
    new_rows = df.dropDuplicates(list(key_columns)).join(
        existing_keys, list(key_columns), "left_anti"
    )
    if partition_sizes:
        table.append(new_rows.to(table.schema))
    return partition_sizes.keys()
