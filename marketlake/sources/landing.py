"""Input tables in the landing zone: provider downloads and lake exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.sources.lake import Lake, from_bronze_names
from marketlake.sources.listing import list_parquet_files

TABLE_SCHEMAS = {
    "listings": schemas.LISTINGS,
    "quote_feed": schemas.QUOTE_FEED,
    "quote_responses": schemas.QUOTE_RESPONSES,
    "index_bars": schemas.INDEX_BARS,
    "bronze_bars": schemas.BRONZE_BARS,
    "bronze_text": schemas.BRONZE_TEXT,
    "lake_objects": schemas.LAKE_OBJECTS,
    "run_requests": schemas.RUN_REQUESTS,
}


def with_short_price_names(df: DataFrame) -> DataFrame:
    """Rename ``open_price`` to ``open``, and likewise for high, low and close."""
    return df.withColumnsRenamed(
        {long: short for short, long in schemas.LANDED_NAMES.items()}
    )


@dataclass(frozen=True)
class Landing:
    """A landing zone with one ``<table>.parquet`` file or directory per input table.

    If ``lake`` is set, bronze and the inventory are read from it instead of the landed exports.
    """

    spark: SparkSession
    folder: str | None
    lake: Lake | None = None

    @classmethod
    def of(cls, spark: SparkSession, tables: "Tables") -> "Landing":
        """Return ``tables`` if it is already a ``Landing``, otherwise create one from the path."""
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        if self.folder is None:
            raise ValueError(f"reading {table} needs a landing folder")
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        return with_short_price_names(df)

    @property
    def listings(self) -> DataFrame:
        """The exchange's symbol list; ``list_pos`` gives its order."""
        return self.read("listings")

    @property
    def quote_feed(self) -> DataFrame:
        """All bars delivered by the provider, including revisions and redeliveries."""
        return self.read("quote_feed")

    @property
    def quote_responses(self) -> DataFrame:
        """The provider's five-day responses to the daily loads, in wide format."""
        return self.read("quote_responses")

    @property
    def index_bars(self) -> DataFrame:
        """Market index bars, whose dates define the trading calendar."""
        return self.read("index_bars")

    @property
    def bronze_bars(self) -> DataFrame:
        """The bronze layer as one flat table of raw bars, with dividends and splits."""
        if self.lake:
            return from_bronze_names(
                self.lake.bronze.with_columns(schemas.FULL_BRONZE).read()
            )
        return self.read("bronze_bars")

    @property
    def bronze_text(self) -> DataFrame:
        """The oldest bronze rows, in which every column is a string."""
        return self.read("bronze_text")

    @property
    def lake_objects(self) -> DataFrame:
        """An inventory of the lake's object store."""
        if self.lake:
            return list_parquet_files(self.spark, self.lake.root)
        return self.read("lake_objects")

    @property
    def run_requests(self) -> DataFrame:
        """Scheduled and manual requests to start a job."""
        return self.read("run_requests")


# Input to a predefined query: a landing directory path, or a Landing with an optional lake.
Tables = str | Landing
