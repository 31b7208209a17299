"""Corpus tables and the settings that the built-in jobs use to process them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull

from marketlake.llm.toxicity import ToxicityModel, fit_toxicity
from marketlake.operators.skew import with_position

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7
SURROGATE_KEY_SETTING = "spark.marketlake.surrogate.secret"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# This key is public, so it is only suitable for trial runs.
_DEFAULT_SURROGATE_KEY = "marketlake-trial-key"


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key for surrogates from the session config, or a public default."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch. The setting
    is not restored, because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4MB")


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    numbered = with_position(sources, ["unnamed", "source"])
    return numbered.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


@dataclass(frozen=True)
class Corpus:
    """A directory containing one ``<table>.parquet`` file or directory per table.

    Creating an instance applies :func:`limit_arrow_batch_size` to the session.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_arrow_batch_size(self.spark)

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.spark.read.parquet(f"{self.folder}/documents.parquet")

    @property
    def labels(self) -> DataFrame:
        """The labels table: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents."""
        return self.spark.read.parquet(f"{self.folder}/labels.parquet")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id`` and ``embedding``, an array of floats."""
        return self.spark.read.parquet(f"{self.folder}/embeddings.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Fit a toxicity model on the labelled documents, excluding the holdout set."""
        return fit_toxicity(
            self.documents.filter(~held_out()), self.labels.filter(~held_out())
        )
