"""Principal component analysis (PCA) of stock returns to extract common factors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pandas_udf, posexplode

from marketlake.operators.vectors import ReturnVectors, unit_vectors
from marketlake.schemas import DATE, DOUBLE, INT, STRING, struct
from marketlake.sources.parquet import create_empty_dataframe

LOADINGS = struct(symbol=STRING, factor=INT, loading=DOUBLE, explained=DOUBLE)
FACTOR_VALUES = struct(date=DATE, factor=INT, value=DOUBLE)


@dataclass(frozen=True)
class Factors:
    """Factor loadings per stock and factor values per date."""

    loadings: DataFrame
    values: DataFrame


def principal_factors(vectors: ReturnVectors, num_factors: int = 3) -> Factors:
    """Compute the leading principal components of the standardised return vectors.

    They are the top eigenvectors of a date-by-date Gram matrix, summed over all stocks on the
    executors. Each component's sign is chosen so that the sum of its loadings is non-negative.
    """
    spark = vectors.rows.sparkSession
    if not vectors.count:
        return Factors(
            create_empty_dataframe(spark, LOADINGS),
            create_empty_dataframe(spark, FACTOR_VALUES),
        )

    gram_matrix, vector_sum = _sum_over_stocks(vectors)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    explained_variance_ratio = (
        np.maximum(eigenvalues[::-1][:num_factors], 0) / vectors.count
    )
    components = eigenvectors[:, ::-1][:, :num_factors]
    components = components * np.where(vector_sum @ components < 0, -1, 1)

    @pandas_udf("array<double>")
    def project(returns: pd.Series) -> pd.Series:
        return pd.Series(list(unit_vectors(returns) @ components))

    projections = posexplode(project("returns")).alias("index", "loading")
    loadings = vectors.rows.select("symbol", projections).select(
        "symbol",
        (col("index") + 1).alias("factor"),
        "loading",
        get(lit(explained_variance_ratio.tolist()), "index").alias("explained"),
    )
    values = [
        {"date": vectors.dates[row], "factor": column + 1, "value": value}
        for (row, column), value in np.ndenumerate(components)
    ]
    return Factors(
        loadings, spark.createDataFrame(pa.Table.from_pylist(values), FACTOR_VALUES)
    )


def _sum_over_stocks(vectors: ReturnVectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors' Gram matrix (sum of outer products) and their element-wise sum."""
    cells = (
        vectors.rows.select("returns")
        .mapInPandas(_partial_sums, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .collect()
    )
    sums = np.array([value for _, value in sorted(cells)]).reshape(
        -1, len(vectors.dates)
    )
    return sums[:-1], sums[-1]


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        normalised = unit_vectors(batch["returns"])
        sums = np.vstack([normalised.T @ normalised, normalised.sum(axis=0)])
        yield pd.DataFrame({"cell": np.arange(sums.size), "value": sums.ravel()})
