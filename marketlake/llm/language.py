"""Nearest-centroid language identification with several centroids per language.

Each text is encoded as a unit TF-IDF vector over its hashed character n-grams. Spherical k-means
fits a few centroids per language, so one language can cover dissimilar styles or scripts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from marketlake.llm import batches
from marketlake.llm.tables import text_or_empty, uniform_draw, with_struct_fields
from marketlake.llm.vectors import as_matrix

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = regex.compile(r"\p{L}")
_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+ ?")
_CLUSTERING_STEPS = 8
# Clusters with too few texts would overfit.
_TEXTS_PER_CENTROID = 20


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted model. Each column of ``centroids`` has a language and a rejection radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def classify(self, text: str) -> dict:
        """Classify a text and return the fields that :func:`with_language` adds."""
        if not self.languages or not _LETTER_PATTERN.search(text):
            return {
                "language": UNDETERMINED,
                "nearest_language": UNDETERMINED,
                "similarity": 0.0,
            }
        features, weights = _compute_tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(features, axis=0)
        best_index = similarities.argmax()
        nearest = self.languages[best_index]
        similarity = min(float(similarities[best_index]), 1.0)
        predicted = (
            nearest if 1 - similarity <= self.radii[best_index] else UNDETERMINED
        )
        return {
            "language": predicted,
            "nearest_language": nearest,
            "similarity": similarity,
        }


def fit_languages(
    labelled_docs: DataFrame,
    max_centroids: int = 4,
    sample_size: int = 1_000,
    rejection_margin: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageCentroids:
    """Fit up to ``max_centroids`` centroids for each of at most ``MAX_LANGUAGES`` languages.

    Document frequencies use all rows, and centroids use at most ``sample_size`` rows per language.
    ``rejection_margin`` interpolates each language's radius between its texts' median cosine
    distance and 1. Rows with a null language or no letters are ignored.
    """
    texts = labelled_docs.select(
        uniform_draw(id_col, text_col).alias("draw"),
        col(language_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    ).filter(col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern))
    doc_counts = texts.groupBy("language").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")

    spark = labelled_docs.sparkSession
    idf = _compute_idf(texts, sum(doc_counts["count"].to_pylist()))
    sample = texts.join(broadcast(spark.createDataFrame(doc_counts)), "language")
    sample = sample.filter(col("draw") * col("count") < sample_size)

    def vectorize(batch: pa.Array) -> pa.Array:
        features, weights = zip(
            *(_compute_tfidf_vector(text, idf) for text in batch.to_pylist())
        )
        return batches.to_struct_array(
            features=pa.array(features), weights=pa.array(weights)
        )

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        centroids, similarities = _spherical_k_means(
            vectors.sort_by("draw")[:sample_size], max_centroids
        )
        radius = 1 - (1 - rejection_margin) * float(np.median(similarities))
        return pa.table(
            {
                "language": pa.repeat(vectors["language"][0], len(centroids)),
                "centroid": batches.matrix_to_list_array(centroids),
                "radius": pa.repeat(radius, len(centroids)),
            }
        )

    vector = batches.map_texts(
        vectorize, "text", "features array<int>, weights array<float>"
    )
    fitted = (
        with_struct_fields(sample, vector)
        .drop("text")
        .groupBy("language")
        .applyInArrow(
            fit_centroids, "language string, centroid array<float>, radius double"
        )
        .toArrow()
        .sort_by("language")
    )
    matrix = np.ascontiguousarray(
        as_matrix(fitted["centroid"], NUM_FEATURES, np.float32).T
    )
    languages = fitted["language"].to_pylist()
    radii = fitted["radius"].to_numpy()
    return LanguageCentroids(idf, matrix, languages, radii)


def with_language(
    docs: DataFrame, model: LanguageCentroids, text_col: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, its cosine ``similarity``, and ``language``.

    ``language`` is the nearest language, or ``und`` if the text is outside its radius. Both are
    ``und``, with similarity 0, if the text is null or has no letters, or the model is empty.
    Ties go to the language that sorts first. Texts of any length and duplicate rows are all scored.
    """
    broadcast_model = batches.WorkerCachedBroadcast(docs.sparkSession, model)
    fields = {
        "language": pa.string(),
        "nearest_language": pa.string(),
        "similarity": pa.float64(),
    }

    def classify(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.get().classify, texts.to_pylist()), pa.struct(fields)
        )

    result_type = "language string, nearest_language string, similarity double"
    return with_struct_fields(docs, batches.map_texts(classify, text_col, result_type))


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram features and their counts, treating non-word characters as a space."""
    codes = batches.code_points(_NON_WORD_PATTERN.sub(" ", f" {text} ").lower())
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + codes[length:]) * _HASH_MULTIPLIER)
    features = np.concatenate(hashes) >> (32 - FEATURE_BITS)
    return np.unique(features.view(np.int32), return_counts=True)


def _compute_tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature. Each task emits at most one count per feature."""

    def count_doc_freqs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in record_batches:
            for text in batch[0]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["texts"].to_numpy(), NUM_FEATURES
    )
    return 1 + np.log((1 + num_docs) / (1 + frequencies), dtype=np.float32)


def _spherical_k_means(
    vectors: pa.Table, max_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster shuffled sparse unit vectors.

    Return the unit centroids and each vector's cosine similarity to its assigned centroid.
    """
    feature_lists = vectors["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()
    assignments = np.arange(len(vectors)) % np.clip(
        len(vectors) // _TEXTS_PER_CENTROID, 1, max_centroids
    )
    for _ in range(_CLUSTERING_STEPS):
        sums = np.bincount(
            assignments[row_indices] * NUM_FEATURES + features,
            weights,
            max_centroids * NUM_FEATURES,
        )
        sums = sums.reshape(max_centroids, NUM_FEATURES)[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = np.stack(
            [
                np.bincount(row_indices, weights * centroid[features])
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)
    return centroids, similarities.max(axis=0)
