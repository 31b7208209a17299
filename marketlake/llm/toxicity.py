"""Toxicity scoring based on the likelihood ratio of a toxic to a non-toxic language model.

Spark counts every unigram and bigram in the labelled rows, so the model is a table that grows with
the training data. Only its most frequent features are broadcast; the rest are looked up by a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    inline,
    lit,
    rint,
    shiftright,
)

from marketlake.llm import batches
from marketlake.llm.bigram_tables import (
    WILDCARD_KEY,
    MIN_COUNT,
    STEM_MASK,
    compute_log_ratio_terms,
    bigram_keys,
)
from marketlake.llm.groups import hash_bucket
from marketlake.llm.minhash import MinHash
from marketlake.llm.tables import broadcast_if_small, unique_column_name, text_or_empty
from marketlake.llm.weight_table import text_digest, sum_feature_weights
from marketlake.sources.scratch import Materializer, materialize, working_tables

# Key of the start-of-text token. Its bits look random, like those of a hashed word.
_START_TOKEN_KEY = 0x243F6A8885A308D3
# Truncating words to five letters stems most alphabetic languages (McNamee et al., 2008).
_STEM_LENGTH = 5
# Counts are kept by fold and class, so that each fold can be scored by models trained without it.
_FOLDS = 4
_CLASS_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(_FOLDS) for label in ("ordinary", "toxic")
]
_OUT_OF_FOLD_COLUMNS = [f"without_{fold}" for fold in range(_FOLDS)]
_KEYS_PER_FLUSH = 1_000_000
# The counts are larger than the source texts, so aggregation uses more tasks than reading does.
_SUMMING_TASKS_PER_READER = 2
_BUCKETS_PER_TASK = 8
# Weights are rounded to binary fractions so that sums do not depend on summation order.
_WEIGHT_SCALE = 2**20
# Priors on the calibration slope and intercept keep them finite under perfect separation.
_PRIOR_STDDEVS = np.array([1_000.0, 50.0])
_PLAIN_STEPS, _EM_STEPS = 50, 200
_INITIAL_LABEL_NOISE_RATE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Materialized log-likelihood ratios of words, stems and bigrams, plus the calibration."""

    weights: DataFrame
    prior_words: int
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_share: float = 1e-5,
    prior_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    head_size: int = 200_000,
) -> ToxicityModel:
    """Fit a model on every document labelled 1 (toxic) or 0 (non-toxic) in ``labels``.

    An n-gram can count as evidence for a class once it occurs there twice, regardless of corpus
    size. N-grams with a relative frequency of at least ``min_share`` in a class are broadcast,
    along with the next most frequent up to about ``head_size``; neither setting affects scores.
    Text length is smoothed by adding ``prior_words``, so that a single chance word cannot flag a
    short text. Scores are calibrated on out-of-fold predictions for all training texts.

    Duplicates and near-duplicates, including repeated rows, share a total weight of 1, so that a
    heavily duplicated text cannot bias its class. Null and other labels are ignored, and
    conflicting labels for a document resolve to toxic. Unless both classes have examples, no text
    scores above 0.5.
    """
    label = col(label_col).cast("int")
    valid_labels = labels.filter(label.isin(0, 1)).select(
        col(id_col).alias("id"), label.alias("toxic")
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    with working_tables() as store:
        valid_labels = store(
            valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
        )
        examples = _weighted_examples(
            texts.join(broadcast_if_small(valid_labels), "id"), store
        )
        weights = _compute_weights(examples, min_share, head_size)
        slope, intercept = _calibrate(
            _out_of_fold_evidence(examples, weights, prior_words, store)
        )
    return ToxicityModel(
        weights.drop(*_OUT_OF_FOLD_COLUMNS), prior_words, slope, intercept
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the row's full text.

    Null and empty texts provide no evidence and score at most 0.5. Duplicates get the same score.
    Scores are computed eagerly, so ``docs`` must return the same texts when it is re-evaluated.
    """
    digest_col = unique_column_name(docs, "digest")
    score_col = unique_column_name(docs, "score")
    probability = 1 / (1 + exp(-model.slope * col("whole") - model.intercept))
    with working_tables() as store:
        evidence = _log_likelihood_ratios(
            docs, text_col, model.weights, model.prior_words, store
        )
        scores = evidence.select(
            col("digest").alias(digest_col), probability.alias(score_col)
        )
        scores = broadcast_if_small(materialize(scores))
    scored = docs.withColumn(digest_col, text_digest(text_col)).join(
        scores, digest_col, "left"
    )
    return scored.withColumn("toxicity", col(score_col)).drop(digest_col, score_col)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric words and return each word's text index and key."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    keys, counts = batches.hash_words(normalized, _hash_words)
    return np.repeat(np.arange(len(texts)), counts), keys


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LENGTH)
    stem_hashes, word_hashes = (
        batches.hash_values(values).view(np.int64)
        for values in (stems, encoded.dictionary)
    )
    # Set the lowest bit to distinguish a word's key from its stem's key.
    return (stem_hashes & STEM_MASK | word_hashes & ~STEM_MASK | 1)[
        encoded.indices.to_numpy()
    ]


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's text index, the previous word's key and its own key."""
    text_indices, words = _tokenize(texts)
    return (
        text_indices,
        np.where(
            np.diff(text_indices, prepend=-1) == 0, np.roll(words, 1), _START_TOKEN_KEY
        ),
        words,
    )


def _distinct_bigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Like :func:`_extract_bigrams`, but deduplicated per text so no text can inflate counts."""
    text_indices, previous, words = _extract_bigrams(texts)
    codes = (
        pa.array(bigram_keys(previous, words)).dictionary_encode().indices.to_numpy()
    )
    first_indices = np.unique(text_indices * len(codes) + codes, return_index=True)[1]
    return text_indices[first_indices], previous[first_indices], words[first_indices]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and key of each word's five features, and each text's word count."""
    text_indices, previous, words = _extract_bigrams(texts)
    wildcards = np.full_like(words, WILDCARD_KEY)
    keys = [
        bigram_keys(wildcards, right) for right in (wildcards, words & STEM_MASK, words)
    ]
    keys += [bigram_keys(previous, right) for right in (wildcards, words)]
    lengths = np.bincount(text_indices, minlength=len(texts))
    return np.tile(text_indices, len(keys)), np.concatenate(keys), lengths


def _weighted_examples(labelled_docs: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``text`` with its class-fold index ``part`` and a ``weight`` of 1 / cluster size.

    Texts are clustered by label and minimum four-word shingle, which near-duplicates usually share.
    """
    minhash = MinHash(shingle_words=4)

    def compute_min_shingles(texts: pa.Array) -> pa.Array:
        min_shingles = [shingles[:1].sum() for shingles in minhash.shingle_sets(texts)]
        return pa.array(np.array(min_shingles, np.uint64).view(np.int64))

    class_fold = 2 * hash_bucket("family", _FOLDS) + col("toxic")
    examples = labelled_docs.withColumn(
        "family", batches.map_texts(compute_min_shingles, "text", "long")
    )
    examples = store(examples.select("text", "family", class_fold.alias("part")))
    cluster_sizes = store(
        examples.groupBy("family", "part").count().filter("count > 1")
    )
    weight = ceil(_WEIGHT_SCALE / coalesce("count", lit(1))) / _WEIGHT_SCALE
    joined = examples.join(
        broadcast_if_small(cluster_sizes), ["family", "part"], "left"
    )
    return joined.select(
        "text", col("part").cast("byte"), weight.cast("float").alias("weight")
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count each (``previous``, ``word``) bigram and both of its marginals, by class and fold.

    Tasks pre-aggregate before the shuffle and emit arrays, which are more compact than rows.
    Bigrams below the minimum count are dropped, since the marginals already include them.
    """
    num_tasks = _SUMMING_TASKS_PER_READER * max(examples.rdd.getNumPartitions(), 1)
    num_buckets = _BUCKETS_PER_TASK * num_tasks

    def flush_counts(buffer: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        previous, words, class_folds, weights = map(np.concatenate, zip(*buffer))
        buffer.clear()
        wildcards = np.full_like(words, WILDCARD_KEY)
        for left, right in (
            (previous, words),
            (wildcards, words),
            (previous, wildcards),
        ):
            keys = bigram_keys(left, right)
            group_keys = (
                np.unique(keys, return_inverse=True)[1] * len(_CLASS_FOLD_COLUMNS)
                + class_folds
            )
            _, first_indices, group_indices = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            bucket = (keys[first_indices] >> 1) % num_buckets
            order = bucket.argsort(kind="stable")
            columns = [
                column[first_indices[order]] for column in (left, right, class_folds)
            ]
            columns.append(np.bincount(group_indices, weights).astype(float)[order])
            bucket_ids, sizes = np.unique(bucket, return_counts=True)
            list_arrays = (batches.to_list_array(column, sizes) for column in columns)
            yield pa.record_batch(
                [bucket_ids, *list_arrays], names=["bucket", *column_types]
            )

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches.iter_row_slices(partition, "text"):
            text_indices, *bigrams = _distinct_bigrams(batch["text"])
            buffer.append(
                (
                    *bigrams,
                    *(
                        batch[name].to_numpy()[text_indices]
                        for name in ("part", "weight")
                    ),
                )
            )
            if sum(len(keys) for keys, *_ in buffer) >= _KEYS_PER_FLUSH:
                yield from flush_counts(buffer)
        if buffer:
            yield from flush_counts(buffer)

    column_types = {
        "previous": "long",
        "word": "long",
        "part": "byte",
        "weight": "double",
    }
    schema = ", ".join(
        [
            "bucket long",
            *(f"{name} array<{dtype}>" for name, dtype in column_types.items()),
        ]
    )
    partial_counts = examples.mapInArrow(count_partition, schema).repartition(
        num_tasks, "bucket"
    )
    partial_counts = partial_counts.select("bucket", inline(arrays_zip(*column_types)))
    counts = partial_counts.groupBy("bucket", "previous", "word").agg(
        *(
            expr(f"sum(if(part = {n}, weight, 0))").alias(name)
            for n, name in enumerate(_CLASS_FOLD_COLUMNS)
        )
    )
    max_class_count = greatest(
        *(sum(map(col, _CLASS_FOLD_COLUMNS[label::2])) for label in (0, 1))
    )
    should_keep = (
        (col("previous") == WILDCARD_KEY)
        | (col("word") == WILDCARD_KEY)
        | (max_class_count >= MIN_COUNT)
    )
    return counts.filter(should_keep).drop("bucket")


def _compute_weights(
    examples: DataFrame, min_share: float, head_size: int
) -> DataFrame:
    """Compute each ``key``'s weight in every out-of-fold model and the full model, ``whole``."""
    model_names = [*_OUT_OF_FOLD_COLUMNS, "whole"]
    training_cols = [
        _CLASS_FOLD_COLUMNS[: 2 * fold] + _CLASS_FOLD_COLUMNS[2 * fold + 2 :]
        for fold in range(len(model_names))
    ]
    models = [[cols[::2], cols[1::2]] for cols in training_cols]
    weight_exprs = [
        expr(f"sum(if(model = {n}, term, 0))").alias(name)
        for n, name in enumerate(model_names)
    ]
    with working_tables() as store:
        terms = compute_log_ratio_terms(store(_count_ngrams(examples)), models, store)
        terms = terms.withColumn(
            "term", rint(col("term") * _WEIGHT_SCALE) / _WEIGHT_SCALE
        )
        by_key = terms.filter("term != 0").groupBy("key")
        weights = store(by_key.agg(F.max("share").alias("share"), *weight_exprs))
        share = col("share")
        is_frequent = (share >= min_share) | (
            share > _head_share_threshold(weights, head_size)
        )
        return materialize(
            weights.select("key", is_frequent.alias("frequent"), *model_names)
        )


def _head_share_threshold(weights: DataFrame, head_size: int) -> float:
    """Return a ``share`` exceeded by about ``head_size`` weights, or by all if there are fewer."""
    total = weights.count()
    if total <= head_size:
        return -1.0
    return weights.approxQuantile(
        "share", [1 - head_size / total], head_size / total / 10
    )[0]


def _log_likelihood_ratios(
    docs: DataFrame,
    text_col: str,
    weights: DataFrame,
    prior_words: int,
    store: Materializer,
) -> DataFrame:
    """Return each distinct text's ``digest`` and per-word log-likelihood ratio under each model."""
    sums = sum_feature_weights(docs, text_col, _extract_features, weights, store)
    smoothed_length = greatest(col("length") + prior_words, lit(1))
    model_names = sums.drop("digest", "length").columns
    return sums.select(
        "digest", *((col(name) / smoothed_length).alias(name) for name in model_names)
    )


def _out_of_fold_evidence(
    examples: DataFrame, weights: DataFrame, prior_words: int, store: Materializer
) -> DataFrame:
    """Return each distinct example's out-of-fold ``evidence``, ``toxic`` label and ``count``."""
    evidence = _log_likelihood_ratios(
        examples, "text", weights.drop("whole"), prior_words, store
    )
    example_counts = examples.groupBy(
        text_digest("text").alias("digest"), "part"
    ).count()
    held_out_evidence = get(array(*_OUT_OF_FOLD_COLUMNS), shiftright("part", 1))
    return example_counts.join(evidence, "digest").select(
        held_out_evidence.alias("evidence"), (col("part") % 2).alias("toxic"), "count"
    )


def _calibrate(scored_examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression to the evidence histogram and return its slope and intercept.

    A few mislabelled examples would flatten the curve for all others, so expectation maximization
    estimates a label noise rate for each class. The slope is clamped to at least 1, so that texts
    are still ranked by evidence when there are few examples.
    """
    bins = (
        scored_examples.groupBy(F.round("evidence", 3).alias("evidence"), "toxic")
        .sum("count")
        .toArrow()
    )
    bins = bins.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    evidence, labels, counts = (column.to_numpy() for column in bins.columns)

    inputs = np.stack([evidence, np.ones(len(evidence))], axis=1)
    coefs = np.zeros(2)
    prior_precision = np.diag(_PRIOR_STDDEVS**-2)
    one_hot = np.stack([1 - labels, labels], axis=1)
    posterior = one_hot
    noise_rates = np.full(2, _INITIAL_LABEL_NOISE_RATE)
    for step in range(_PLAIN_STEPS + _EM_STEPS):
        predicted = _logistic(inputs @ coefs)
        if step >= _PLAIN_STEPS:
            posterior = np.stack([1 - predicted, predicted], axis=1) * np.abs(
                one_hot - noise_rates
            )
            posterior /= posterior.sum(axis=1, keepdims=True)
            noise_rates = (counts @ (posterior * (1 - one_hot)) + 0.5) / (
                counts @ posterior + 1
            )
        gradient = (
            inputs.T @ (counts * (predicted - posterior[:, 1]))
            + prior_precision @ coefs
        )
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + prior_precision
        coefs -= np.linalg.solve(hessian, gradient)
    return max(float(coefs[0]), 1.0), min(float(coefs[1]), 0.0)
