"""DataFrame implementation of the :class:`~marketlake.llm.kneser_ney.ClassBigrams` models.

A word's log-probability ratio (toxic over non-toxic) is decomposed into additive terms: a bias term
and one each for the stem, the word, the previous word and the bigram. Most terms are zero, since
non-discriminative n-grams are equally likely in both classes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from marketlake.llm.groups import salted_join
from marketlake.llm.kneser_ney import DISCOUNT, MIN_RATE_RATIO, SIGNIFICANCE_THRESHOLD
from marketlake.sources.scratch import Materializer

# Matches any word in either position of a bigram.
WILDCARD_KEY = 0
# These bits of a word's key come from its stem, and the others from the whole word.
STEM_MASK = -1 << 24
# N-grams below this count in both classes are pruned; their full count goes to the lower order.
MIN_COUNT = 2


def bigram_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine pairs of word keys into bigram keys matching :func:`compute_log_ratio_terms`."""
    return (previous << 17 | previous >> 47 & (1 << 17) - 1) ^ words


def compute_log_ratio_terms(
    counts: DataFrame, models: list[list[list[str]]], materialize: Materializer
) -> DataFrame:
    """Return the log-ratio ``term`` and maximum per-class ``share`` by ``model`` and ``key``.

    ``counts`` has one row per ``previous`` and ``word``, one of which may be ``WILDCARD_KEY``. Each
    model lists the columns to sum for its non-toxic counts, then those for its toxic counts.
    """
    selected_bigrams = materialize(_select_discriminative_bigrams(counts, models))
    words = _compute_continuation_counts(counts, selected_bigrams, models, materialize)
    unigrams, model_totals = _unigrams(words, materialize)

    backoffs = selected_bigrams.groupBy(
        "model", "previous", "context_0", "context_1"
    ).agg(
        *_aliased_per_class_exprs(
            "backoff", "1 - coalesce(try_divide(sum(kept_#), context_#), 0)"
        )
    )
    bigrams = (
        selected_bigrams.join(
            backoffs.drop("context_0", "context_1"), ["model", "previous"]
        )
        .join(
            unigrams.select("model", "word", "unigram_0", "unigram_1"),
            ["model", "word"],
        )
        .select(
            "*",
            *_aliased_per_class_exprs(
                "gain", "try_divide(kept_#, context_# * backoff_# * unigram_#)"
            ),
        )
    )

    def select_terms(
        df: DataFrame, previous: str, word: str, factor: str, count: str
    ) -> DataFrame:
        key = (
            f"(shiftleft({previous}, 17) | shiftrightunsigned({previous}, 47)) ^ {word}"
        )
        non_toxic, toxic = _per_class_exprs(factor)
        return df.select(
            "model",
            F.expr(key).alias("key"),
            log(toxic / non_toxic).alias("term"),
            greatest(
                *_per_class_exprs(f"try_divide({count}, total_#)"), lit(0.0)
            ).alias("share"),
        )

    backoffs, bigrams = (
        df.join(broadcast(model_totals), "model") for df in (backoffs, bigrams)
    )
    stems = unigrams.dropDuplicates(["model", "stem"])
    wildcard = f"{WILDCARD_KEY}L"
    return (
        select_terms(model_totals, wildcard, wildcard, "freed_#", "total_#")
        .union(
            select_terms(stems, wildcard, "stem", "unseen_# / freed_#", "stem_count_#")
        )
        .union(
            select_terms(unigrams, wildcard, "word", "unigram_# / unseen_#", "count_#")
        )
        .union(select_terms(backoffs, "previous", wildcard, "backoff_#", "context_#"))
        .union(
            select_terms(
                bigrams, "previous", "word", "1 + coalesce(gain_#, 0)", "count_#"
            )
        )
    )


def _per_class_exprs(template: str) -> list[Column]:
    """Expand a SQL template per class, replacing ``#`` with 0 (non-toxic) and 1 (toxic)."""
    return [F.expr(template.replace("#", label)) for label in "01"]


def _aliased_per_class_exprs(name: str, template: str) -> list[Column]:
    return [
        expr.alias(f"{name}_{label}")
        for label, expr in enumerate(_per_class_exprs(template))
    ]


def _explode_by_model(models: list[list[list[str]]], **prefixes: str) -> Column:
    """Explode into one row per model, with per-class sums of the columns under each prefix."""

    def build_sums_sql(classes: list[list[str]]) -> str:
        return ", ".join(
            f"{' + '.join(prefix + column for column in columns)} AS {name}_{label}"
            for name, prefix in prefixes.items()
            for label, columns in enumerate(classes)
        )

    structs = (
        f"struct({index} AS model, {build_sums_sql(model)})"
        for index, model in enumerate(models)
    )
    return inline(array(*map(F.expr, structs)))


def _with_discounted_counts(
    df: DataFrame, name: str, count: str, exposure: str
) -> DataFrame:
    """Add per-class discounted counts for discriminative rows, and zeros for all other rows."""
    conditions = []
    for label, other in ("01", "10"):
        odds = {
            label: f"{MIN_RATE_RATIO} * {exposure}_{label}",
            other: f"{exposure}_{other}",
        }
        total = f"({count}_0 + {count}_1)"
        expected = {
            k: f"{total} * try_divide({odds[k]}, {odds['0']} + {odds['1']})"
            for k in odds
        }
        statistic = " + ".join(
            f"coalesce({count}_{k} * ln(try_divide({count}_{k}, {expected[k]})), 0)"
            for k in odds
        )
        conditions.append(
            f"{count}_{label} > {expected[label]} AND 2 * ({statistic}) >= {SIGNIFICANCE_THRESHOLD}D"
        )
    is_discriminative = F.expr(
        f"greatest({count}_0, {count}_1) >= {MIN_COUNT} AND ({' OR '.join(conditions)})"
    )
    discounted = _aliased_per_class_exprs(
        name, f"if(telling, greatest({count}_# - {DISCOUNT}D, 0), 0)"
    )
    return (
        df.withColumn("telling", is_discriminative)
        .select("*", *discounted)
        .drop("telling")
    )


def _select_discriminative_bigrams(
    counts: DataFrame, models: list[list[list[str]]]
) -> DataFrame:
    """Return discriminative bigrams with their raw, ``context`` and discounted (``kept``) counts."""
    counts_struct = struct(*counts.drop("previous", "word").columns)
    contexts = counts.filter(col("word") == WILDCARD_KEY).select(
        "previous", counts_struct.alias("context")
    )
    bigrams = counts.filter(
        (col("previous") != WILDCARD_KEY) & (col("word") != WILDCARD_KEY)
    )
    bigrams = salted_join(bigrams, contexts, "previous", "word").select(
        "previous", "word", _explode_by_model(models, count="", context="context.")
    )
    return _with_discounted_counts(bigrams, "kept", "count", "context").filter(
        "kept_0 + kept_1 > 0"
    )


def _compute_continuation_counts(
    counts: DataFrame,
    bigrams: DataFrame,
    models: list[list[list[str]]],
    materialize: Materializer,
) -> DataFrame:
    """Return each word's continuation ``count``, discounted count (``kept``) and class ``total``."""
    bigram_totals = bigrams.groupBy("model", "word").agg(
        *_aliased_per_class_exprs("taken", "sum(kept_#)")
    )
    words = counts.filter(col("previous") == WILDCARD_KEY).select(
        "word", _explode_by_model(models, count="")
    )
    words = words.join(bigram_totals, ["model", "word"], "left").select(
        "model",
        "word",
        col("word").bitwiseAND(STEM_MASK).alias("stem"),
        col("taken_0").isNotNull().alias("paired"),
        *_aliased_per_class_exprs("count", "count_# - coalesce(taken_#, 0)"),
    )
    totals = materialize(
        words.groupBy("model").agg(*_aliased_per_class_exprs("total", "sum(count_#)"))
    )
    return _with_discounted_counts(
        words.join(broadcast(totals), "model"), "kept", "count", "total"
    )


def _unigrams(
    words: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return P(word) as ``unigram`` where a term needs it, and per-model backoff mass as ``freed``.

    Each stem has one extra zero-count entry representing its ``unseen`` words. One further entry
    represents all unseen stems.
    """
    stems = words.groupBy("model", "stem", "total_0", "total_1").agg(
        *_aliased_per_class_exprs("stem_count", "sum(count_# - kept_#)"),
        *_aliased_per_class_exprs("in_words", "sum(kept_#)"),
        ((F.count("*") + 1) * DISCOUNT).alias("smoothing"),
        bool_or("paired").alias("in_pairs"),
    )
    residual = F.expr("stem_count_0 + stem_count_1 - in_stem_0 - in_stem_1")
    stems = materialize(
        _with_discounted_counts(stems, "in_stem", "stem_count", "total").withColumn(
            "rest", residual
        )
    )
    model_totals = materialize(
        stems.groupBy("model", "total_0", "total_1").agg(
            *_aliased_per_class_exprs(
                "freed",
                "1 - coalesce(try_divide(sum(in_words_# + in_stem_#), total_#), 0)",
            ),
            (F.expr("sum(rest + smoothing)") + DISCOUNT).alias("shared"),
        )
    )

    def build_probability_sql(discounted: str, pooled: str) -> str:
        within_stem = (
            f"({pooled} + {DISCOUNT}D) / (stem_count_0 + stem_count_1 + smoothing)"
        )
        class_prob = f"coalesce(try_divide({discounted} + in_stem_# * {within_stem}, total_#), 0)"
        return f"{class_prob} + freed_# * (rest * {within_stem} + {DISCOUNT}D) / shared"

    stems = stems.filter(
        "in_pairs OR in_words_0 + in_words_1 + in_stem_0 + in_stem_1 > 0"
    )
    stems = stems.join(broadcast(model_totals), "model").drop("total_0", "total_1")
    required_words = words.join(stems, ["model", "stem"]).filter(
        "paired OR kept_0 + kept_1 + in_stem_0 + in_stem_1 > 0"
    )
    unigrams = required_words.select(
        *("model", "word", "stem"),
        *(
            f"{name}_{label}"
            for name in ("count", "stem_count", "total", "freed")
            for label in "01"
        ),
        *_aliased_per_class_exprs(
            "unigram",
            build_probability_sql("kept_#", "count_0 + count_1 - kept_0 - kept_1"),
        ),
        *_aliased_per_class_exprs("unseen", build_probability_sql("0", "0")),
    )
    return materialize(unigrams), model_totals
