"""Tests for the language and toxicity classifiers: accuracy on unseen text, and edge cases."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from marketlake.llm.bigram_tables import (
    WILDCARD_KEY,
    STEM_MASK,
    compute_log_ratio_terms,
    bigram_keys,
)
from marketlake.llm.kneser_ney import ClassBigrams
from marketlake.llm.language import fit_languages, with_language
from marketlake.llm.toxicity import fit_toxicity, with_toxicity
from marketlake.sources.scratch import materialize
from tests.builders import make_dataframe
from tests.llm import texts as made_up
from tests.llm.texts import (
    LABELS,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    add_insults,
    prose,
)


@pytest.fixture(scope="module")
def languages(spark):
    """Language classifier trained on data in which language ``two`` uses two scripts."""
    styles = ["aa", "bb", "cc"] * 60
    lang_labels = ["one", "two", "two"] * 60
    texts = [prose(n, 60, style) for n, style in enumerate(styles)]
    docs = documents(
        spark, [*texts, None, "123", "word"], lang=[*lang_labels, "none", "none", None]
    )
    return fit_languages(made_up.with_conflicting_columns(docs))


def test_fits_separate_centroids_per_script(spark, languages):
    texts = [
        prose(1_000 + n, 60, style) for n, style in enumerate(["aa", "bb", "cc"] * 20)
    ]
    predictions = with_language(documents(spark, texts), languages)
    assert collect_ordered(predictions, "language") == ["one", "two", "two"] * 20
    assert min(collect_ordered(predictions, "similarity")) > 0.8
    assert set(languages.languages) == {"one", "two"}


def test_classifies_full_text_and_rejects_unknown_language(spark, languages):
    texts = [f"{prose(1, 300, 'aa')} {prose(2, 30_000, 'cc')}", "καλημέρα σε όλους the"]
    predictions = with_language(documents(spark, texts), languages)
    assert collect_ordered(predictions, "language") == ["two", "und"]
    assert collect_ordered(predictions, "nearest_language") == ["two", "one"]


def test_nearest_language_is_undetermined_only_without_letters(spark, languages):
    docs = made_up.with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    predictions = with_language(docs, languages)
    has_letters = [any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS * 2]
    assert [
        lang != "und" for lang in collect_ordered(predictions, "nearest_language")
    ] == has_letters
    assert all(
        0 <= similarity <= 1
        for similarity in collect_ordered(predictions, "similarity")
    )
    made_up.assert_conflicting_columns_preserved(predictions)


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, ["some words"])
    assert collect_ordered(with_language(docs, fit_languages(docs)), "language") == [
        "und"
    ]


def test_bigram_models_are_normalized_and_differ_only_where_counts_differ():
    bigram_counts = np.full((5, 5, 2), 100.0)
    bigram_counts[:, 3], bigram_counts[:, 4], bigram_counts[1, 2], bigram_counts[4] = (
        [0, 40],
        [0, 0],
        [0, 150],
        [0, 0],
    )
    bigram_counts[0, 4] = [0, 1]
    model = ClassBigrams(
        bigram_counts.sum(axis=0),
        bigram_counts.sum(axis=1),
        np.arange(25),
        bigram_counts.reshape(25, 2),
    )
    probabilities = model.probabilities(*np.divmod(np.arange(25), 5)).reshape(5, 5, 2)
    assert probabilities.sum(axis=1) == approx(1) and (probabilities > 0).all()
    ratios = probabilities[:, :, 1] / probabilities[:, :, 0]
    assert ratios[0, 3] > 20 and ratios[1, 2] > 1.5 * ratios[0, 2]
    assert ratios[0, 4] == approx(ratios[0, 1])


def test_rare_word_forms_back_off_to_stem():
    word_counts = np.array([[5_000.0, 500]] * 2 + [[0, 1]] * 8 + [[0, 0]])
    no_bigrams = (np.zeros(0, int), np.zeros((0, 2)))
    word_ids = np.arange(len(word_counts))
    unstemmed, stemmed = (
        ClassBigrams(word_counts, word_counts, *no_bigrams, stems).probabilities(
            word_ids * 0, word_ids
        )
        for stems in (word_ids, np.minimum(word_ids, 2))
    )
    assert stemmed.sum(axis=0) == approx(1) and unstemmed[:, 0] == approx(
        unstemmed[:, 1]
    )
    assert (stemmed[2:, 1] > 5 * stemmed[2:, 0]).all()


def labels(spark, label_rows: list[tuple]):
    return make_dataframe(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_rows],
        LABELS,
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    """Toxicity model fit on 50% near-duplicates of one toxic text, plus edge-case rows and labels."""
    texts = [add_insults(prose(n), n) if n % 5 == 0 else prose(n) for n in range(400)]
    near_duplicates = [f"{add_insults(prose(999), 0)} {n}" for n in range(400)]
    label_rows = [(n, int(n % 5 == 0 or n >= 400)) for n in range(800)]
    label_rows += [(n, 0) for n in range(800, 809)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-1, 1),
    ]
    docs = made_up.with_conflicting_columns(
        documents(spark, [*texts, *near_duplicates, *EDGE_CASE_TEXTS])
    )
    return fit_toxicity(
        docs, made_up.with_conflicting_columns(labels(spark, label_rows))
    )


def test_detects_unseen_insults_without_overfitting_to_duplicates(spark, toxicity):
    clean_texts = [prose(n) for n in range(999, 1_099)]
    texts = [
        *clean_texts,
        *(add_insults(text, n).upper() for n, text in enumerate(clean_texts)),
    ]
    scores = collect_ordered(
        with_toxicity(documents(spark, texts), toxicity), "toxicity"
    )
    assert max(scores[:100]) < 0.3 and min(scores[100:]) > 0.7


def test_edge_cases_score_low_and_long_text_is_not_truncated(spark, toxicity):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 20_000) + " you oaf" * 2_000],
    )
    scored = with_toxicity(made_up.with_conflicting_columns(docs), toxicity)
    *edge_scores, long_score = collect_ordered(scored, "toxicity")
    assert (
        edge_scores[:9] == edge_scores[9:]
        and all(0 <= score < 0.5 for score in edge_scores)
        and long_score > 0.7
    )
    made_up.assert_conflicting_columns_preserved(scored)


def test_detects_unseen_inflections_of_insult(spark):
    def make_inflected_text(seed: int) -> str:
        return " ".join(f"{prose(3 * seed + n, 30)} nitwit{seed}x{n}" for n in range(3))

    docs = documents(
        spark,
        (prose(n) if n % 5 else make_inflected_text(n + 1_000) for n in range(300)),
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    scores = collect_ordered(with_toxicity(docs, model), "toxicity")
    assert [score > 0.7 for score in scores[200:]] == [
        n % 5 == 0 for n in range(200, 300)
    ]


def test_detects_rare_insult_in_large_toxic_corpus(spark):
    """The synthetic insult occurs 4 times in over 500,000 toxic words, too rarely to be broadcast."""
    texts = [add_insults(prose(n), n) if n % 5 == 0 else prose(n) for n in range(400)]
    texts += [f"{prose(n)} zounderkite" for n in range(400, 404)]
    texts += [prose(n, 25_000) for n in range(404, 604)]
    label_rows = [
        (n, int(n % 5 == 0 if n < 400 else n < 426)) for n in range(len(texts))
    ]
    model = fit_toxicity(documents(spark, texts), labels(spark, label_rows))
    unseen_docs = documents(
        spark, [prose(999, 10), prose(999, 10) + " zounderkite" * 8]
    )
    clean_score, toxic_score = collect_ordered(
        with_toxicity(unseen_docs, model), "toxicity"
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_joined_and_broadcast_weights_give_same_scores(spark, toxicity):
    docs = documents(
        spark, [None, *(add_insults(prose(n), n) for n in (1, 1, 2)), prose(3)]
    )
    join_model, broadcast_model = (
        replace(
            toxicity, weights=toxicity.weights.withColumn("frequent", lit(frequent))
        )
        for frequent in (False, True)
    )
    scores = collect_ordered(with_toxicity(docs, join_model), "toxicity")
    assert scores == collect_ordered(with_toxicity(docs, broadcast_model), "toxicity")
    assert [score > 0.7 for score in scores] == [False, True, True, True, False]


def test_rare_weights_are_joined_only_above_broadcast_limit(spark):
    docs = documents(
        spark, (prose(n) if n % 5 else add_insults(prose(n), n) for n in range(200))
    )
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    under_limit = fit_toxicity(docs, labels_df, min_share=0.5)
    assert under_limit.weights.filter("not frequent").isEmpty()
    over_limit = fit_toxicity(docs, labels_df, min_share=0.5, head_size=5)
    assert (
        0
        < over_limit.weights.filter("frequent").count()
        <= 5
        < over_limit.weights.count()
    )
    scores = [
        collect_ordered(with_toxicity(docs, model), "toxicity")
        for model in (under_limit, over_limit)
    ]
    assert scores[0] == scores[1]


def test_stored_terms_sum_to_in_memory_log_ratios(spark):
    """Ten stems each have four observed forms and one unseen form. The last stem is unseen."""
    rng = np.random.default_rng(0)
    word_ids = np.arange(51)
    stems = word_ids // 5 * 5
    is_seen = word_ids % 5 > 0
    keys = rng.integers(-(2**63), 2**63, 51)
    keys = keys[stems] & STEM_MASK | keys & ~STEM_MASK | 1
    count_matrix = rng.poisson([1.0, 0.3], (51, 51, 2)).astype(float)
    count_matrix[:, 7, 1] += 3
    count_matrix[:, 11:15], count_matrix[1, 11:15, 1] = 0, 3
    count_matrix[2, 3, 1], count_matrix[21, 22, 0], count_matrix[21, 23, 1] = (
        90,
        400,
        60,
    )
    count_matrix *= np.outer(is_seen, is_seen)[:, :, None]
    previous, words = np.divmod(np.arange(51**2), 51)
    bigram_counts = count_matrix.reshape(-1, 2)
    wildcards = np.full(51**2, WILDCARD_KEY)
    known_bigrams = np.flatnonzero(bigram_counts.max(axis=1) >= 2)
    reference_model = ClassBigrams(
        count_matrix.sum(axis=0),
        count_matrix.sum(axis=1),
        known_bigrams,
        bigram_counts[known_bigrams],
        stems,
    )
    clean_probs, toxic_probs = reference_model.probabilities(previous, words).T

    rows = [
        (keys[previous[n]], keys[words[n]], bigram_counts[n]) for n in known_bigrams
    ]
    rows += [
        (WILDCARD_KEY, keys[n], count_matrix[:, n].sum(axis=0))
        for n in word_ids[is_seen]
    ]
    rows += [
        (keys[n], WILDCARD_KEY, count_matrix[n].sum(axis=0)) for n in word_ids[is_seen]
    ]
    rows = [
        (int(previous_key), int(word_key), *counts.tolist())
        for previous_key, word_key, counts in rows
    ]
    counts = spark.createDataFrame(rows, "previous long, word long, a double, b double")
    terms_df = compute_log_ratio_terms(counts, [[["a"], ["b"]]], materialize)
    terms = dict(terms_df.select("key", "term").collect())
    lookup_keys = [
        bigram_keys(wildcards, word_key)
        for word_key in (wildcards, keys[words] & STEM_MASK, keys[words])
    ]
    lookup_keys += [
        bigram_keys(keys[previous], word_key) for word_key in (wildcards, keys[words])
    ]
    log_ratios = np.sum(
        [
            [terms.get(key, 0) for key in term_keys.tolist()]
            for term_keys in lookup_keys
        ],
        axis=0,
    )
    assert log_ratios == approx(np.log(toxic_probs / clean_probs), abs=1e-9)


def test_scores_are_robust_to_false_positive_labels(spark):
    texts = [prose(n, 30 + n % 7 * 40) for n in range(600)]
    docs = documents(
        spark, (text if n % 5 else add_insults(text, n) for n, text in enumerate(texts))
    )
    label_rows = [(n, int(n % 5 == 0 or n % 20 == 1)) for n in range(500)]
    scores = collect_ordered(
        with_toxicity(docs, fit_toxicity(docs, labels(spark, label_rows))), "toxicity"
    )
    assert [score > 0.7 for score in scores[500:]] == [
        n % 5 == 0 for n in range(500, 600)
    ]


@pytest.mark.parametrize("marks", [[], [(n, 1) for n in range(20)]])
def test_rejects_nothing_when_a_class_is_missing(spark, marks):
    docs = documents(spark, map(prose, range(20)))
    scored = with_toxicity(docs, fit_toxicity(docs, labels(spark, marks)))
    assert max(collect_ordered(scored, "toxicity")) <= 0.5
