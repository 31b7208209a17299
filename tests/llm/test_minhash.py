"""Tests for near-duplicate detection, checked against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pyarrow as pa
from pytest import approx

from marketlake.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.builders import values
from tests.llm import texts as made_up
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def assert_equals_brute_force(spark, texts: list, minhash: MinHash) -> list[int]:
    shingle_sets = [shingles(text, minhash.shingle_words) for text in texts]
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= minhash.percent * len(left | right)
    )
    components = made_up.find_connected_components(range(len(texts)), edges)
    result_df = find_near_duplicates(
        made_up.with_conflicting_columns(documents(spark, texts)), minhash
    )
    assert values(result_df, "doc_id", "n_shingles", "component_id", "kept") == [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in range(len(texts))
    ]
    return list(components.values())


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_matches_brute_force_on_edge_cases_chains_and_threshold_pairs(spark):
    words = [f"w{n}" for n in range(400)]
    at_threshold = [" ".join(words[:length]) for length in (103, 83, 66)]
    chain = [" ".join(words[start : start + 100]) for start in range(200, 290, 9)]
    texts = [
        *at_threshold,
        *chain,
        "A  b\nC",
        "a b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    component_ids = assert_equals_brute_force(spark, texts, MinHash(shingle_words=4))
    assert component_ids[:3] == [0, 0, 2] and component_ids[3:13] == [3] * 10


def test_cluster_larger_than_one_block_stays_connected(spark):
    """Many variants are too dissimilar to match the original and connect only transitively."""
    original = prose(1, 120)
    children = [apply_edits(original, 1 + n % 4, n) for n in range(150)]
    grandchildren = [
        apply_edits(child, 1, 1_000 + n) for n, child in enumerate(children)
    ]
    texts = [*grandchildren, *children, *[original] * 100, *map(prose, range(2, 30))]
    component_ids = assert_equals_brute_force(
        spark, texts, MinHash(block_shingles=15_000)
    )
    assert 50 < len(set(component_ids)) < 150


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    words = [f"w{n}" for n in range(2_000)]
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:1_500]), " ".join(words[500:])])
    )
    signature_a, signature_b = minhash.signatures(shingle_sets)
    assert (signature_a == signature_b).mean() == approx(0.5, abs=0.04)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, monkeypatch
):
    """Disable broadcasting to exercise the code path used for large corpora."""
    monkeypatch.setattr("marketlake.llm.tables.BROADCAST_ROWS", -1)
    texts = [
        prose(1),
        apply_edits(prose(1), 1, 1),
        prose(2),
        prose(2),
        prose(2),
        None,
        "",
    ]
    docs = documents(spark, texts, doc_id=[9, 3, 5, 5, None, 6, 7])
    deduplicated_df = drop_near_duplicates(made_up.with_conflicting_columns(docs))
    assert values(deduplicated_df, "doc_id") == [(None,), (3,), (5,), (6,), (7,)]
    made_up.assert_conflicting_columns_preserved(deduplicated_df)
