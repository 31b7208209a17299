"""Tests for source mixing: hand-computed targets, sampling rates and rounded copy counts."""

import random

import numpy as np
import pytest
from pytest import approx

from marketlake.llm.corpus import build_cyclic_weights
from marketlake.llm.mixing import balance_sources, mix_documents, word_count
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm import texts as made_up
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_ordered

WEIGHTS = {
    "hot": 1.0,
    "tiny": 9.0,
    "scarce": 2.0,
    None: 1.0,
    "blank": 5.0,
    "absent": 7.0,
}


@pytest.fixture(scope="module")
def sized(spark):
    """Skewed rows: a third are duplicates in the hot source; sizes span six orders of magnitude."""
    rng = random.Random(2)
    sources = (
        ["hot"] * 1_000
        + ["tiny"] * 5
        + ["scarce"] * 400
        + [None] * 500
        + ["unweighted"] * 20
    )
    rows = [(source, 1 + int(rng.lognormvariate(5, 1))) for source in sources]
    rows += [("hot", 40)] * 1_000 + [
        ("hot", 200_000),
        ("blank", 0),
        ("blank", None),
        ("hot", -1),
    ]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)] + [
        (None, "hot", 7),
        (0, *rows[0]),
    ]
    return spark.createDataFrame(rows_with_ids, "doc_id long, source string, size long")


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")


@pytest.fixture(scope="module")
def mixed(sized, weights):
    return balance_sources(sized, weights).toArrow()


@pytest.fixture(scope="module")
def sources(mixed):
    rows = mixed.to_pandas().fillna({"source": "null"}).query("size > 0")
    return dict(iter(rows.groupby("source")))


def test_excess_target_of_capped_sources_is_redistributed(sources):
    sizes = {name: rows["size"].sum() for name, rows in sources.items()}
    remaining = sum(sizes.values()) - 3 * (sizes["tiny"] + sizes["scarce"])
    expected = {name: 3 * sizes[name] for name in ("tiny", "scarce")}
    expected |= {"hot": remaining / 2, "null": remaining / 2, "unweighted": 0}
    assert {name: rows.target.iloc[0] for name, rows in sources.items()} == approx(
        expected
    )


def test_sampling_rates_meet_targets_and_are_exponential_in_size(sources):
    for rows in sources.values():
        assert (rows.rate * rows["size"]).sum() == approx(rows.target.iloc[0], rel=1e-6)
    for name in ("hot", "null"):
        uncapped = sources[name].query("0.01 < rate < 3")
        tilts = (np.log(uncapped.rate) / uncapped["size"]).to_numpy()
        assert tilts == approx(tilts.mean(), rel=1e-3) and (tilts[0] < 0) == (
            name == "hot"
        )


def test_copy_counts_are_rounded_rates_and_approximate_targets(mixed, sources):
    rate = mixed["rate"].to_numpy()
    copies = mixed["copies"].to_numpy()
    assert (
        (np.floor(rate) <= copies) & (copies <= np.ceil(rate)) & (copies <= 3)
    ).all()
    for rows in sources.values():
        assert (rows.copies * rows["size"]).sum() == approx(
            rows.target.iloc[0], rel=1e-3
        )
    assert set(mixed.to_pandas().query("not size > 0").copies) == {1}


def test_result_is_independent_of_partitioning(sized, weights, mixed):
    assert_same_rows(balance_sources(sized.repartition(5), weights), mixed)


def test_word_count_splits_on_ascii_whitespace(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "words", word_count("text")
    )
    assert collect_ordered(counts_df, "words") == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["a", None, "\U0001d538", "Ａ", "B", "a"]
    weights = dict(
        build_cyclic_weights(documents(spark, [""] * 6, source=names)).collect()
    )
    assert weights == {"B": 1, "a": 2, "Ａ": 3, "\U0001d538": 1, None: 2}


def test_mixing_resamples_documents_and_preserves_schema(spark):
    docs = made_up.with_conflicting_columns(
        documents(spark, ["x y"] * 9, source=list("aaaaaaabb"))
    )
    mixed_df = mix_documents(docs, build_cyclic_weights(docs), word_count("text"))
    assert values(mixed_df.groupBy("source").count(), "source", "count") == [
        ("a", 3),
        ("b", 6),
    ]
    assert mixed_df.dtypes == docs.dtypes
