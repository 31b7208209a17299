"""Tests for the secret scanner and its CRF tagger. All keys and passwords are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from marketlake.llm.crf import OUTSIDE, TAGS, viterbi
from marketlake.llm.secret_scan import TAGGED_KIND, fit_secret_tagger, with_secrets
from tests.llm import texts as made_up
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_ordered, prose

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, f"token = {HEX}", *map(prose, range(100))]
    )
    return fit_secret_tagger(made_up.with_conflicting_columns(docs))


def scan(spark, tagger, texts: list) -> list[list[tuple[str, str]]]:
    detections = collect_ordered(
        with_secrets(documents(spark, texts), tagger), "secrets"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, detections)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_brute_force_for_each_text(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 0, 1, 7, 7, 11, 13, 13])
    emissions = rng.standard_normal((13, 3))
    transitions = 2 * rng.standard_normal((3, 3))

    def find_best_path(scores: np.ndarray) -> tuple:
        def score_path(tags: tuple) -> float:
            steps = zip(scores, (OUTSIDE, *tags), tags)
            return sum(
                score[tag] + transitions[previous, tag]
                for score, previous, tag in steps
            )

        return max(product(TAGS, repeat=len(scores)), key=score_path)

    expected = [
        tag
        for start, end in pairwise(offsets)
        for tag in find_best_path(emissions[start:end])
    ]
    assert viterbi(emissions, transitions, offsets).tolist() == expected


def test_patterns_match_by_code_point_and_ignore_short_values(spark, tagger):
    cases = {
        f"é\U0001f600 \"API_Key\"  : '{HEX}'": [
            ("assign", f"API_Key\"  : '{HEX}"),
            ("hex", HEX),
        ],
        "myPassWD=1234567 secret:12345678 token\t=12345678": [
            ("assign", "secret:12345678")
        ],
        "token=token:12345678 ſecret=12345678 toKen=12345678": [],
        "xAKIA01234567890 AKIA012345678901z": [("access", "AKIA012345678901")],
        f"{HEX[1:]} g{HEX}0G": [("hex", f"{HEX}0")],
    }
    detections = scan(spark, tagger, list(cases))
    pattern_matches = [
        [span for span in spans if span[0] != TAGGED_KIND] for spans in detections
    ]
    assert pattern_matches == list(cases.values())


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tagger):
    detections = scan(
        spark, tagger, ["my password = '12345678'", "my password = '1234567'"]
    )
    pattern_matches = [
        [span for span in spans if span[0] != TAGGED_KIND] for spans in detections
    ]
    assert pattern_matches == [[("assign", "password = '12345678")], []]


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    secrets = {
        "{}": "ghp_x7Kq2LmN9pRt4VwY8zA1bC3dE5fG6hJ0kM2n",
        "Authorization: Bearer {}": "q8Zr3Tk1Wm5Yb7Nc2Vx9Ld4Hs6Jf0Gp",
        'credential = "{}"': "Zm9v7Kq2+LmN9pRt4/VwY8zA1bC3dE5f",
        "pwd: {}": "h7Tq2x!9Lw4Zk",
    }
    texts = [
        f"{prose(1)} é {template.format(value)} {prose(2)}"
        for template, value in secrets.items()
    ]
    assert scan(spark, tagger, texts) == [
        [(TAGGED_KIND, value)] for value in secrets.values()
    ]


def test_no_false_positives_on_prose_or_secret_like_values(spark, tagger):
    hard_negatives = [
        "call +1 (555) 555-0100 or write to jo.12@mail3.example.com",
        "request_id = 123e4567-e89b-12d3-a456-426614174000 from 10.20.30.40",
        "order 4000123412341234 on 2024-04-05T10:00:00Z, the password is unknown",
    ]
    texts = [
        *(f"{prose(3)} {line} {prose(4)}" for line in hard_negatives),
        *map(prose, range(200, 400)),
    ]
    repetitive_text = " ".join(
        f"{word} " * 9 for word in prose(5, 30_000, "bb").split()
    )
    assert not any(scan(spark, tagger, [*texts, repetitive_text]))


def test_edge_case_texts_have_no_secrets_and_long_text_is_fully_scanned(spark, tagger):
    *edge_case_spans, long_text_spans = scan(
        spark,
        tagger,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]}{HEX}"],
    )
    assert not any(edge_case_spans) and long_text_spans == [("hex", HEX)]
    docs = made_up.with_conflicting_columns(documents(spark, [""]))
    assert collect_ordered(with_secrets(docs, tagger), "secrets") == [[]]
    made_up.assert_conflicting_columns_preserved(with_secrets(docs, tagger))
