"""Tests for token counting and sequence packing, checked against the tokenizers library."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from marketlake.llm.pack_plan import plan_packs, pack_shortest_pack_first
from marketlake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from marketlake.llm.pretokens import PretokenEncoder, default_tokenizer_path
from marketlake.llm.token_counts import LengthTable, with_token_counts
from marketlake.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm import texts as made_up
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_ordered, prose
from tests.test_physical_plans import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sa1!é² 　\x1c\x85",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>  they'LL  \n\n go ",
    *map(prose, range(60)),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return PretokenEncoder(default_tokenizer_path(), cache_bytes=2_000)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PretokenEncoder(
            default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


def test_length_table_has_no_false_matches():
    known = [b"a", b"12345678", b"123456789012345", b"1234567890123456"]
    table = LengthTable(pa.array(known), np.array([1, 2, 3, 4]), slot_bits=10)
    unknown = [b"a\x00", b"1234567", b"123456789012346", b"12345678901234567"]
    assert table.look_up(pa.array(known + unknown)).tolist() == [1, 2, 3, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "tiers", [{}, {"slot_bits": 3, "cache_bytes": 400, "sample_docs": 5}]
)
def test_token_counts_are_exact_regardless_of_cache_tier_sizes(spark, ids_of, tiers):
    docs = materialize(made_up.with_conflicting_columns(documents(spark, TEXTS * 2)))
    counts_df = with_token_counts(docs, default_tokenizer_path(), **tiers)
    assert (
        collect_ordered(counts_df, "n_tokens")
        == [len(ids_of(text)) for text in TEXTS] * 2
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    made_up.assert_conflicting_columns_preserved(counts_df)


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_covers_histogram_with_bounded_pattern_count(histogram):
    patterns = pack_shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * repeats for length, repeats in pattern.runs)
            == pattern.used
            <= 64
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_piece_is_assigned_to_shortest_pack():
    patterns = pack_shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)
    assert {pattern.runs for pattern in patterns} == {((8, 1),), ((6, 1), (2, 1))}


@pytest.mark.parametrize("length", [345, 513, 700, 990])
def test_pieces_are_split_only_when_length_skew_causes_excess_padding(length):
    def check_efficient_and_split(histogram: dict) -> tuple[bool, bool]:
        lots, slots = plan_packs(histogram, 1024, max_padding=0.02)
        num_sequences = max(
            slot.first_sequence + slot.count // slot.repeats for slot in slots
        )
        num_tokens = sum(slot.length * slot.count for slot in slots)
        assert num_tokens == sum(length * count for length, count in histogram.items())
        return num_tokens / 1024 / num_sequences > 0.98, any(lot.skip for lot in lots)

    uniform = dict.fromkeys(range(1, 1025), 1_000)
    assert check_efficient_and_split(uniform) == (True, False)
    assert (
        check_efficient_and_split({length: 10**9})
        == check_efficient_and_split(uniform | {length: 10**7})
        == (True, True)
    )


def test_sequences_contain_every_token_once_with_bounded_padding(spark, ids_of):
    texts = [*TEXTS, *(prose(n, 1 + n % 90) for n in range(500)), *[prose(7, 30)] * 250]
    doc_ids = [None, *range(1, len(texts) - 1), len(texts) - 2]
    docs = made_up.with_conflicting_columns(documents(spark, texts, doc_id=doc_ids))
    pieces_df = tokenize_into_pieces(docs, default_tokenizer_path(), 128, end_id=0)
    assigned_df = materialize(
        assign_pieces_to_sequences(made_up.with_conflicting_columns(pieces_df), 128)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 128, 9).collect()
    }

    actual_tokens = Counter()
    sequence_lengths = Counter()
    for piece in assigned_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        doc_key = piece.doc_id, piece.doc_tokens
        actual_tokens.update(
            (*doc_key, *indexed_token)
            for indexed_token in enumerate(ids.tolist(), piece.start)
        )
    expected_ids = [[*ids_of(text), 0] for text in texts]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in zip(doc_ids, expected_ids)
        for indexed_token in enumerate(ids)
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 128
    )
    assert sequence_lengths.total() >= 0.98 * 128 * len(sequence_lengths)
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == [9] * (
            0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        )
    made_up.assert_conflicting_columns_preserved(assigned_df)
    digests_df = assign_pieces_to_sequences(
        made_up.with_conflicting_columns(pieces_df), 128, digest=crc32
    )
    assert_same_rows(digests_df, assigned_df.withColumn("ids", crc32("ids")))


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_pieces_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8
        )
