"""Exact token counts using a two-tier map-side lookup.

A broadcast hash table stores the token counts of frequent pre-tokens. Misses fall back to a
per-worker cache and then the tokenizer. Both tiers are optimizations and never affect the counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm import batches
from marketlake.llm.pretokens import CACHE_BYTES, PretokenEncoder
from marketlake.llm.tables import text_or_empty

_KEY_BYTES = 15
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SAMPLE_TASKS = 4


class LengthTable:
    """A single-probe hash table with 2 ** ``slot_bits`` slots of 17 bytes each.

    Slots store the full pre-token (up to 15 bytes) rather than a fingerprint, so there are no false
    positives. On a collision, the earliest entry in ``pretokens`` is kept.
    """

    def __init__(self, pretokens: pa.Array, lengths: np.ndarray, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._heads, self._tails = np.zeros((2, 1 << slot_bits), np.uint64)
        self._lengths = np.zeros(1 << slot_bits, np.uint8)
        fits_slot = pc.binary_length(pretokens).to_numpy() <= _KEY_BYTES
        heads, tails, slots = self._keys(pretokens.filter(fits_slot))
        slots, first_indices = np.unique(slots, return_index=True)
        self._heads[slots], self._tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        self._lengths[slots] = lengths[fits_slot][first_indices]

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails, slots = self._keys(pretokens)
        is_hit = (self._heads[slots] == heads) & (self._tails[slots] == tails)
        return (self._lengths[slots] * is_hit).astype(np.int64)

    def _keys(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's head (first 8 bytes), tail (next 7 plus size) and hash slot."""
        data, offsets = batches.utf8_bytes(pretokens)
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        heads = uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        tails = uint64_view[starts + 8] & _LOW_BYTES[np.clip(sizes - 8, 0, 7)]
        tails = tails << 8 | sizes.view(np.uint64)
        slots = (heads * _MULTIPLIERS[0] + tails * _MULTIPLIERS[1]) >> self._shift
        return heads, tails, slots.view(np.int64)


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    sample_docs: int = 10_000,
    slot_bits: int = 18,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text when encoded without adding special tokens.

    Null and empty texts count as 0, and a special token already in a text counts as 1. Texts are
    not truncated or deduplicated. The lookup table is built from about ``sample_docs`` documents.
    """
    spark = docs.sparkSession
    encoder = batches.WorkerCachedBroadcast(
        spark, PretokenEncoder(tokenizer_path, cache_bytes)
    )
    sample = docs.sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=1)
    sample = sample.select(text_or_empty(text_col).alias("text")).repartition(
        _SAMPLE_TASKS
    )
    length_table = batches.WorkerCachedBroadcast(
        spark, _build_length_table(sample, encoder, slot_bits)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pretokens, offsets = encoder.get().split(texts)
        lengths = length_table.get().look_up(pretokens)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = encoder.get().lengths(pretokens.take(misses))
        return pa.array(batches.segment_sums(lengths, offsets))

    return docs.withColumn(
        "n_tokens", batches.map_texts(count_tokens, text_col, "long")
    )


def _build_length_table(
    sample: DataFrame,
    encoder: batches.WorkerCachedBroadcast[PretokenEncoder],
    slot_bits: int,
) -> LengthTable:
    """Build the table from each task's most frequent pre-tokens, up to 2 ** ``slot_bits`` each."""

    def merge_top_counts(counts: list[pa.Table], *keys: str) -> pa.Table:
        totals = pa.concat_tables(counts).group_by(keys, use_threads=False)
        totals = totals.aggregate([("seen", "sum")]).rename_columns(
            {"seen_sum": "seen"}
        )
        return totals.sort_by([("seen", "descending")])[: 1 << slot_bits]

    def find_frequent_pretokens(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches.iter_row_slices(partition, "text"):
            batch_counts = (
                encoder.get().split(batch["text"])[0].value_counts().flatten()
            )
            counts = [
                merge_top_counts(
                    [*counts, pa.table(batch_counts, names=["pretoken", "seen"])],
                    "pretoken",
                )
            ]
        is_eligible = (pc.field("seen") > 1) & (
            pc.binary_length(pc.field("pretoken")) <= _KEY_BYTES
        )
        for batch in counts[0].filter(is_eligible).to_batches() if counts else ():
            pretokens = batch["pretoken"]
            lengths = encoder.get().lengths(batch["pretoken"])
            yield pa.record_batch(
                {
                    "pretoken": pretokens.cast(pa.binary()),
                    "length": lengths,
                    "seen": batch["seen"],
                }
            )

    candidates = sample.mapInArrow(
        find_frequent_pretokens, "pretoken binary, length long, seen long"
    ).toArrow()
    most_frequent = merge_top_counts([candidates], "pretoken", "length")
    return LengthTable(
        most_frequent["pretoken"].combine_chunks(),
        most_frequent["length"].to_numpy(),
        slot_bits,
    )
