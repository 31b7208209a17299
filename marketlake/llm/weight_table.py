"""Sum feature weights per text when the weight table is too large to broadcast.

Frequent features are broadcast, and the rest are joined. The cutoff between them affects
performance but never the results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    inline,
    sha2,
    shiftright,
    substring,
    unhex,
)

from marketlake.llm import batches
from marketlake.llm.groups import salted_join
from marketlake.llm.tables import text_or_empty
from marketlake.sources.scratch import Materializer

# Bitmaps filter out most keys that have no weight, before both the lookup and the join.
_BITMAP_CELLS = 1 << 20
# Keys may differ only in their high bits, so those are XOR-folded into the low bits to pick a slot.
_FOLDED_BITS = 38

# Returns each feature's text index, each feature's key, and each text's length.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def text_digest(text_col: str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(text_or_empty(text_col), 256), 1, 32))


def sum_feature_weights(
    docs: DataFrame,
    text_col: str,
    extract_features: FeatureExtractor,
    weights: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Return each distinct text's ``digest``, ``length`` and total for each weight column.

    ``weights`` must be materialized, with a unique ``key``, a ``frequent`` flag and weight columns.
    """
    weight_cols = weights.drop("key", "frequent").columns
    frequent_weights = weights.filter("frequent").toArrow().sort_by("key")
    arrays = [frequent_weights[name].to_numpy() for name in ("key", *weight_cols)]
    rare_weights = weights.filter("not frequent")
    lookup = batches.WorkerCachedBroadcast(
        docs.sparkSession,
        (_build_bitmap(weights), _build_bitmap(rare_weights), *arrays),
    )

    def compute_partial_sums(texts: pa.Array) -> pa.Array:
        weights_bitmap, rare_bitmap, frequent_keys, *weight_arrays = lookup.get()
        text_indices, keys, lengths = extract_features(texts)
        candidates = np.flatnonzero(_might_contain(weights_bitmap, keys))
        unique_keys, codes = np.unique(keys[candidates], return_inverse=True)
        text_key_pairs, counts = np.unique(
            text_indices[candidates] * len(unique_keys) + codes, return_counts=True
        )
        text_indices, codes = np.divmod(text_key_pairs, len(unique_keys))
        positions = frequent_keys.searchsorted(unique_keys)
        is_frequent = (frequent_keys.searchsorted(unique_keys, "right") > positions)[
            codes
        ]
        terms = (
            array[positions[codes[is_frequent]]] * counts[is_frequent]
            for array in weight_arrays
        )
        sums = (
            np.bincount(text_indices[is_frequent], term, len(texts)).astype(float)
            for term in terms
        )
        needs_join = ~is_frequent & _might_contain(rare_bitmap, unique_keys)[codes]
        remaining = batches.to_struct_array(
            key=unique_keys[codes[needs_join]], times=counts[needs_join]
        )
        remaining = batches.to_list_array(
            remaining, np.bincount(text_indices[needs_join], minlength=len(texts))
        )
        return batches.to_struct_array(
            length=lengths, rest=remaining, **dict(zip(weight_cols, sums))
        )

    weight_fields = ", ".join(f"{name}: double" for name in weight_cols)
    return_type = f"struct<length: long, rest: array<struct<key: long, times: long>>, {weight_fields}>"
    partial_sums = docs.select(
        text_digest(text_col).alias("digest"),
        batches.map_texts(compute_partial_sums, text_col, return_type).alias("read"),
    )
    partial_sums = store(
        partial_sums.select("digest", "read.*").dropDuplicates(["digest"])
    )
    rare_features = partial_sums.select("digest", inline("rest"))
    rare_terms = salted_join(rare_features, rare_weights, "key", "digest").select(
        "digest", *((col(name) * col("times")).alias(name) for name in weight_cols)
    )
    combined = partial_sums.drop("rest").unionByName(
        rare_terms, allowMissingColumns=True
    )
    return combined.groupBy("digest").agg(
        *(F.sum(name).alias(name) for name in ("length", *weight_cols))
    )


def _might_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys ^ keys >> _FOLDED_BITS
    return (bitmap[slots >> 6 & _BITMAP_CELLS - 1] >> (slots & 63) & 1).astype(bool)


def _build_bitmap(weights: DataFrame) -> np.ndarray:
    slots = weights.selectExpr(f"key ^ shiftright(key, {_FOLDED_BITS}) AS slot")
    cell = shiftright("slot", 6).bitwiseAND(_BITMAP_CELLS - 1).alias("cell")
    bits = bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    nonzero_cells = slots.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(_BITMAP_CELLS, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap
