"""Helpers for vectorized processing of text batches as flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from marketlake.llm.tables import text_or_empty

T = TypeVar("T")

SLICE_BYTES = 1 << 20


class WorkerCachedBroadcast(Generic[T]):
    """A broadcast value that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._cell = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get(self) -> T:
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text_col: str, result_type: str
) -> Column:
    """Apply ``kernel`` to ``text_col`` one slice at a time, passing nulls as empty strings."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = iter_row_slices([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([kernel(row_slice["text"]) for row_slice in slices])

    # Mark the UDF nondeterministic so that the optimizer never duplicates the call into a filter.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(
        text_or_empty(text_col)
    )


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``SLICE_BYTES`` of text, to bound kernel memory use."""
    for batch in batches:
        starts = utf8_bytes(batch[text_col])[1][:-1]
        boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch[start:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, including the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the given start offsets into a zero-copy Arrow binary array."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_bytes(
    data: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each UTF-8 byte with the class that ``classify`` assigns to its code point."""
    ascii_table = classify(np.arange(128)).astype(np.uint8).tobytes().ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codes = code_points(data[non_ascii].tobytes().decode())
    classes[non_ascii] = np.repeat(
        classify(codes), 2 + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    return classes


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct string."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def hash_words(
    texts: pa.Array, hash_fn: Callable[[pa.Array], np.ndarray] = hash_values
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened word hashes and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return hash_fn(words)[non_empty], segment_sums(
        non_empty, word_lists.offsets.to_numpy()
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. ``np.unique``'s hash table is slower and larger if few repeat."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment between consecutive offsets, or 0 if it is empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
