"""Pack documents into training sequences: split into pieces, assign positions, and assemble."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    substring,
    when,
)
from pyspark.sql.types import BinaryType

from marketlake.llm import batches
from marketlake.llm.groups import SaltedGroups
from marketlake.llm.pack_plan import Lot, Slot, plan_packs
from marketlake.llm.pretokens import ID_TYPE, PretokenEncoder
from marketlake.llm.tables import unique_column_name, text_or_empty
from marketlake.schemas import LONG, struct
from marketlake.sources.scratch import materialize

_PIECE_SCHEMA = struct(start=LONG, length=LONG, doc_tokens=LONG, ids=BinaryType())


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, split every ``capacity`` tokens, and materialize.

    Each piece has its document id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (token ids as
    little-endian uint32). A null or empty text yields only the end token. Duplicate rows produce
    duplicate pieces, null document ids are preserved, and other columns are ignored.
    """
    encoder = batches.WorkerCachedBroadcast(
        docs.sparkSession, PretokenEncoder(tokenizer_path)
    )

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, offsets = encoder.get().encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
        starts = (
            np.arange(len(doc_idx)) - batches.lengths_to_offsets(n_pieces)[doc_idx]
        ) * capacity
        byte_offsets = (
            batches.lengths_to_offsets(doc_tokens)[doc_idx] + starts
        ) * ID_TYPE.itemsize
        return pa.record_batch(
            {
                id_col: doc_ids.take(doc_idx),
                "start": starts,
                "length": np.minimum(doc_tokens[doc_idx] - starts, capacity),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": batches.split_bytes(token_ids.view(np.uint8), byte_offsets).cast(
                    pa.binary()
                ),
            }
        )

    def tokenize_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tokenize_batch(*batch.columns)
            for batch in batches.iter_row_slices(rows, "text")
        )

    schema = struct(docs.select(id_col).schema.toNullable(), _PIECE_SCHEMA)
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return materialize(texts.mapInArrow(tokenize_partition, schema), compression="zstd")


def assign_pieces_to_sequences(
    pieces: DataFrame,
    capacity: int,
    max_padding: float = 0.02,
    id_col: str = "doc_id",
    digest: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` columns using shortest-pack-first.

    Pieces are split further only if the padding ratio would exceed ``max_padding``. Every token
    gets a unique position, even with tied lengths or duplicate rows, and empty input produces empty
    output. ``ids`` is replaced by ``digest(ids)``, which avoids shuffling the token ids when a
    checksum is enough.
    """
    length = col("length")
    by_length = SaltedGroups(pieces, length, [id_col, "start"])
    histogram = dict(by_length.sizes().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    lots, slots = plan_packs(histogram, capacity, max_padding)

    ids = col("ids")
    may_split = length.isin({lot.whole for lot in lots if lot.skip})
    tmp_cols = {
        key: unique_column_name(pieces, key)
        for key in ("uncut", "piece", "lot", "slot")
    }
    unsplit_digest, piece, lot, slot = map(col, tmp_cols.values())
    payload = {
        tmp_cols["uncut"]: when(~may_split, digest(ids)),
        "ids": when(may_split, ids),
    }
    ranked = by_length.numbered(pieces.withColumns(payload), tmp_cols["piece"])
    slices = _join_by_rank(
        ranked, length, piece["rank"], lots, Lot._fields, tmp_cols["lot"]
    )
    rank = piece["rank"] - lot["first_rank"] + lot["new_rank"]
    assigned = _join_by_rank(
        slices, lot["length"], rank, slots, Slot._fields, tmp_cols["slot"]
    )

    index = rank - slot["first_rank"]
    id_bytes = ID_TYPE.itemsize
    bounds = (
        value.cast("int")
        for value in (lot["skip"] * id_bytes + 1, lot["length"] * id_bytes)
    )
    return assigned.withColumns(
        {
            "start": col("start") + lot["skip"],
            "length": lot["length"],
            "ids": coalesce(unsplit_digest, digest(substring(ids, *bounds))),
            "sequence_id": slot["first_sequence"]
            + call_function("div", index, slot["repeats"]),
            "offset": slot["offset"] + index % slot["repeats"] * slot["length"],
        }
    ).drop(*tmp_cols.values())


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched
    as is. ``offsets`` holds the start position of each piece, for building the attention mask.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
    )


def _join_by_rank(
    df: DataFrame,
    length: Column,
    rank: Column,
    plan: list,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each row to the plan entries covering its length and rank, as struct ``output_col``."""
    columns = np.array(plan, np.int64).reshape(-1, len(fields)).T
    entries = df.sparkSession.createDataFrame(pa.table(list(columns), names=fields))
    entry = col(output_col)
    in_rank_range = (rank - entry["first_rank"]).between(0, entry["count"] - 1)
    entries = broadcast(entries.select(F.struct("*").alias(output_col)))
    return df.join(entries, (length == entry[fields[0]]) & in_rank_range)
