"""Near-duplicate detection using MinHash LSH, with exact verification on the full shingle sets.

The algorithm never enumerates all pairs in an LSH bucket:

1. Documents with identical shingle sets are deduplicated, so only one representative is bucketed.
2. Each bucket picks a leader. All documents that share a bucket with a leader form its *candidate
   group*, so every candidate pair appears in some group, and a set is shuffled once per leader
   instead of once per band.
3. Each group is split into blocks of bounded size, with the leader replicated to every block. A
   task links the documents in a block and returns one component label per document.
4. In a multi-block group, documents linked to the leader are already connected. Only the
   *unmatched* documents (the ``stray`` column) are compared across blocks, in tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    min_by,
    row_number,
    sequence,
    when,
)

from marketlake.llm import batches
from marketlake.llm.components import with_components
from marketlake.llm.groups import replicate_to_tiles, hash_bucket, with_group_totals
from marketlake.llm.tables import (
    broadcast_if_small,
    content_hash,
    unique_column_name,
    with_struct_fields,
)
from marketlake.sources.scratch import Materializer, materialize, working_tables

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
# Fixed per-document cost, in shingles, which limits how many short documents land in one block.
_DOCUMENT_OVERHEAD = 500
_SIGNATURE_DEVIATIONS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct n-grams
    of ``shingle_words`` words as 64-bit hashes; a shorter text is a single shingle. Two documents
    match if the Jaccard similarity of their sets is at least ``percent`` / 100. With the defaults,
    the false negative rate is one pair in 17,000 at exactly 80%, and one in a million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 25
    band_rows: int = 5
    block_shingles: int = 500_000
    seed: int = 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        word_hashes, word_counts = batches.hash_words(pc.ascii_lower(texts))
        width = self.shingle_words
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles * _GOLDEN_RATIO + padded[offset : offset + len(shingles)]
            )
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = batches.lengths_to_offsets(word_counts + width)
        return [
            batches.sorted_distinct(shingles[i : i + n]) for i, n in zip(starts, sizes)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures using ``bands * band_rows`` multiply-add-shift hashes."""
        multipliers, addends, _ = self._random_numbers()
        min_hashes = np.full((len(sets), len(multipliers)), np.iinfo(np.uint64).max)
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashed = multipliers[:, None] * (
                    shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                )
                hashed += addends[:, None]
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return (min_hashes >> 32).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        mixed = (signatures + np.uint64(1)) * self._random_numbers()[2]
        return mixed.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature values for a pair to be worth verifying."""
        n_hashes = self.bands * self.band_rows
        p = self.percent / 100
        return n_hashes * p - _SIGNATURE_DEVIATIONS * math.sqrt(n_hashes * p * (1 - p))

    def _random_numbers(self) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw((3, self.bands * self.band_rows))


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``n_rows``, ``component_id`` and ``kept`` for each integer id.

    The component id is the smallest id in the connected component, and that document is kept. Null,
    empty or blank texts have no shingles and no edges. Rows that share an id count as one document
    of ``n_rows`` rows, which matches on any of its texts and reports the largest shingle count.
    Rows with a null id are excluded, and other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    texts = texts.filter(col("id").isNotNull())
    with working_tables() as store:
        sketches = store(with_struct_fields(texts, _sketch(minhash)).drop("text"))
        non_empty = sketches.filter("n_shingles > 0")
        exact_groups = store(
            with_group_totals(
                non_empty, "digest", "id", first=F.min("id"), copies=count("*")
            )
        )
        groups = store(_build_candidate_groups(exact_groups.filter("id = first")))
        candidates = texts.join(
            broadcast_if_small(groups.select("id")), "id", "left_semi"
        )
        sets = store(
            with_struct_fields(candidates, _shingles_and_signature(minhash)).drop(
                "text"
            )
        )
        edges = _verify_candidate_edges(groups, sets, minhash, store)

        nodes = sketches.groupBy("id").agg(
            F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
        )
        components = with_components(
            nodes, edges.union(exact_groups.select("id", "first")), store
        )
        return materialize(components.withColumnRenamed("id", id_col))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Documents without words
    and rows with a null id belong to no cluster and are kept.
    """
    components = find_near_duplicates(docs, minhash, id_col, text_col)

    def select_ids(condition: str) -> DataFrame:
        return broadcast_if_small(components.filter(condition).select(id_col))

    unique_rows = docs.join(select_ids("NOT kept OR n_rows > 1"), id_col, "left_anti")
    duplicates = docs.join(select_ids("kept AND n_rows > 1"), id_col, "left_semi")
    rn_col = unique_column_name(docs, "place")
    window = Window.partitionBy(id_col).orderBy(desc(text_col), content_hash(docs))
    deduped = duplicates.withColumn(rn_col, row_number().over(window)).filter(
        col(rn_col) == 1
    )
    return unique_rows.unionByName(deduped.drop(rn_col)).to(docs.schema)


def _sketch(minhash: MinHash) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(texts)
        return batches.to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=batches.matrix_to_list_array(
                minhash.buckets(minhash.signatures(sets))
            ),
        )

    return batches.map_texts(
        process_batch, "text", "n_shingles long, digest binary, buckets array<long>"
    )


def _shingles_and_signature(minhash: MinHash) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(texts)
        return batches.to_struct_array(
            shingles=pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
            signature=pa.array(
                [row.tobytes() for row in minhash.signatures(sets)], pa.binary()
            ),
        )

    return batches.map_texts(process_batch, "text", "shingles binary, signature binary")


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Pair each ``leader`` with the ``id`` of every document in its buckets, including itself.

    The most duplicated set is the leader, since it is likely the original and closest to the rest.
    """
    entries = distinct_sets.select("id", "copies", explode("buckets").alias("bucket"))
    # Order by copies, then id, in a single decimal; a struct would force a sort-based aggregation.
    sort_key = col("id") - col("copies").cast("decimal(15, 0)") * expr("1E20BD")
    members = with_group_totals(
        entries,
        "bucket",
        "id",
        having=col("members") > 1,
        members=count("*"),
        leader=min_by("id", sort_key),
    )
    return members.select("leader", "id").distinct()


def _verify_candidate_edges(
    candidate_groups: DataFrame, sets: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return ``(id, label)`` edges with the same connected components as all verified pairs."""
    load = length("shingles") / 8 + _DOCUMENT_OVERHEAD
    members = candidate_groups.join(sets.select("id", load.alias("load")), "id")
    labelled = store(_link_within_blocks(store(members), sets, minhash))
    edges = labelled.select("id", "label")
    multi_block = labelled.filter("blocks > 1")
    if multi_block.filter("stray").isEmpty():
        return edges
    return edges.union(_link_unmatched(multi_block, sets, minhash))


def _block_count(load: Column, minhash: MinHash) -> Column:
    return ceil(F.sum(load) / minhash.block_shingles)


def _link_within_blocks(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Label each block's components and flag documents not connected to the leader as ``stray``."""
    sized = with_group_totals(
        members, "leader", "id", blocks=_block_count(col("load"), minhash)
    )
    block_ids = when(
        col("id") == col("leader"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(array(hash_bucket("id", col("blocks"))))

    def link_block(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        target_mask = np.ones(len(block), bool)
        leader_idx = np.argmax(ids == block["leader"][0].as_py())
        leader_first = np.roll(np.arange(len(ids)), -leader_idx)
        labels = _merge_labels(block, ids, leader_first, target_mask, minhash)
        passthrough = {name: block[name] for name in ("leader", "id", "load", "blocks")}
        return pa.table(
            {**passthrough, "label": labels, "stray": labels != labels[leader_idx]}
        )

    blocks = sized.join(sets, "id").withColumn("block", explode(block_ids))
    return blocks.groupBy("leader", "block").applyInArrow(
        link_block,
        "leader long, id long, load double, blocks long, label long, stray boolean",
    )


def _link_unmatched(members: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare a group's unmatched documents with each other and with the leader's component."""
    is_unmatched, load = col("stray"), col("load")
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("other_blocks")
    sized = with_group_totals(
        members.withColumn(
            "label", when(is_unmatched, col("label")).otherwise(col("leader"))
        ),
        "leader",
        "id",
        having=unmatched_blocks > 0,
        stray_blocks=_block_count(when(is_unmatched, load).otherwise(0), minhash),
        other_blocks=_block_count(when(is_unmatched, 0).otherwise(load), minhash),
    )
    block_id = when(is_unmatched, hash_bucket("id", unmatched_blocks)).otherwise(
        unmatched_blocks + hash_bucket("id", matched_blocks)
    )
    n_paired_blocks = unmatched_blocks + when(is_unmatched, matched_blocks).otherwise(0)

    def link_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        probes = np.flatnonzero(tile["probe"].to_numpy())
        new_labels = _merge_labels(
            tile, labels, probes, tile["target"].to_numpy(), minhash
        )
        edges = np.unique(
            np.stack([labels, new_labels])[:, labels != new_labels], axis=1
        )
        return pa.table({"id": edges[0], "label": edges[1]})

    tiles = replicate_to_tiles(sized.join(sets, "id"), block_id, n_paired_blocks)
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        link_tile, "id long, label long"
    )


def _merge_labels(
    tile: pa.Table,
    labels: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    minhash: MinHash,
) -> np.ndarray:
    """Merge matching rows under their smallest label, skipping pairs that already share a label."""
    labels, targets = labels.copy(), targets.copy()
    signatures = batches.utf8_bytes(tile["signature"].combine_chunks())[0]
    signatures = signatures.view(np.uint32).reshape(len(tile), -1)
    data, offsets = batches.utf8_bytes(tile["shingles"].combine_chunks())
    encoded = pa.array(data.view(np.uint64)).dictionary_encode()
    sizes = np.diff(offsets) // 8
    sets = batches.to_list_array(encoded.indices, sizes)
    in_probe = np.zeros(len(encoded.dictionary), bool)

    for row in probes:
        targets[row] = False
        candidates = np.flatnonzero(targets & (labels != labels[row]))
        agreement = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[agreement >= minhash.least_agreement]
        if not len(candidates):
            continue
        probe_set = sets[row].values.to_numpy()
        candidate_sets = sets.take(candidates)
        in_probe[probe_set] = True
        hits = in_probe.take(candidate_sets.values.to_numpy())
        in_probe[probe_set] = False
        overlap = np.add.reduceat(
            hits, candidate_sets.offsets.to_numpy()[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= minhash.percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
