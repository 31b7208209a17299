"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors have the same nearest reference points (*pivots*). Each vector is added to the
inverted lists of its nearest pivots. Two vectors in a list are a candidate pair if they share
enough pivots, and are linked if their cosine similarity meets the threshold. Identical vectors are
deduplicated before indexing, and long lists are compared in tiles. Each tile returns a link count
and a component label per vector rather than the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketlake.llm import batches
from marketlake.llm.components import with_components
from marketlake.llm.groups import replicate_to_tiles, hash_bucket, with_group_totals
from marketlake.llm.tables import bounded_sample
from marketlake.llm.vectors import as_matrix, count_and_dimension, vectors_by_id
from marketlake.sources.scratch import materialize, working_tables

_SCORE_BATCH_SIZE = 1_000_000
_PATCH_ROWS = 1_024
_FEW_PIVOTS = 256


@dataclass(frozen=True)
class PivotIndex:
    """Cosine similarity threshold and sizing parameters for the index.

    Each vector is assigned at least ``nearest`` pivots, and a candidate pair must have ``shared``
    pivots in common. Pivots are drawn from a sample that grows with the square root of the row
    count, up to ``max_pivots`` rows. A tile compares two blocks of about ``block_components``
    vector components each.
    """

    min_cosine: float = 0.9
    nearest: int = 8
    shared: int = 2
    max_pivots: int = 16_384
    block_components: int = 2_000_000

    def nearest_of(self, num_pivots: int) -> int:
        """Return how many nearest pivots to assign to each vector, given the total pivot count.

        With more pivots, linked vectors are less likely to share their nearest ones. To compensate,
        ``nearest`` is scaled by the logarithm of the pivot count above 256 pivots.
        """
        scale = math.log2(max(num_pivots, _FEW_PIVOTS)) / math.log2(_FEW_PIVOTS)
        return min(math.ceil(self.nearest * scale), num_pivots)


def find_near_duplicate_vectors(
    df: DataFrame,
    index: PivotIndex = PivotIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per integer id with ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that vector is marked as
    kept. Every link meets ``min_cosine`` in double precision, but some links may be missed; see
    :func:`measure_link_recall`.

    Null vectors, zero vectors and vectors with a null or non-finite element have no links. Rows
    with a null id are dropped, and duplicate ids resolve to the greatest vector. Shorter vectors
    are zero-padded, other columns are ignored, and empty input produces empty output.
    """
    with working_tables() as store:
        vectors = store(vectors_by_id(df, id_col, vector_col))
        digest = struct(xxhash64("vector"), xxhash64(size("vector"), "vector"))
        nonzero = _drop_zero_vectors(vectors).withColumn("digest", digest)
        exact_groups = store(
            with_group_totals(
                nonzero, "digest", "id", first=F.min("id"), copies=count("*")
            )
        )
        distinct = exact_groups.filter("id = first").select("id", "copies", "vector")
        num_vectors, dim = count_and_dimension(distinct)
        pivots = _choose_pivots(distinct, num_vectors, dim, index)
        indexed = store(_with_nearest_pivots(distinct, pivots, index))
        matches = store(_search_inverted_lists(indexed, dim, index))

        # A vector's link count covers its exact duplicates plus the links of their representative.
        partial_counts = exact_groups.select(
            "id", "first", lit(1).alias("links")
        ).unionByName(
            matches.select(col("id").alias("first"), "links"), allowMissingColumns=True
        )
        link_counts = with_group_totals(
            partial_counts, "first", "id", n_links=F.sum("links") - 1
        )
        nodes = vectors.select("id").join(
            link_counts.select("id", "n_links"), "id", "left"
        )
        links = matches.select("id", "label").union(exact_groups.select("id", "first"))
        components = with_components(nodes.fillna({"n_links": 0}), links, store)
        return materialize(
            components.select(
                col("id").alias(id_col), "n_links", "component_id", "kept"
            )
        )


def measure_link_recall(
    df: DataFrame,
    groups: DataFrame,
    index: PivotIndex = PivotIndex(),
    every: int = 100,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the fraction of true links found in ``groups`` for ids divisible by ``every``.

    The ground truth is a blockwise brute-force comparison of the sampled rows against all rows.
    Recall is 1 if there are no true links.
    """
    with working_tables() as store:
        vectors = store(_drop_zero_vectors(vectors_by_id(df, id_col, vector_col)))
        num_vectors, dim = count_and_dimension(vectors)
        is_query = col("id") % every == 0
        query_blocks = (
            math.ceil(vectors.filter(is_query).count() * dim / index.block_components)
            or 1
        )
        other_blocks = math.ceil(num_vectors * dim / index.block_components) or 1
        tiles = replicate_to_tiles(
            vectors,
            when(is_query, hash_bucket("id", query_blocks)).otherwise(
                query_blocks + hash_bucket("id", other_blocks)
            ),
            query_blocks + when(is_query, other_blocks).otherwise(0),
        )

        def count_links(tile: pa.Table) -> pa.Table:
            sampled = tile["id"].to_numpy() % every == 0
            matrix = as_matrix(tile["vector"], dim)
            num_links = 0
            for probes, targets, pair_mask in _iter_tile_chunks(tile):
                linked = pair_mask & (
                    _cosine_similarities(matrix[probes], matrix[targets])
                    >= index.min_cosine
                )
                num_links += (
                    linked[sampled[probes]].sum() + linked[:, sampled[targets]].sum()
                )
            return pa.table({"links": [num_links]})

        tile_counts = tiles.groupBy("low", "high").applyInArrow(
            count_links, "links long"
        )
        true_links = tile_counts.agg(F.sum("links")).first()[0]
    found_links = (
        groups.filter(col(id_col) % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links else 1.0


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(exists("vector", lambda x: x != 0))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two (an exact operation) so squares do not overflow or underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _choose_pivots(
    vectors: DataFrame, num_vectors: int, dim: int, index: PivotIndex
) -> np.ndarray:
    """Sample and normalize pivots, skipping any that are too close to an already selected pivot.

    Many pivots within one near-duplicate cluster would spread its members across inverted lists.
    """
    sample_size = min(
        math.ceil(index.nearest * math.sqrt(num_vectors) / 2), index.max_pivots
    )
    sample = bounded_sample(vectors, sample_size, "id").toArrow()["vector"]
    sample = _rescale_rows(as_matrix(sample, dim))
    pivots, num_pivots = np.empty_like(sample), 0
    for candidate in sample / np.linalg.norm(sample, axis=1, keepdims=True):
        if (pivots[:num_pivots] @ candidate < 2 * index.min_cosine - 1).all():
            pivots[num_pivots], num_pivots = candidate, num_pivots + 1
    return pivots[:num_pivots]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add a ``pivots`` column with the indices of each vector's nearest pivots, nearest first."""
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
    (num_pivots, dim), num_nearest = pivots.shape, index.nearest_of(len(pivots))

    def iter_permutations(column: pa.Array) -> Iterator[np.ndarray]:
        step = max(_SCORE_BATCH_SIZE // num_pivots, 1)
        for start in range(0, len(column), step):
            distances = (
                -_rescale_rows(as_matrix(column.slice(start, step), dim))
                @ pivots_bc.value.T
            )
            closest = np.argpartition(distances, num_nearest - 1, axis=1)[
                :, :num_nearest
            ]
            order = np.take_along_axis(distances, closest, axis=1).argsort(axis=1)
            yield np.take_along_axis(closest, order, axis=1).astype(np.int32)

    def find_nearest_pivots(column: pa.Array) -> pa.Array:
        return batches.matrix_to_list_array(
            np.concatenate(list(iter_permutations(column)))
        )

    return vectors.withColumn(
        "pivots", arrow_udf(find_nearest_pivots, "array<int>")("vector")
    )


def _search_inverted_lists(
    indexed: DataFrame, dim: int, index: PivotIndex
) -> DataFrame:
    """Return ``id``, the ``links`` count and the component ``label`` per tile and linked vector.

    Each pair is evaluated only in the list of its lowest common pivot. When several shared pivots
    are required, that cannot be one of a vector's ``shared - 1`` highest-numbered pivots, so those
    postings are skipped.
    """
    num_lists = greatest(size("pivots") - index.shared + 1, lit(1))
    postings = indexed.withColumn(
        "pivot", explode(F.slice(sort_array("pivots"), 1, num_lists))
    )
    num_blocks = ceil(count("*") * dim / index.block_components).alias("blocks")
    inverted_lists = postings.join(
        broadcast(postings.groupBy("pivot").agg(num_blocks)), "pivot"
    )
    tiles = replicate_to_tiles(
        inverted_lists, hash_bucket("id", col("blocks")), col("blocks")
    ).drop("blocks")

    def find_links(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        matrix = as_matrix(tile["vector"], dim)
        list_pivot = tile["pivot"][0].as_py()
        pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
        labels = ids
        link_counts = np.zeros(len(ids), np.int64)
        for probes, targets, pair_mask in _iter_tile_chunks(tile):
            pair_mask &= _candidate_mask(
                pivots[probes], pivots[targets], list_pivot, index.shared
            )
            row_mask = pair_mask.any(axis=1)
            col_mask = pair_mask.any(axis=0)
            probes = probes[row_mask]
            targets = targets[col_mask]
            pair_mask = pair_mask[row_mask][:, col_mask]
            linked = pair_mask & (
                _cosine_similarities(matrix[probes], matrix[targets])
                >= index.min_cosine
            )
            if linked.any():
                row, column = np.nonzero(linked)
                src = np.concatenate([probes[row], targets[column]])
                dst = np.concatenate([targets[column], probes[row]])
                np.add.at(link_counts, src, copies[dst])
                labels = _label_components(labels, src, dst)
        return pa.table({"id": ids, "links": link_counts, "label": labels}).filter(
            link_counts > 0
        )

    by_tile = tiles.groupBy("pivot", "low", "high")
    return by_tile.applyInArrow(find_links, "id long, links long, label long")


def _iter_tile_chunks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of probe and target row indices, with a mask that selects each pair once."""
    probes, targets = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("probe", "target")
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    for probe_start in range(0, len(probes), _PATCH_ROWS):
        for target_start in range(
            probe_start if is_diagonal else 0, len(targets), _PATCH_ROWS
        ):
            left = probes[probe_start:][:_PATCH_ROWS]
            right = targets[target_start:][:_PATCH_ROWS]
            yield left, right, (left[:, None] < right) | (not is_diagonal)


def _candidate_mask(
    probes: np.ndarray, targets: np.ndarray, list_pivot: int, min_shared: int
) -> np.ndarray:
    """Flag pairs that share at least ``min_shared`` pivots, the lowest being ``list_pivot``."""
    pivot_ids, codes = np.unique(np.vstack([probes, targets]), return_inverse=True)
    num_nearest = probes.shape[1]
    probes, targets = np.split(codes.reshape(-1, num_nearest), [len(probes)])
    # A shared pivot below list_pivot outweighs all others combined, so the sum detects it.
    weights = np.where(pivot_ids < list_pivot, num_nearest + 1, 1)
    postings = np.zeros(
        (len(pivot_ids), len(targets)),
        np.min_scalar_type(num_nearest * (num_nearest + 1)),
    )
    postings[targets, np.arange(len(targets))[:, None]] = weights[targets]
    overlap = sum(postings[pivot_codes] for pivot_codes in probes.T)
    return (overlap >= min(min_shared, num_nearest)) & (overlap <= num_nearest)


def _label_components(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row with the smallest id in its connected component.

    ``src`` and ``dst`` are row indices and must list each edge in both directions.
    """
    unique_ids, codes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    src = codes[src]
    dst = codes[dst]
    while len(src):
        np.minimum.at(roots, src, dst)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return unique_ids[roots[codes]]
