"""Exact top-k search using branch and bound over vectors in a columnar layout.

Scores are accumulated one block of dimensions at a time (de Vries et al., 2002). By Cauchy-Schwarz,
the remaining dimensions add at most the product of the two remaining norms. Candidates whose upper
bound is below a query's k-th best score are pruned, and the rest are compacted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sectorloom.llm.arrays import concat_ranges
from sectorloom.session import get_task_count

BLOCK_VALUES = 2**21
DIMENSION_BLOCKS = 8
QUERY_BATCH = 256
MAX_CHUNK = 2048

# Below this fraction of unpruned pairs, a sparse pair list is cheaper than dense matrix products.
SPARSE_THRESHOLD = 0.05

# Bounds are relaxed by this fraction of the norm product so rounding never prunes a true result.
ROUNDING_TOLERANCE = 1e-9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    exclude_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact
    longs if both contain integers, otherwise doubles. Pass unit vectors for cosine similarity.
    Both sides are partitioned into blocks of about ``block_values`` elements. Each pair of query
    and candidate blocks (a tile) is searched separately, and Spark merges the per-tile results.

    Ties are broken by ascending ``vec_id``, and a query gets fewer than ``k`` rows if there are
    too few candidates. Rows with a null id, a null vector or a null or non-finite element are
    dropped. Duplicate ids keep the lexicographically greatest vector. Shorter and empty vectors
    are zero-padded. If either input is empty, so is the result. The job fails if an integer score
    overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = map(
        _shape, (queries, candidates)
    )
    block_rows = math.ceil(block_values / max(query_dim, candidate_dim, k))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    grid_rows = math.ceil(max(n_queries, 1) / block_rows)
    grid_cols = math.ceil(max(n_candidates / block_rows, parallelism / grid_rows))

    def group_by_tile(vectors: DataFrame, row: Column, column: Column) -> GroupedData:
        assigned = _clean_vectors(vectors, score_type).select(
            "*", row.alias("row"), column.alias("column")
        )
        tile_id = F.col("row") * grid_cols + F.col("column")
        tiled = assigned.select("vec_id", "embedding", tile_id.alias("tile"))
        n_tasks = min(
            grid_rows * grid_cols, get_task_count(vectors.sparkSession, waves=4)
        )
        return tiled.repartitionById(n_tasks, "tile").groupBy("tile")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        id_type = pa.int64()
        arrow_score_type = pa.int64() if score_type == "long" else pa.float64()
        schema = pa.schema(
            {"query_id": id_type, "vec_id": id_type, "score": arrow_score_type}
        )
        results = (
            _search_tile(left, right, k, exclude_own)
            if len(left) and len(right)
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(batch, schema) for batch in results], schema
        )

    query_tiles = group_by_tile(
        queries, _hash_block_id(grid_rows), _explode_block_ids(grid_cols)
    )
    tiles = query_tiles.cogroup(
        group_by_tile(
            candidates, _explode_block_ids(grid_rows), _hash_block_id(grid_cols)
        )
    )
    tile_top_k = tiles.applyInArrow(
        search, f"query_id long, vec_id long, score {score_type}"
    )
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tile_top_k.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _clean_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{element_type}>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("embedding"))
    )


def _shape(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("embedding")))).first()


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


@dataclass(frozen=True)
class VerticalBlock:
    """Vectors in a columnar layout, indexed as ``values[dimension block, dimension, vector]``.

    ``remaining[b]`` is each vector's norm over dimension blocks ``b`` onwards. ``rows`` holds the
    original vectors, which are used to compute exact scores after pruning.
    """

    ids: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rows: np.ndarray, order: np.ndarray) -> VerticalBlock:
        """Build a block by transposing ``rows`` and permuting the dimensions by ``order``."""
        values = (
            rows.T[order]
            .astype(float, copy=False)
            .reshape(DIMENSION_BLOCKS, -1, len(ids))
        )
        squared_norms = np.vstack(
            [np.einsum("bdv,bdv->bv", values, values), np.zeros(len(ids))]
        )
        return cls(
            ids, rows, values, np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        )

    def __getitem__(self, key: slice) -> VerticalBlock:
        return VerticalBlock(
            self.ids[key], self.rows[key], self.values[..., key], self.remaining[:, key]
        )


def prune_candidate_pairs(
    queries: VerticalBlock, candidates: VerticalBlock, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the query-candidate pairs whose score may reach the query's threshold."""
    thresholds = (
        thresholds
        - ROUNDING_TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    )
    active_idx = np.arange(len(candidates.ids))
    partial_scores = np.zeros((len(thresholds), len(active_idx)))
    for n_scanned in range(1, DIMENSION_BLOCKS + 1):
        partial_scores += (
            queries.values[n_scanned - 1].T
            @ candidates.values[n_scanned - 1][:, active_idx]
        )
        upper_bound = partial_scores + np.outer(
            queries.remaining[n_scanned], candidates.remaining[n_scanned, active_idx]
        )
        pair_mask = ~(upper_bound < thresholds[:, None])
        if np.count_nonzero(pair_mask) <= SPARSE_THRESHOLD * pair_mask.size:
            break
        if not (col_mask := pair_mask.any(axis=0)).all():
            active_idx = active_idx[col_mask]
            partial_scores = partial_scores[:, col_mask]
            pair_mask = pair_mask[:, col_mask]

    query_idx, col_idx = np.nonzero(pair_mask)
    candidate_idx = active_idx[col_idx]
    partial_scores = partial_scores[query_idx, col_idx]
    for block in range(n_scanned, DIMENSION_BLOCKS):
        factors = (
            queries.values[block][:, query_idx],
            candidates.values[block][:, candidate_idx],
        )
        partial_scores += np.einsum("dp,dp->p", *factors)
        remaining_bound = (
            queries.remaining[block + 1, query_idx]
            * candidates.remaining[block + 1, candidate_idx]
        )
        pair_mask = ~(partial_scores + remaining_bound < thresholds[query_idx])
        query_idx = query_idx[pair_mask]
        candidate_idx = candidate_idx[pair_mask]
        partial_scores = partial_scores[pair_mask]
    return query_idx, candidate_idx


def _search_tile(
    left: pa.Table, right: pa.Table, k: int, exclude_own: bool
) -> Iterator[list]:
    tables = left, right.sort_by("vec_id")
    vectors = [table["embedding"].combine_chunks() for table in tables]
    max_dim = max(1, *(side.value_lengths().to_numpy().max() for side in vectors))
    width = DIMENSION_BLOCKS * math.ceil(max_dim / DIMENSION_BLOCKS)
    matrices = [_pad_vectors(side, width) for side in vectors]
    dims_by_norm = np.argsort(
        -np.prod([np.linalg.norm(m, axis=0) for m in matrices], axis=0)
    )
    queries, candidates = (
        VerticalBlock.of(table["vec_id"].to_numpy(), rows, dims_by_norm)
        for table, rows in zip(tables, matrices)
    )
    for start in range(0, len(left), QUERY_BATCH):
        yield _scan_top_k(
            queries[start : start + QUERY_BATCH], candidates, k, exclude_own
        )


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    rows = np.zeros((len(vectors), width), values.dtype)
    rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return rows


def _scan_top_k(
    queries: VerticalBlock, candidates: VerticalBlock, k: int, exclude_own: bool
) -> list:
    """Scan the candidates by ascending id, in chunks that grow as the bounds tighten."""
    query_idx, match_ids, scores = (
        np.zeros(0, int),
        np.zeros(0, int),
        np.zeros(0, queries.rows.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    # Later candidates lose ties, so an integer score must beat the k-th best by at least one.
    margin = int(scores.dtype.kind == "i")
    start = 0
    while start < len(candidates.ids):
        chunk = candidates[start : start + min(start + k + 1, MAX_CHUNK)]
        start += len(chunk.ids)
        new_query_idx, candidate_idx = prune_candidate_pairs(queries, chunk, thresholds)
        if exclude_own:
            not_self = queries.ids[new_query_idx] != chunk.ids[candidate_idx]
            new_query_idx = new_query_idx[not_self]
            candidate_idx = candidate_idx[not_self]
        query_idx, match_ids = np.append(query_idx, new_query_idx), np.append(
            match_ids, chunk.ids[candidate_idx]
        )
        scores = np.concatenate(
            [
                scores,
                *_inner_products(
                    queries.rows, new_query_idx, chunk.rows, candidate_idx
                ),
            ]
        )

        order = np.lexsort((match_ids, -scores, query_idx))
        rank = concat_ranges(0, np.bincount(query_idx))
        kth_idx = order[rank == k - 1]
        thresholds[query_idx[kth_idx]] = scores[kth_idx] + margin
        query_idx, match_ids, scores = (
            column[order[rank < k]] for column in (query_idx, match_ids, scores)
        )
    return [queries.ids[query_idx], match_ids, scores]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = math.ceil(BLOCK_VALUES / left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        factors = left[left_idx[batch]], right[right_idx[batch]]
        scores = np.multiply(*factors).sum(axis=1)
        if scores.dtype.kind == "i":
            float_scores = np.multiply(*factors, dtype=float).sum(axis=1)
            if (np.abs(float_scores - scores) > 2.0**63).any():
                raise OverflowError(
                    "an inner product exceeds 64 bits; pass the vectors as doubles"
                )
        yield scores
