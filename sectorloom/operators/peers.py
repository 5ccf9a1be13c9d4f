"""Find the peers whose returns are most correlated with each series.

Each series is aggregated to one row with an array of returns and assigned to a block. Each task
correlates two blocks using matrix multiplication and keeps only the top peers per series. This
avoids materialising a table of all pairs, or of all pairs by day.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorloom.functions import rolling
from sectorloom.models import tasks
from sectorloom.operators.ranking import rank_within_groups
from sectorloom.series import Series

SERIES_PER_BLOCK = 500

# Returns with at most this standard deviation are treated as constant, to allow for rounding error.
MIN_STDDEV = 1e-9

# Correlations that are equal when rounded to this many decimals are treated as ties.
RANKING_DECIMALS = 6


def collect_return_arrays(df: DataFrame, series: Series) -> DataFrame:
    """Collect each series' log returns into one row with ``days`` and ``returns`` arrays.

    ``series`` must have exactly one key column.
    """
    (key,) = series.keys
    point = F.struct(F.unix_date(series.time).alias("days"), "returns")
    return (
        df.withColumn("returns", rolling.log_returns(series))
        .where(F.isnotnull("returns"))
        .groupBy(key)
        .agg(F.collect_list(point).alias("points"))
        .select(F.col(key).alias("name"), "points.days", "points.returns")
    )


def find_top_correlated_peers(
    return_arrays: DataFrame, top_n: int, block_size: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Return ``name, peer_rank, peer, n_days, correlation`` for each series' ``top_n`` peers.

    ``return_arrays`` is the materialised output of :func:`collect_return_arrays`. Each pair is
    correlated over its overlapping days and skipped if either series is constant on those days.
    Ties are broken by peer name, ascending.
    """
    n_blocks = max(math.ceil(return_arrays.count() / block_size), 1)
    block_id = F.pmod(F.hash("name"), F.lit(n_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = return_arrays.withColumns({"block": block_id, "peer_block": all_block_ids})
    right = return_arrays.withColumns({"block": all_block_ids, "peer_block": block_id})

    def correlate_blocks(block: pa.Table, peer_block: pa.Table) -> tasks.Columns:
        peer_block = peer_block.sort_by("name")
        days = np.union1d(
            *(side["days"].combine_chunks().flatten() for side in (block, peer_block))
        )
        n_days, correlation = _pairwise_correlations(
            _to_return_matrix(block, days), _to_return_matrix(peer_block, days)
        )
        correlation[
            block["name"].to_numpy()[:, None] == peer_block["name"].to_numpy()
        ] = np.nan
        top_indices = np.argsort(-correlation.round(RANKING_DECIMALS), kind="stable")[
            :, :top_n
        ]
        row_idx, rank_idx = np.nonzero(
            np.isfinite(np.take_along_axis(correlation, top_indices, axis=1))
        )
        pair_idx = row_idx, top_indices[row_idx, rank_idx]
        names = {
            "name": block["name"].take(row_idx),
            "peer": peer_block["name"].take(pair_idx[1]),
        }
        return names | {
            "n_days": n_days[pair_idx].astype(int),
            "correlation": correlation[pair_idx],
        }

    schema_source = return_arrays.withColumn("peer", F.col("name"))
    result_schema = tasks.build_result_schema(
        schema_source, ["name", "peer"], "n_days bigint, correlation double"
    )
    candidates = tasks.map_groups_with_model(
        left, right, ["block", "peer_block"], correlate_blocks, result_schema
    )
    order = [F.round("correlation", RANKING_DECIMALS).desc(), "peer"]
    return rank_within_groups(candidates, ["name"], order, "peer_rank", top_n).select(
        "name", "peer_rank", "peer", "n_days", "correlation"
    )


def _to_return_matrix(block: pa.Table, days: np.ndarray) -> np.ndarray:
    series_days, returns = (
        block[name].combine_chunks() for name in ("days", "returns")
    )
    matrix = np.full((len(block), len(days)), np.nan)
    indices = series_days.value_parent_indices().to_numpy(), days.searchsorted(
        series_days.flatten()
    )
    matrix[indices] = returns.flatten()
    return matrix


def _pairwise_correlations(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation count and Pearson correlation for each pair of ``x`` and ``y`` rows.

    Each pair uses only the columns in which neither row is NaN.
    """
    mask_x, mask_y = (np.isfinite(matrix).astype(float) for matrix in (x, y))
    a, b = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (x, y)
    )
    n = mask_x @ mask_y.T
    inv_n = 1 / np.maximum(n, 1)
    sum_a, sum_b = a @ mask_y.T, mask_x @ b.T
    sum_sq_a = np.square(a) @ mask_y.T - sum_a * sum_a * inv_n
    sum_sq_b = mask_x @ np.square(b).T - sum_b * sum_b * inv_n
    comoment = a @ b.T - sum_a * sum_b * inv_n

    # The subtractions above suffer catastrophic cancellation when the overlapping values are far
    # from a series' median, so recompute those pairs directly.
    is_unstable = (1e5 * sum_sq_a < sum_a * sum_a * inv_n) | (
        1e5 * sum_sq_b < sum_b * sum_b * inv_n
    )
    for i, j in zip(*np.nonzero(is_unstable & (n > 1))):
        overlap = np.isfinite(x[i] + y[j])
        scatter_matrix = np.cov(x[i, overlap], y[j, overlap]) * (n[i, j] - 1)
        sum_sq_a[i, j], comoment[i, j], _, sum_sq_b[i, j] = scatter_matrix.ravel()

    has_variance = (n > 1) & (np.minimum(sum_sq_a, sum_sq_b) > (n - 1) * MIN_STDDEV**2)
    return n, (
        comoment / np.sqrt(np.where(has_variance, sum_sq_a * sum_sq_b, np.nan))
    ).clip(-1, 1)
