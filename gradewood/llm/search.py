"""Exact top-k vector search that prunes candidates using segment statistics.

If two vectors are split into segments of length n, their squared distance is at least the sum over
the segments of n * ((difference of means)^2 + (difference of standard deviations)^2). Shorter
segments give a tighter bound (Hwang et al., "A Fast Nearest Neighbor Search Algorithm by Nonlinear
Embedding", 2012). The statistics preserve the vector's norm, so they also give an upper bound on
the inner product.

Query blocks are paired with candidate blocks in tasks of bounded size. Each task prunes, coarse to
fine, the pairs that cannot beat a query's k-th best score, then scores the remaining pairs exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from gradewood.sources.scratch import materialize

METRICS = ("inner_product", "euclidean")
SEGMENT_COUNTS = (1, 4, 16)
# Block sizes, measured in vector components.
QUERY_BLOCK = 2**18
CANDIDATE_BLOCK = 2**20

_QUERY_TILE_SIZE = 128
_CANDIDATE_TILE_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9
# Above this fraction of unpruned pairs in a tile, a matrix product is faster than gathering them.
_DENSITY_THRESHOLD = 1 / 32


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_own: bool = True,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both DataFrames need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product, or the negative squared distance for "euclidean". It is a double, so it is exact for
    integers below 2**53. Ties go to the smaller id. `exclude_own` excludes self-matches by id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    queries, candidates = materialize(_clean_vectors(queries)), materialize(
        _clean_vectors(candidates)
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    max_segments = SEGMENT_COUNTS[-1]
    dim = max_segments * math.ceil(max(query_dim, candidate_dim) / max_segments)
    n_query_blocks = max(1, math.ceil(n_queries * dim / QUERY_BLOCK))
    n_candidate_blocks = max(1, math.ceil(n_candidates * dim / CANDIDATE_BLOCK))

    def assign_blocks(
        df: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        padding = array_repeat(lit(0.0), dim - size("vector"))
        return df.select(
            query_block.alias("query_block"),
            candidate_block.alias("candidate_block"),
            lit(is_query).alias("is_query"),
            "id",
            concat("vector", padding).alias("vector"),
        )

    def search_blocks(rows: pa.Table) -> pa.Table:
        query_block = _VectorBlock(rows.filter(rows["is_query"]), dim)
        candidate_block = _VectorBlock(rows.filter(pc.invert(rows["is_query"])), dim)
        return _BlockSearch(query_block, candidate_block, k, metric, exclude_own).run()

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        assign_blocks(
            queries,
            True,
            _assign_block_id(n_query_blocks),
            _explode_block_ids(n_candidate_blocks),
        )
        .union(
            assign_blocks(
                candidates,
                False,
                _explode_block_ids(n_query_blocks),
                _assign_block_id(n_candidate_blocks),
            )
        )
        .groupBy("query_block", "candidate_block")
        .applyInArrow(search_blocks, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, n_segments: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    length = vectors.shape[1] // n_segments
    segments = vectors.reshape(len(vectors), n_segments, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid = typed.filter(isnotnull("id") & is_finite)
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_block_id(n_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics from coarse to fine."""

    def __init__(self, rows: pa.Table, dim: int) -> None:
        rows = rows.sort_by("id")
        self.ids = rows["id"].to_numpy()
        self.vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dim)
        self.squares = np.square(self.vectors).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, count) for count in SEGMENT_COUNTS
        ]


class _BlockSearch:
    """Top-k search over one pair of blocks. `rows` index queries and `columns` index candidates."""

    def __init__(
        self,
        queries: _VectorBlock,
        candidates: _VectorBlock,
        k: int,
        metric: str,
        exclude_own: bool,
    ) -> None:
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._by_distance = metric == "euclidean"
        self._exclude_own = exclude_own

    def run(self) -> pa.Table:
        query_indices = np.arange(len(self._queries.ids))
        tiles = np.split(
            query_indices, query_indices[_QUERY_TILE_SIZE::_QUERY_TILE_SIZE]
        )
        rows, columns, scores = map(np.concatenate, zip(*map(self._best, tiles)))
        ids = {
            "query_id": self._queries.ids[rows],
            "vec_id": self._candidates.ids[columns],
        }
        return pa.table(ids | {"score": scores})

    def _best(self, query_tile: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return query indices, candidate indices and scores of the top k per query in a tile."""
        best = query_tile[:0], query_tile[:0], np.empty(0)
        thresholds = np.full(len(self._queries.ids), -np.inf)
        for candidate_tile in self._candidate_tiles():
            new_pairs = self._better_pairs(query_tile, candidate_tile, thresholds)
            rows, columns, scores = map(np.concatenate, zip(best, new_pairs))
            order = np.lexsort((columns, -scores, rows))
            rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            top_indices = order[rank < self._k]
            kth_indices = order[rank == self._k - 1]
            best = rows[top_indices], columns[top_indices], scores[top_indices]
            thresholds[rows[kth_indices]] = scores[kth_indices]
        return best

    def _candidate_tiles(self) -> Iterator[np.ndarray]:
        """Yield tiles of candidate indices, starting small to set a pruning threshold early."""
        start, total = 0, len(self._candidates.ids)
        while start < total:
            end = min(total, start + min(_CANDIDATE_TILE_SIZE, start + self._k + 1))
            yield np.arange(start, end)
            start = end

    def _better_pairs(
        self, rows: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        queries = self._queries
        candidates = self._candidates
        tolerance = _ROUNDING_TOLERANCE * (
            queries.squares + candidates.squares[columns].max()
        )
        mask = np.ones((len(rows), len(columns)), dtype=bool)
        for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
            bounds = self._score(
                query_stats[rows] @ candidate_stats[columns].T, rows[:, None], columns
            )
            mask &= bounds >= (thresholds - tolerance)[rows, None]
            row_mask = mask.any(axis=1)
            column_mask = mask.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            mask = mask[row_mask].compress(column_mask, axis=1)

        if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
            products = queries.vectors[rows] @ candidates.vectors[columns].T
            mask &= (
                self._score(products, rows[:, None], columns)
                >= (thresholds - tolerance)[rows, None]
            )
        row_indices, column_indices = np.nonzero(mask)
        rows = rows[row_indices]
        columns = columns[column_indices]
        scores = self._score(self._products(rows, columns), rows, columns)
        # Candidates are visited in id order and ties go to the smaller id, so compare strictly.
        is_better = scores > thresholds[rows]
        if self._exclude_own:
            is_better &= queries.ids[rows] != candidates.ids[columns]
        return rows[is_better], columns[is_better], scores[is_better]

    def _products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute inner products per pair, since matrix product rounding can vary by position."""
        products = np.empty(len(rows))
        for start in range(0, len(rows), _CANDIDATE_TILE_SIZE):
            batch = slice(start, start + _CANDIDATE_TILE_SIZE)
            terms = (
                self._queries.vectors[rows[batch]]
                * self._candidates.vectors[columns[batch]]
            )
            products[batch] = terms.sum(axis=1)
        return products

    def _score(
        self, products: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        if self._by_distance:
            return (
                2 * products
                - self._queries.squares[rows]
                - self._candidates.squares[columns]
            )
        return products
