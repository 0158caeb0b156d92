"""Exact top-k inner product search using a pivot-based distance index.

Each vector x is indexed by its nearest pivot p and its distance to that pivot. For a query q, the triangle
inequality gives |q - x| >= ||q - p| - |x - p||, and dot(q, x) = (|q|^2 + |x|^2 - |q - x|^2) / 2. Only vectors
in an annulus around the query's own pivot distance can therefore beat the current k-th best score, and the
annulus narrows as that score increases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wattmill.llm.buffers import positions_within_runs
from wattmill.llm.corpus import broadcast_with_code
from wattmill.operators.joins import lookup_join
from wattmill.operators.numbering import with_row_number
from wattmill.sources.workspace import materialized

SAMPLE_ROWS = 20_000
MAX_PIVOTS = 1024
KMEANS_ITERATIONS = 8
PIVOT_ROWS = 2048
# A query is shuffled once per shell it probes, so make shells as large as is practical for a single row.
SHELL_COMPONENTS = 1 << 21
MIN_ANNULI_PER_SHELL = 8
MAX_ANNULUS_ROWS = 256
DISTANCE_BATCH_ROWS = 2048
QUERY_BLOCK_SIZE = 512
MAX_BROADCAST_SHELLS = 500_000
# Relative tolerance added to the pruning bounds so that rounding error never prunes a tie.
EPSILON = 1e-6

_NO_SCORE = np.iinfo(np.int64).min
_SHELL_SCHEMA = "shell bigint, pivot int, near double, far double, max_square double, ids binary, vectors binary"
_QUERY_BLOCK_SCHEMA = "pivot int, nearest double, farthest double, query_ids binary, queries binary, floors binary"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null, non-finite or out-of-range values become null."""
    scaled = transform(embedding, lambda value: value.cast("double") * scale)
    return transform(scaled, lambda value: when(F.abs(value) < 2.0**62, floor(value)))


@dataclass(frozen=True)
class PivotIndex:
    """Vector index partitioned into ``shells``, each a chunk of one pivot's vectors sorted by distance."""

    pivots: np.ndarray
    shells: DataFrame

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        shell_rows: int | None = None,
    ) -> "PivotIndex":
        """Build an index from ``vec_id`` and integer ``vector`` columns; see :func:`quantize`.

        Up to ``MAX_PIVOTS`` pivots are fitted by k-means on at most ``sample_rows`` vectors. They affect
        performance only, not results. Skewed pivots and heavily duplicated vectors are split across more
        shells of ``shell_rows`` rows. By default, a shell holds ``SHELL_COMPONENTS`` vector components.

        Rows with a null id, vector or component are dropped, as are vectors large enough to overflow a
        64-bit score. Short vectors are zero-padded. Duplicate ids are resolved by keeping the greatest
        vector. Empty input produces an index that returns no results.
        """
        valid_df = materialized(_clean_vectors(vectors_df))
        count, dim = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
        sample_key = pmod(xxhash64("vec_id"), max(count, 1))
        sample = (
            valid_df.filter(sample_key < sample_rows)
            .orderBy(sample_key, "vec_id")
            .limit(sample_rows)
            .toArrow()
        )
        dim = dim or 1
        shell_rows = shell_rows or max(SHELL_COMPONENTS // dim, 1)
        points = _to_matrix(sample["vector"].combine_chunks(), dim)
        pivots = _k_means(
            points.astype(float),
            min(count // min(shell_rows, PIVOT_ROWS) + 1, MAX_PIVOTS),
        )

        pivots_bc = broadcast_with_code(vectors_df.sparkSession, pivots)
        assigned_df = valid_df.mapInArrow(
            partial(_assign_pivots, pivots=pivots_bc),
            "vec_id bigint, vector array<bigint>, pivot int, distance double",
        )
        ranked_df = with_row_number(
            materialized(assigned_df), ["pivot", "distance", "vec_id"], "place"
        )
        by_shell = ranked_df.groupBy("pivot", expr(f"place DIV {shell_rows}"))
        return cls(
            pivots,
            materialized(
                by_shell.applyInArrow(
                    lambda table: _pack_shell(table, dim), _SHELL_SCHEMA
                )
            ),
        )

    def search(self, queries_df: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries use the same schema and cleaning rules as indexed rows. A query never matches its own id
        and returns fewer than ``k`` rows if there are too few vectors. Ties go to the smaller ``vec_id``.

        Each query probes its nearest pivot first, then only the shells that can still reach its k-th score.
        Queries are deduplicated by vector and shuffled to the shells in blocks, so their number is unlimited.
        """
        queries_df = materialized(_clean_vectors(queries_df))
        distinct_df = materialized(
            queries_df.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
        )
        # Fetch k + 1 hits because one of them may be a self-match, which is filtered out below.
        hit = struct("rank", "vec_id", "score")
        hits_df = (
            self._top(distinct_df, k + 1)
            .groupBy("query_id")
            .agg(sort_array(collect_list(hit)).alias("hits"))
        )
        results_df = hits_df.join(
            distinct_df.withColumnRenamed("vec_id", "query_id"), "query_id"
        ).drop("query_id")
        neighbors = F.slice(
            F.filter("hits", lambda candidate: candidate["vec_id"] != col("vec_id")),
            1,
            k,
        )
        return (
            lookup_join(queries_df, results_df, ["vector"], "inner")
            .select("vec_id", posexplode(neighbors))
            .selectExpr(
                "vec_id AS query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
            )
        )

    def _top(self, queries_df: DataFrame, k: int) -> DataFrame:
        initial_hits_df = _top_k_hits(
            self._probe(
                queries_df.withColumn("floor", lit(_NO_SCORE)), k, only_nearest=True
            ),
            k,
        )
        min_scores_df = initial_hits_df.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        bounded_df = lookup_join(queries_df, min_scores_df, ["vec_id"]).withColumn(
            "floor", coalesce("score", lit(_NO_SCORE))
        )
        return _top_k_hits(
            self._probe(materialized(bounded_df), k, only_nearest=False), k
        )

    def _probe(self, queries_df: DataFrame, k: int, only_nearest: bool) -> DataFrame:
        extents = np.full((len(self.pivots), 3), np.nan)
        extents_df = self.shells.groupBy("pivot").agg(
            F.min("near"), F.max("far"), F.max("max_square")
        )
        for pivot, *extent in extents_df.collect():
            extents[pivot] = extent
        pivots_bc = broadcast_with_code(queries_df.sparkSession, self.pivots)
        route = partial(
            _route_queries, pivots=pivots_bc, extents=extents, only_nearest=only_nearest
        )
        blocks_df = queries_df.select("vec_id", "vector", "floor").mapInArrow(
            route, _QUERY_BLOCK_SCHEMA
        )
        # Spark underestimates the blocks as being the size of the queries, so set the join strategy explicitly.
        strategy = (
            "broadcast" if self.shells.count() <= MAX_BROADCAST_SHELLS else "merge"
        )
        routed_df = blocks_df.join(
            self.shells.select("pivot", "shell", "near", "far").hint(strategy), "pivot"
        )
        routed_df = routed_df.filter("near <= farthest AND far >= nearest").select(
            "shell", "query_ids", "queries", "floors"
        )
        return routed_df.join(self.shells.hint("merge"), "shell").mapInArrow(
            partial(_search_shell_batches, pivots=pivots_bc, k=k), _HIT_SCHEMA
        )


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(dim, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _pack_vectors(points: np.ndarray) -> bytes:
    """Serialize vectors using the narrowest signed integer type that fits every component."""
    return points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1)).tobytes()


def _unpack_vectors(data: bytes, num_rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (num_rows * dim)}").reshape(
        num_rows, dim
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each row-by-pivot distance matrix fits in memory."""
    for batch in batches:
        for start in range(0, len(batch), DISTANCE_BATCH_ROWS):
            yield batch.slice(start, DISTANCE_BATCH_ROWS)


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(points)[:, None]
            + _squared_norms(pivots)
            - 2 * (points @ pivots.T),
            0,
        )
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    pivots = np.unique(points[:num_clusters], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(points, len(points) // DISTANCE_BATCH_ROWS + 1)
        nearest = np.concatenate(
            [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.stack(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_pivots(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        points = _to_matrix(batch["vector"], pivots.value.shape[1])
        nearest = _pairwise_distances(points, pivots.value).argmin(axis=1)
        distance = np.sqrt(_squared_norms(points - pivots.value[nearest]))
        yield batch.append_column("pivot", pa.array(nearest, pa.int32())).append_column(
            "distance", pa.array(distance)
        )


def _pack_shell(table: pa.Table, dim: int) -> pa.Table:
    """Pack a shell's vectors into a single row, using the first ``vec_id`` as the shell id."""
    table = table.sort_by("place")
    points = _to_matrix(table["vector"].combine_chunks(), dim)
    return pa.table(
        {
            "shell": table["vec_id"][:1],
            "pivot": table["pivot"][:1],
            "near": table["distance"][:1],
            "far": table["distance"][-1:],
            "max_square": [_squared_norms(points).max()],
            "ids": [table["vec_id"].to_numpy().tobytes()],
            "vectors": [_pack_vectors(points)],
        }
    )


def _search_radius(
    sq_norm_sums: np.ndarray, distances: np.ndarray, min_scores: np.ndarray
) -> np.ndarray:
    """Return the maximum distance from each query at which a vector can still reach its minimum score.

    The radius is negative if no vector can. ``sq_norm_sums`` is the query's squared norm plus the largest
    squared norm among the candidate vectors.
    """
    sq_radius = (
        sq_norm_sums + EPSILON * (sq_norm_sums + distances**2 + 1) - 2.0 * min_scores
    )
    return np.copysign(np.sqrt(np.abs(sq_radius)), sq_radius)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    pivots: Broadcast,
    extents: np.ndarray,
    only_nearest: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of the queries that must probe each pivot, with the pivot distance range to search."""
    min_distance, max_distance, max_sq_norm = extents.T
    for batch in _split_batches(batches):
        ids, min_scores = batch["vec_id"].to_numpy(), batch["floor"].to_numpy()
        queries = _to_matrix(batch["vector"], pivots.value.shape[1])
        distances = _pairwise_distances(queries, pivots.value)
        radii = _search_radius(
            _squared_norms(queries)[:, None] + max_sq_norm,
            distances,
            min_scores[:, None],
        )
        lower_bounds, upper_bounds = distances - radii, distances + radii
        should_probe = (
            (radii >= 0)
            & (lower_bounds <= max_distance)
            & (upper_bounds >= min_distance)
        )
        if only_nearest:
            should_probe &= (
                np.arange(len(min_distance)) == distances.argmin(axis=1)[:, None]
            )
        for pivot in np.flatnonzero(should_probe.any(axis=0)):
            query_rows = np.flatnonzero(should_probe[:, pivot])
            blocks = np.array_split(query_rows, -(-len(query_rows) // QUERY_BLOCK_SIZE))
            yield pa.record_batch(
                {
                    "pivot": np.full(len(blocks), pivot, np.int32),
                    "nearest": [lower_bounds[rows, pivot].min() for rows in blocks],
                    "farthest": [upper_bounds[rows, pivot].max() for rows in blocks],
                    "query_ids": [ids[rows].tobytes() for rows in blocks],
                    "queries": [_pack_vectors(queries[rows]) for rows in blocks],
                    "floors": [min_scores[rows].tobytes() for rows in blocks],
                }
            )


def _search_shell_batches(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    dim = pivots.value.shape[1]
    for batch in batches:
        for row, pivot in enumerate(batch["pivot"].to_pylist()):
            columns = ("query_ids", "floors", "ids")
            query_ids, min_scores, ids = (
                np.frombuffer(batch[name][row].as_py(), np.int64) for name in columns
            )
            queries = _unpack_vectors(
                batch["queries"][row].as_py(), len(query_ids), dim
            )
            vectors = _unpack_vectors(batch["vectors"][row].as_py(), len(ids), dim)
            yield search_shell(
                query_ids, queries, min_scores, ids, vectors, pivots.value[pivot], k
            )


def search_shell(
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    pivot: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` vectors in one shell, among those that reach its minimum score.

    Each query starts at the annulus containing its own pivot distance, then scans outward and then
    inward until the next annulus falls outside its search radius.
    """
    annulus_size = min(-(-len(ids) // MIN_ANNULI_PER_SHELL), MAX_ANNULUS_ROWS)
    distances = np.sqrt(_squared_norms(vectors - pivot))
    query_distances = np.sqrt(_squared_norms(queries - pivot))
    query_starts = (
        np.minimum(np.searchsorted(distances, query_distances), len(ids) - 1)
        // annulus_size
        * annulus_size
    )
    sq_norm_sums = _squared_norms(queries) + _squared_norms(vectors).max()
    # Floating-point matmul is much faster, and is exact as long as every sum stays below 2 ** 53.
    exact_dtype = float if sq_norm_sums.max() < 2.0**53 else np.int64
    queries = queries.astype(exact_dtype)
    vectors = vectors.astype(exact_dtype)

    top_scores = np.repeat(min_scores[:, None], k, axis=1)
    hits = [np.zeros((3, 0), np.int64)]
    starts = range(0, len(ids), annulus_size)
    for start, is_active in [
        *((i, query_starts <= i) for i in starts),
        *((i, query_starts > i) for i in reversed(starts)),
    ]:
        annulus = slice(start, start + annulus_size)
        gaps = np.maximum(
            distances[annulus].min() - query_distances,
            query_distances - distances[annulus].max(),
        )
        rows = np.flatnonzero(
            is_active
            & (
                np.maximum(gaps, 0)
                <= _search_radius(sq_norm_sums, query_distances, top_scores[:, 0])
            )
        )
        scores = np.matmul(queries[rows], vectors[annulus].T)
        meets_threshold = scores.max(axis=1) >= top_scores[rows, 0]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold].astype(np.int64)
        top_scores[rows] = np.partition(np.hstack([top_scores[rows], scores]), -k)[
            :, -k:
        ]
        row, column = np.nonzero(scores >= top_scores[rows, :1])
        hits.append(np.stack([rows[row], ids[start + column], scores[row, column]]))

    candidates = np.hstack(hits)
    row, vec_id, score = candidates[:, candidates[2] >= top_scores[candidates[0], 0]]
    order = np.lexsort((vec_id, -score, row))
    order = order[positions_within_runs(np.bincount(row)) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[row[order]],
            "vec_id": vec_id[order],
            "score": score[order],
        }
    )
