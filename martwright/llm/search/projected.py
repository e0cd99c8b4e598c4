"""Approximate maximum inner product search using stable random projections and a kd-tree.

Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate, so
a larger inner product with a query means a smaller distance to the normalised query. A Gaussian
matrix then projects them into a low-dimensional space, where a squared distance equals the true
squared distance times a chi-square variable.

Each query scans candidates in order of projected distance and rescores them on the original
vectors. It stops at the projected radius that, under the chi-square distribution, contains a point
as close as its kth best hit with the requested confidence. Each true neighbour is therefore found
with at least that probability. The number of points scanned depends on the data: few if neighbours
are well separated from the rest, and most if all points are roughly equidistant.

The top levels of the kd-tree partition the points into cells, and each query is routed only to
the cells within its search radius. Each shard of a cell holds the lower levels of the tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.search.kd_tree import KdTree, box_distances, squared_lengths
from martwright.llm.search.shards import (
    top_k_hits,
    select_finite_vectors,
    build_hit_table,
    store_with_serial_ids,
    rank_and_sort_hits,
    search_shards,
    compute_shard_count,
)
from martwright.llm.support.arrays import (
    flat_bytes,
    lengths_to_offsets,
    padded_matrix,
    offsets_to_row_indices,
)
from martwright.llm.support.tables import store_large_rows, uniform_draw
from martwright.llm.support.tasks import map_batches
from martwright.storage.scratch import ScratchDir, materialize

DIMENSIONS = 16
CONFIDENCE = 0.95
SHARD_ROWS = 16_384
LEAF_ROWS = 64
QUERIES_PER_BLOCK = 1_024
# Maximum sample size and cell count for fitting the top levels of the tree.
SAMPLE_SIZE = 65_536
MAX_CELLS = 4_096

# Initial squared search radius in projected space, and its growth factor per iteration.
_FIRST_SHELL, _SHELL_GROWTH = 0.25, 2.0
# Floating-point rounding can leave this much squared distance between identical vectors.
_ROUNDING_TOLERANCE = 1e-9

_SERIAL_VECTOR_SCHEMA = "vec_id long, vector array<double>, serial long"


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection for vectors with a norm of at most `longest`.

    The last row of `matrix` applies to the extra coordinate that lifts points onto the sphere.
    """

    matrix: np.ndarray
    longest: float

    @property
    def width(self) -> int:
        return len(self.matrix) - 1

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(0, 1 - squared_lengths(scaled)))
        return np.column_stack((scaled, extra_coordinate)) @ self.matrix

    def of_query(self, vector: np.ndarray) -> np.ndarray:
        return vector / _safe_norm(vector) @ self.matrix[:-1]

    def squared_distance(self, query: np.ndarray, score: float) -> float:
        """Convert an inner product with `query` to a squared distance before projection."""
        return (
            max(0.0, 2 - 2 * score / (_safe_norm(query) * self.longest))
            + _ROUNDING_TOLERANCE
        )


@dataclass(frozen=True)
class ShardRouter:
    """Routes queries to shards using the top levels of the kd-tree.

    Cell `c` owns the shards in `range(first_shard[c], first_shard[c + 1])`.
    """

    projection: Projection
    cells: KdTree
    first_shard: np.ndarray

    def to_home(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Assign each query a home `shard` from its own cell, or the nearest non-empty cell."""
        shard_counts = np.diff(self.first_shard)
        shard_ids = []
        for (_, distances), serial in zip(
            self._to_cells(queries), queries["serial"].to_pylist()
        ):
            cell = np.where(shard_counts > 0, distances, np.inf).argmin()
            shard_ids.append(self.first_shard[cell] + serial % shard_counts[cell])
        yield queries.append_column("shard", pa.array(shard_ids, pa.int64()))

    def to_others(
        self, queries: pa.RecordBatch, stretch: float
    ) -> Iterator[pa.RecordBatch]:
        """Add the `shards` of all cells within the search radius set by the query's `floor`."""
        shard_to_cell = offsets_to_row_indices(self.first_shard)
        for row, (vector, distances) in enumerate(self._to_cells(queries)):
            min_score = queries["floor"][row].as_py()
            in_radius = distances <= stretch * self.projection.squared_distance(
                vector, min_score
            )
            shard_ids = pa.array([np.flatnonzero(in_radius[shard_to_cell])])
            yield queries[row : row + 1].append_column("shards", shard_ids)

    def _to_cells(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        boxes = self.cells.boxes(self.projection.matrix.shape[1])
        for vector in padded_matrix(queries["vector"], self.projection.width):
            yield vector, box_distances(self.projection.of_query(vector), *boxes)


@dataclass(frozen=True)
class ProjectedIndex:
    """Stored shards of the indexed vectors, and the router that maps queries to them."""

    shards: DataFrame
    router: ShardRouter

    def search(
        self, queries: DataFrame, k: int, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return the approximate top `k` hits per query row.

        `queries` has `vec_id` and `embedding`, and is filtered like the indexed rows. The result
        has `query_id`, 1-based `rank`, `vec_id` and `score`. Rows with the query's own id are
        excluded. Scores are exact inner products, with ties broken by the smaller id. If there are
        `k` or fewer candidates, all are returned.
        """
        router = self.router
        dimensions = self.router.projection.matrix.shape[1]
        stretch = chi_square_quantile(confidence, dimensions)
        search_fn = partial(
            _search_shard, projection=router.projection, k=k, stretch=stretch
        )

        def probe_shards(probes_df: DataFrame) -> DataFrame:
            return search_shards(
                self.shards, probes_df, search_fn, "double", QUERIES_PER_BLOCK, scratch
            )

        with ScratchDir(queries.sparkSession) as scratch:
            valid_queries_df = _filter_valid_vectors(queries).filter(
                F.lit(bool(router.first_shard[-1]))
            )
            valid_queries_df = store_with_serial_ids(
                valid_queries_df, scratch
            ).withColumn("floor", F.lit(-math.inf))
            probe_schema = f"{_SERIAL_VECTOR_SCHEMA}, floor double, shard long"
            home_probes_df = scratch.materialize(
                map_batches(valid_queries_df, router.to_home, probe_schema)
            )
            home_hits_df = scratch.materialize(probe_shards(home_probes_df))

            kth_scores_df = (
                top_k_hits(home_hits_df, k)
                .filter(f"rank = {k}")
                .selectExpr("serial", "score AS kth")
            )
            bounded_queries_df = home_probes_df.join(kth_scores_df, "serial", "left")
            bounded_queries_df = bounded_queries_df.withColumn(
                "floor", F.coalesce("kth", "floor")
            )
            routed_df = map_batches(
                bounded_queries_df.select(home_probes_df.columns),
                partial(router.to_others, stretch=stretch),
                f"{probe_schema}, shards array<long>",
            )
            other_shards = F.explode(F.array_remove("shards", F.col("shard")))
            other_probes_df = (
                scratch.materialize(routed_df)
                .withColumn("shard", other_shards)
                .drop("shards")
            )
            return materialize(
                rank_and_sort_hits(home_hits_df.union(probe_shards(other_probes_df)), k)
            )


def build_projected_index(
    rows: DataFrame,
    dimensions: int = DIMENSIONS,
    shard_rows: int = SHARD_ROWS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> ProjectedIndex:
    """Build an index on `embedding` and store it in the session's shared checkpoint directory.

    Rows are dropped if `vec_id` is null, or if the vector is null, zero or has a null or non-finite
    component. Short vectors are zero-padded. Duplicate rows are all indexed, and oversized cells
    are split into multiple shards. An empty index returns no hits.
    """
    spark = rows.sparkSession
    with ScratchDir(spark) as scratch:
        vectors_df = store_with_serial_ids(_filter_valid_vectors(rows), scratch)
        norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))")
        n_rows, width, max_norm = vectors_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).head()
        matrix = np.random.default_rng(seed).standard_normal(
            ((width or 0) + 1, dimensions)
        )
        projection = Projection(matrix, max_norm or 1.0)

        def project_vectors(batch: pa.RecordBatch) -> np.ndarray:
            return projection.of_points(
                padded_matrix(batch["vector"], projection.width)
            )

        def project_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"point": list(project_vectors(batch))})

        sample_df = vectors_df.filter(uniform_draw("serial") * n_rows < sample_size)
        projected_sample = (
            map_batches(sample_df, project_batch, "point array<double>")
            .limit(sample_size)
            .toArrow()
        )
        n_cells = min(math.ceil(n_rows / shard_rows), MAX_CELLS)
        cells = KdTree.fit(
            padded_matrix(projected_sample["point"], dimensions), n_cells
        )

        def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield batch.append_column(
                "cell", pa.array(cells.leaf_of(project_vectors(batch)), pa.int32())
            )

        assigned_df = map_batches(
            vectors_df, assign_cells, f"{_SERIAL_VECTOR_SCHEMA}, cell int"
        )
        cell_sizes = dict(assigned_df.groupBy("cell").count().collect())
        row_counts = [cell_sizes.get(cell, 0) for cell in range(cells.n_leaves)]
        shard_counts = np.array(
            [compute_shard_count(count, width, shard_rows) for count in row_counts]
        )
        first_shard = lengths_to_offsets(shard_counts)
        cell = F.col("cell")
        shard_id = F.lit(first_shard)[cell] + F.pmod(
            F.xxhash64("serial"), F.lit(shard_counts)[cell]
        )
        by_shard = assigned_df.withColumn("shard", shard_id).groupBy("shard")
        shards_df = by_shard.applyInArrow(
            lambda group: _build_shard(group, projection),
            "shard long, ids binary, vectors binary, points binary, lows binary, highs binary",
        )
        stored_df = store_large_rows(shards_df, ScratchDir(spark).path("shards"))
    return ProjectedIndex(stored_df, ShardRouter(projection, cells, first_shard))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("the confidence must be between 0 and 1")
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    powers = degrees_of_freedom / 2 + np.arange(int(2 * high))
    log_factorials = np.array([math.lgamma(power + 1) for power in powers])
    while high - low > 1e-9:
        mid = (low + high) / 2
        cdf = np.exp(powers * math.log(mid / 2) - mid / 2 - log_factorials).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return select_finite_vectors(rows).filter("exists(vector, x -> x != 0)")


def _safe_norm(vector: np.ndarray) -> float:
    return math.sqrt(vector @ vector) or 1.0


def _build_shard(group: pa.Table, projection: Projection) -> pa.Table:
    """Build a shard in kd-tree leaf order, with one bounding box per `LEAF_ROWS` points."""
    group = group.sort_by("vec_id")
    vectors = padded_matrix(group["vector"], projection.width)
    points = projection.of_points(vectors)
    tree = KdTree.fit(points, math.ceil(len(points) / LEAF_ROWS))
    order = np.argsort(tree.leaf_of(points), kind="stable")
    leaf_offsets = np.arange(0, len(points), LEAF_ROWS)
    arrays = {
        "ids": group["vec_id"].to_numpy()[order],
        "vectors": vectors[order],
        "points": points[order],
        "lows": np.minimum.reduceat(points[order], leaf_offsets),
        "highs": np.maximum.reduceat(points[order], leaf_offsets),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": group["shard"][:1]} | packed)


def _search_shard(
    stored: pa.Table, queries: pa.Table, projection: Projection, k: int, stretch: float
) -> pa.Table:
    shard = Shard(stored, projection)
    vectors = padded_matrix(queries["vector"], projection.width)
    query_args = zip(
        vectors, queries["vec_id"].to_numpy(), queries["floor"].to_numpy(), strict=True
    )
    return build_hit_table(
        queries, [shard.nearest(*args, k, stretch) for args in query_args]
    )


class Shard:
    """A deserialised, searchable shard. `verified` counts the exact inner products computed."""

    def __init__(self, stored: pa.Table, projection: Projection):
        def read_matrix(name: str, width: int) -> np.ndarray:
            return flat_bytes(stored[name])[0].view(np.float64).reshape(-1, width)

        dimensions = projection.matrix.shape[1]
        self._projection = projection
        self._ids = flat_bytes(stored["ids"])[0].view(np.int64)
        self._vectors = read_matrix("vectors", projection.width)
        self._points = read_matrix("points", dimensions)
        self._boxes = read_matrix("lows", dimensions), read_matrix("highs", dimensions)
        self.verified = 0

    def nearest(
        self, query: np.ndarray, query_id: int, min_score: float, k: int, stretch: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to `k` points scoring at least `min_score`.

        `min_score` is the kth best score found in other shards. The projected search radius grows
        each iteration. A leaf's points become candidates once the radius reaches its bounding box,
        and each candidate is scored exactly once it falls within the radius.
        """
        projected_query = self._projection.of_query(query)
        leaf_distances = box_distances(projected_query, *self._boxes)
        pending_rows = np.empty(0, np.intp)
        distances = np.empty(0)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        searched_radius = -1.0
        while searched_radius < (
            max_radius := stretch * self._projection.squared_distance(query, min_score)
        ):
            if not len(pending_rows) and leaf_distances.max() <= searched_radius:
                break
            radius = min(max_radius, max(_FIRST_SHELL, searched_radius * _SHELL_GROWTH))
            is_new_leaf = (leaf_distances > searched_radius) & (
                leaf_distances <= radius
            )
            new_rows = np.flatnonzero(
                np.repeat(is_new_leaf, LEAF_ROWS)[: len(self._ids)]
            )
            new_rows = new_rows[self._ids[new_rows] != query_id]
            pending_rows = np.append(pending_rows, new_rows)
            distances = np.append(
                distances,
                squared_lengths(self._points.take(new_rows, 0) - projected_query),
            )
            if (in_radius := distances <= radius).any():
                rows = pending_rows[in_radius]
                pending_rows = pending_rows[~in_radius]
                distances = distances[~in_radius]
                exact_scores = np.einsum("ij,j->i", self._vectors.take(rows, 0), query)
                self.verified += len(rows)
                ids = np.append(ids, self._ids[rows[exact_scores >= min_score]])
                scores = np.append(scores, exact_scores[exact_scores >= min_score])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(scores) == k else min_score
            searched_radius = radius
        return ids, scores
