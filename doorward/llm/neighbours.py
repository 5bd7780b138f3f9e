"""Approximate nearest neighbour search using 2-stable projections and a kd-tree (Sun et al., "SRS", 2014).

Under m Gaussian projections, a squared projected distance is the true one times a chi-square variable with m
degrees of freedom. A query verifies its projected neighbours, nearest leaf first, and stops when a point nearer
than its k-th best would project that far away with a probability of less than 1 - `confidence`.

The top of the tree, fitted on a sample, splits the projected space into cells; tasks build the subtrees. A query
first searches one partition of its own cell, then the other partitions and cells within its stopping radius.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from doorward.llm import arrays, chi_square
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

_LEAF_ROWS = 32
_SAMPLE_PER_CELL = 16
_QUERY_BATCH_SIZE = 256
_MAX_ID = np.iinfo(np.int64).max
_PARTITION_KEYS = ["dims", "cell", "part"]


def find_nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_projections: int = 12,
    confidence: float = 0.98,
    cell_rows: int = 4096,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's approximate `k` nearest items by Euclidean distance.

    Both inputs need `vec_id` and `embedding`. Each true neighbour is found with probability at least
    `confidence`. Scores are exact and ties go to the smaller id. Cell boundaries are fitted on at most
    `sample_rows` items, but all items are indexed; a task holds about `cell_rows` items and as many queries.

    A query is compared with items that have the same dimension and a different id, and gets fewer than `k` rows
    only if fewer such items exist. Rows are skipped if their id is null, or their vector is null, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    items, queries = (
        materialize(_project_embeddings(df, n_projections, seed))
        for df in (items, queries)
    )
    tree = _fit_partition_tree(items, n_projections, cell_rows, sample_rows)
    stretch = chi_square.quantile(confidence, n_projections)
    search = partial(_search, k=k, stretch=stretch, block_rows=cell_rows)

    items = materialize(_with_cells(items, tree, lit(None)))
    partition_counts = materialize(
        items.groupBy("dims", "cell").agg(F.ceil(count("*") / cell_rows).alias("parts"))
    )
    partition_id = pmod(xxhash64("vec_id"), "parts")
    index = (
        lookup_join(items, partition_counts, ["dims", "cell"])
        .withColumn("part", partition_id)
        .drop("parts")
    )

    initial_probes = lookup_join(
        _with_cells(queries, tree, lit(None)), partition_counts, ["dims", "cell"]
    )
    initial_probes = materialize(
        initial_probes.withColumn("part", partition_id).drop("parts")
    )
    initial_candidates = materialize(
        search(index, initial_probes.withColumn("bound", lit(np.inf)))
    )

    bounds = initial_candidates.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.max("score")).alias("kth")
    )
    bounded_queries = initial_probes.join(bounds, "vec_id", "left").select(
        *queries.columns,
        struct("cell", "part").alias("home"),
        coalesce("kth", lit(np.inf)).alias("bound"),
    )
    remaining_probes = (
        lookup_join(
            _with_cells(bounded_queries, tree, stretch * col("bound") ** 2),
            partition_counts,
            ["dims", "cell"],
            "inner",
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .where(col("home") != struct("cell", "part"))
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    candidates = initial_candidates.unionByName(
        search(index, materialize(remaining_probes.drop("home", "parts")))
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class KdTree:
    """A complete kd-tree in 1-based heap order: node n routes points below its split to 2n and the rest to 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def build(points: np.ndarray, depth: int) -> tuple["KdTree", list[np.ndarray]]:
        """Median-split on the highest-variance axis for `depth` levels. Return the tree and each leaf's row indices."""
        axes = [0]
        cuts = [0.0]
        leaves = [np.arange(len(points))]
        for _ in range(depth):
            children = []
            for rows in leaves:
                axes.append(points[rows].var(axis=0).argmax())
                sorted_rows = rows[np.argsort(points[rows, axes[-1]], kind="stable")]
                cuts.append(points[sorted_rows[len(rows) // 2], axes[-1]])
                children += np.split(sorted_rows, [len(rows) // 2])
            leaves = children
        return KdTree(np.array(axes), np.array(cuts)), leaves

    def cells_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and leaf indices: each point's own leaf, plus all within its squared radius unless NaN."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        axis_distances = np.zeros(points.shape)
        for _ in range(len(self.cuts).bit_length() - 1):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_axis_distances = axis_distances.copy()
            far_axis_distances[np.arange(len(rows)), self.axes[nodes]] = (
                split_offsets**2
            )
            in_radius = far_axis_distances.sum(axis=1) <= squared_radii[rows]
            near_children = 2 * nodes + (split_offsets >= 0)
            rows = np.concatenate([rows, rows[in_radius]])
            nodes = np.concatenate([near_children, near_children[in_radius] ^ 1])
            axis_distances = np.concatenate(
                [axis_distances, far_axis_distances[in_radius]]
            )
        return rows, nodes


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _project_embeddings(df: DataFrame, n_projections: int, seed: int) -> DataFrame:
    """Randomly project the valid embeddings, returning one `(vec_id, vector, dims, point)` row per id."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        dim_indices = arrays.concat_ranges(0, lengths)
        directions = (
            np.random.default_rng(seed)
            .standard_normal((lengths.max(initial=0), n_projections))
            .T
        )
        # Unlike a matrix product, row-wise sums project equal vectors to identical points in any batch.
        points = np.stack(
            [
                arrays.segment_sums(values * direction[dim_indices], lengths)
                for direction in directions
            ],
            axis=1,
        )
        return arrays.to_lists(points.ravel(), np.full(len(lengths), n_projections))

    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < np.inf) & exists(
        vector, lambda value: value != 0
    )
    return (
        df.where(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumns({"dims": size("vector"), "point": project("vector")})
    )


def _fit_partition_tree(
    items: DataFrame, n_projections: int, cell_rows: int, sample_rows: int
) -> KdTree:
    n_items = items.count()
    sampled_items = items.where(
        pmod(xxhash64("vec_id", lit(1)), lit(max(n_items, 1))) < sample_rows
    )
    sample = (
        sampled_items.orderBy("vec_id")
        .limit(sample_rows)
        .select("point")
        .toArrow()["point"]
        .combine_chunks()
    )
    n_cells = max(min(n_items / cell_rows, len(sample) / _SAMPLE_PER_CELL), 1)
    return KdTree.build(
        sample.flatten().to_numpy().reshape(-1, n_projections), ceil(log2(n_cells))
    )[0]


def _with_cells(df: DataFrame, tree: KdTree, squared_radius: Column) -> DataFrame:
    """Replicate each row for every `cell` within the radius of its point. A null radius selects only its own cell."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(offset, _QUERY_BATCH_SIZE)
                row_indices, cells = tree.cells_within(
                    _to_matrix(chunk["point"]),
                    chunk["radius"].fill_null(np.nan).to_numpy(),
                )
                for start in range(0, len(cells), len(batch)):
                    output_slice = slice(start, start + len(batch))
                    yield chunk.drop_columns("radius").take(
                        row_indices[output_slice]
                    ).append_column("cell", pa.array(cells[output_slice]))

    schema = df.withColumn("cell", lit(None).cast("long")).schema
    return df.withColumn("radius", squared_radius.cast("double")).mapInArrow(
        assign_cells, schema
    )


def _search(
    index: DataFrame, visits: DataFrame, k: int, stretch: float, block_rows: int
) -> DataFrame:
    """Return the top `k` within `bound` per query and partition. Hot partitions are replicated per query block."""
    block_counts = materialize(
        visits.groupBy(*_PARTITION_KEYS).agg(
            F.ceil(count("*") / block_rows).alias("blocks")
        )
    )
    columns = [*_PARTITION_KEYS, "vec_id", "vector", "point"]
    salted_queries = lookup_join(visits, block_counts, _PARTITION_KEYS, "inner").select(
        *columns, "bound", pmod(xxhash64("vec_id", "cell"), "blocks").alias("block")
    )
    replicated_index = lookup_join(
        index, block_counts, _PARTITION_KEYS, "inner"
    ).select(*columns, explode(sequence(lit(0), col("blocks") - 1)).alias("block"))

    def search_partition(items: pa.Table, queries: pa.Table) -> pa.Table:
        partition = _IndexPartition(items.sort_by("vec_id"))
        return pa.concat_tables(
            partition.search(batch, k, stretch)
            for batch in queries.to_batches(_QUERY_BATCH_SIZE)
        )

    cogrouped = replicated_index.groupBy(*_PARTITION_KEYS, "block").cogroup(
        salted_queries.groupBy(*_PARTITION_KEYS, "block")
    )
    return cogrouped.applyInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )


class _IndexPartition:
    """An in-memory index of one task's items, grouped into kd-tree leaves by their projected points."""

    def __init__(self, items: pa.Table):
        self.ids = items["vec_id"].to_numpy()
        self.vectors = _to_matrix(items["vector"])
        points = _to_matrix(items["point"])
        _, leaves = KdTree.build(points, max(ceil(log2(len(points) / _LEAF_ROWS)), 0))
        self.rows = np.array([np.resize(rows, _LEAF_ROWS) for rows in leaves])
        self.filled = np.arange(_LEAF_ROWS) < np.array([[len(rows)] for rows in leaves])
        self.points = points[self.rows]
        self.lows, self.highs = self.points.min(axis=1), self.points.max(axis=1)

    def search(self, queries: pa.RecordBatch, k: int, stretch: float) -> pa.Table:
        """Find each query's top `k`, nearest leaf first. Each iteration advances all active queries by one leaf."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        points = _to_matrix(queries["point"])
        leaf_distances = _squared_norm(
            np.clip(points[:, None], self.lows, self.highs) - points[:, None]
        )
        best_scores = np.full((len(query_ids), k), np.inf)
        best_ids = np.full((len(query_ids), k), _MAX_ID)
        bounds = queries["bound"].to_numpy()
        active = np.arange(len(query_ids))

        for next_leaves in np.argsort(leaf_distances, axis=1, kind="stable").T:
            active = active[
                leaf_distances[active, next_leaves[active]]
                <= stretch * bounds[active] ** 2
            ]
            if not len(active):
                break
            leaves = next_leaves[active]
            rows = self.rows[leaves]
            in_radius = (
                _squared_norm(self.points[leaves] - points[active, None])
                <= stretch * bounds[active, None] ** 2
            )
            query_idx, slot_idx = np.nonzero(
                in_radius
                & self.filled[leaves]
                & (self.ids[rows] != query_ids[active, None])
            )
            distances = np.full(rows.shape, np.inf)
            distances[query_idx, slot_idx] = np.sqrt(
                _squared_norm(
                    self.vectors[rows[query_idx, slot_idx]] - vectors[active[query_idx]]
                )
            )

            within_bound = distances.min(axis=1) <= bounds[active]
            to_update = active[within_bound]
            candidate_scores = np.hstack(
                [best_scores[to_update], distances[within_bound]]
            )
            candidate_ids = np.hstack(
                [best_ids[to_update], self.ids[rows[within_bound]]]
            )
            top_k = np.lexsort((candidate_ids, candidate_scores))[:, :k]
            best_scores[to_update], best_ids[to_update] = np.take_along_axis(
                candidate_scores, top_k, 1
            ), np.take_along_axis(candidate_ids, top_k, 1)
            bounds = np.minimum(bounds, best_scores[:, -1])

        query_idx, slot_idx = np.nonzero(
            np.isfinite(best_scores) & (best_scores <= bounds[:, None])
        )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": best_ids[query_idx, slot_idx],
                "score": best_scores[query_idx, slot_idx],
            }
        )


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)
