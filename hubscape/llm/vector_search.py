"""Approximate nearest neighbour search by Euclidean distance, calibrated to a target recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. Each query traverses the tree
in best-bin-first order and is routed to the regions (ranges of adjacent leaves) containing the leaves it visits.
Vectors and queries are compared in blocks of bounded size, so a skewed leaf is spread over many tasks.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.llm.execution import map_rows, materialize, create_dataframe
from hubscape.llm.kmeans_tree import NODE_TYPE, Node, build_tree, squared_distances
from hubscape.llm.sampling import hash_sample
from hubscape.operators.groups import repartition_by_keys, top_rows
from hubscape.operators.tasks import Columns, apply_in_blocks, to_numpy_arrays
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

_LEAVES_PER_REGION = 16
_LAYOUT_TYPE = "dimension int, leaf_sizes array<bigint>, block_rows int"


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the resulting recall against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its indexed entries (``vec_id``, ``embedding``, ``leaf``). See :func:`build_index`."""

    tree: Node
    dimension: int
    leaf_sizes: np.ndarray
    entries: DataFrame
    block_rows: int

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Queries need ``vec_id`` and ``embedding``, and are validated the same way as indexed rows. The score is the
        exact double-precision distance, with ties broken by the smaller id. A query never matches its own id, and
        gets fewer than ``k`` results only if there are no more. Duplicate ids keep their minimum distance.
        """
        queries = materialize(self._usable(queries))
        visits, measured_recall = self.calibrate(queries, k, recall)
        log.info(
            "visiting %d of %d leaves, at a measured recall of %.3f",
            visits,
            len(self.leaf_sizes),
            measured_recall,
        )
        return self.nearest(queries, k, visits).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> Calibration:
        """Increase the number of leaves visited until ``recall`` is met with a margin of two standard errors.

        Ground truth comes from scanning all leaves for a hash-based sample of up to ``max_queries`` queries.
        """
        valid_queries = self._usable(queries)
        sample = materialize(
            hash_sample(valid_queries, "vec_id", max_queries, valid_queries.count())
        )
        vectors = dict(sample.collect())
        ground_truth = (
            self.nearest(sample, k, len(self.leaf_sizes))
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
            .collect()
        )
        if not ground_truth:
            return Calibration(1, 1.0)
        leaf_ranks = [
            np.argsort(list(self.tree.best_bins(np.array(vectors[query_id]))))[leaves]
            for query_id, leaves in ground_truth
        ]
        visits = 1
        while True:
            recalls = np.sort([(ranks < visits).mean() for ranks in leaf_ranks])
            if recalls.mean() - 2 * recalls.std() / sqrt(
                len(recalls)
            ) >= recall or visits == len(self.leaf_sizes):
                return Calibration(visits, float(recalls.mean()))
            visits = min(ceil(1.1 * visits), len(self.leaf_sizes))

    def nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Like :meth:`search`, but visit a given number of leaves and include each result's ``leaf``.

        A query visits additional leaves until it has enough candidates for ``k`` results.
        """
        schema = f"query_id bigint, embedding {dict(queries.dtypes)['embedding']}, region int, leaves array<int>"
        route = partial(_route_queries, self.tree, self.leaf_sizes, k, visits)
        routed = materialize(
            map_rows(
                repartition_by_keys(self._usable(queries), ["vec_id"]), route, schema
            )
        )
        entries = self.entries.withColumn(
            "region", F.expr(f"cast(leaf div {_LEAVES_PER_REGION} as int)")
        )
        result_schema = "query_id bigint, vec_id bigint, score double, leaf int"
        candidates = apply_in_blocks(
            routed,
            entries,
            ["region"],
            partial(_scan, k),
            result_schema,
            self.block_rows,
        )
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.min(F.struct("score", "leaf")).alias("best")
        )
        nearest = top_rows(
            deduplicated.select("query_id", "vec_id", "best.*"),
            ["query_id"],
            ["score", "vec_id"],
            k,
        )
        rank = (
            "row_number() over (partition by query_id order by score, vec_id) as rank"
        )
        return nearest.selectExpr("query_id", rank, "vec_id", "score", "leaf")

    def save(self, output: Output) -> None:
        """Overwrite the index at ``output``, so later applications can search without rebuilding it."""
        spark = output.spark
        layout = (self.dimension, self.leaf_sizes.astype(np.int64), self.block_rows)
        output.write_data_folder(
            {
                "nodes": create_dataframe(spark, list(self.tree.rows()), NODE_TYPE),
                "layout": create_dataframe(spark, [layout], _LAYOUT_TYPE),
                "entries": self.entries,
            }
        )

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load the index from ``output``. The tree is collected to the driver; the vectors stay distributed."""
        nodes, layout, entries = output.read_data_folder("nodes", "layout", "entries")
        dimension, leaf_sizes, block_rows = layout.first()
        return cls(
            Node.from_rows(nodes.collect()),
            dimension,
            np.array(leaf_sizes),
            entries,
            block_rows,
        )

    def _usable(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self.dimension
        )


def build_index(
    vectors: DataFrame,
    max_sample: int = 32_768,
    branching: int = 16,
    leaf_size: int = 64,
    block_rows: int = 2048,
    seed: int = 0,
) -> VectorIndex:
    """Index each ``embedding`` by its ``vec_id``; other columns are ignored.

    The tree is fitted on a hash-based sample of at most ``max_sample`` vectors, with up to ``leaf_size`` of them per
    leaf. Rows are dropped if the id or vector is null, if the vector is all zeros or has a null or non-finite
    component, or if its dimension is not the most common one. Searching an empty index returns no rows.
    """
    if branching < 2 or min(max_sample, leaf_size, block_rows) < 1:
        raise ValueError(
            "a tree needs at least two branches, and sizes must be positive"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    most_common = (
        valid_vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimension, num_vectors = most_common or (1, 0)
    indexable = valid_vectors.filter(F.size("embedding") == dimension)
    sample = _to_matrix(
        hash_sample(indexable, "vec_id", max_sample, num_vectors).toArrow()[
            "embedding"
        ],
        dimension,
    )
    tree, num_leaves = build_tree(sample, branching, leaf_size, seed)

    @F.arrow_udf("int")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings, dimension)))

    entries = materialize(indexable.withColumn("leaf", assign_leaves("embedding")))
    leaf_ids, sizes = to_numpy_arrays(
        entries.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).toArrow(),
        "leaf",
        "n",
    )
    return VectorIndex(
        tree, dimension, np.bincount(leaf_ids, sizes, num_leaves), entries, block_rows
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)


def _route_queries(
    tree: Node, leaf_sizes: np.ndarray, k: int, visits: int, queries: Iterator
) -> Iterator[tuple]:
    for query in queries:
        leaves_by_region, num_candidates = {}, 0
        for num_visited, leaf in enumerate(
            tree.best_bins(np.array(query.embedding)), 1
        ):
            leaves_by_region.setdefault(leaf // _LEAVES_PER_REGION, []).append(leaf)
            num_candidates += leaf_sizes[leaf]
            if num_visited >= visits and num_candidates > k:
                break
        yield from (
            (*query, region, leaves) for region, leaves in leaves_by_region.items()
        )


def _scan(k: int, queries: pa.Table, entries: pa.Table) -> Columns:
    """Return each query's ``k`` nearest entries in one block, considering only the leaves it visits."""
    dimension = len(entries["embedding"][0])
    query_vectors = _to_matrix(queries["embedding"], dimension)
    vectors = _to_matrix(entries["embedding"], dimension)
    (query_ids,), (ids, leaves) = to_numpy_arrays(queries, "query_id"), to_numpy_arrays(
        entries, "vec_id", "leaf"
    )
    query_leaves = queries["leaves"].combine_chunks()
    query_indices = query_leaves.value_parent_indices().to_numpy()
    visited_leaves = query_leaves.flatten().to_numpy()
    approx_sq_dists = np.full((len(query_vectors), len(vectors)), np.inf)
    for leaf in np.unique(leaves):
        rows = query_indices[visited_leaves == leaf]
        columns = np.flatnonzero(leaves == leaf)
        approx_sq_dists[np.ix_(rows, columns)] = squared_distances(
            query_vectors[rows], vectors[columns]
        )
    approx_sq_dists[query_ids[:, None] == ids] = np.inf

    # Re-rank by exact distance, including candidates that rounding or duplicate ids could push out of the top k.
    cutoff_idx = min(k + len(ids) - len(np.unique(ids)), len(ids)) - 1
    tolerance = 1e-11 * (
        np.square(query_vectors).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    thresholds = np.minimum(
        np.partition(approx_sq_dists, cutoff_idx, axis=1)[:, cutoff_idx] + tolerance,
        np.finfo(float).max,
    )
    results = []
    for query_idx, threshold in enumerate(thresholds):
        candidates = np.flatnonzero(approx_sq_dists[query_idx] <= threshold)
        scores = np.sqrt(
            np.square(vectors[candidates] - query_vectors[query_idx]).sum(axis=1)
        )
        best = np.lexsort((ids[candidates], scores))[: cutoff_idx + 1]
        best = best[np.sort(np.unique(ids[candidates[best]], return_index=True)[1])[:k]]
        results.append((np.full(len(best), query_idx), candidates[best], scores[best]))
    query_idx, entry_idx, score = map(np.concatenate, zip(*results))
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[entry_idx],
        "score": score,
        "leaf": leaves[entry_idx],
    }
