"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.llm.execution import materialize
from hubscape.operators.components import label_components
from hubscape.operators.groups import lookup_join
from hubscape.operators.tasks import to_numpy_arrays
from hubscape.session import release_checkpoints


def connected_components(
    edges: DataFrame, edges_per_partition: int = 2**18
) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other``) with ``component``, its minimum reachable node id.

    Each task contracts a partition of about ``edges_per_partition`` edges into stars. Overlapping stars are merged
    by the large-star and small-star steps of Kiveris et al. (2014). These use aggregations and joins, so high-degree
    nodes are distributed across tasks. Even a long chain converges in a logarithmic number of iterations.
    """
    edges = _materialize_edges(edges)
    while True:
        partitioned_edges = edges.repartition(
            ceil(edges.count() / edges_per_partition) or 1
        )
        stars = materialize(
            partitioned_edges.mapInArrow(_contract_block, "node bigint, other bigint")
        )
        release_checkpoints(edges)
        if (
            stars.groupBy("node")
            .agg(F.expr("min(other) != max(other) as torn"))
            .filter("torn")
            .isEmpty()
        ):
            return stars.selectExpr("node", "other as component").distinct()
        edges = _materialize_edges(_small_star(_large_star(stars)))
        release_checkpoints(stars)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.select("node", "other").filter("node != other").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    min_ids = symmetric_edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least")
    )
    return lookup_join(
        symmetric_edges.filter("other > node"), min_ids, ["node"]
    ).selectExpr("other as node", "least as other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum. Edges must point to the smaller node."""
    min_ids = edges.groupBy("node").agg(F.min("other").alias("least"))
    return (
        lookup_join(edges, min_ids, ["node"])
        .selectExpr("other as node", "least as other")
        .union(min_ids)
    )


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node, including star centres, to the minimum node reachable within its partition."""
    if partition_batches := list(batches):
        nodes, labels = label_components(
            *to_numpy_arrays(pa.Table.from_batches(partition_batches), "node", "other")
        )
        yield pa.record_batch({"node": nodes, "other": labels})
