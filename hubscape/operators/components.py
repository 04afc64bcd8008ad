"""Connected components of a graph whose edges lie on a grid."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscape.operators.groups import lookup_join
from hubscape.operators.tasks import Columns, apply_per_group, to_numpy_arrays
from hubscape.session import checkpoint

# Per axis, a block spans 2**8 grid cells in the first pass and 2**3 of the previous blocks in each later pass.
_FIRST_BLOCK_BITS = 8
_LATER_BLOCK_BITS = 3


def connected_components(
    edges: DataFrame, grid_cols: Sequence[str], block_bits: int = _FIRST_BLOCK_BITS
) -> DataFrame:
    """Label each ``node`` in ``edges`` (``node``, ``other_node``) with its ``component``, the smallest reachable id.

    ``grid_cols`` are an edge's non-negative integer coordinates. Each grid block contracts its edges locally.
    When several blocks label the same node, those labels are linked in the next pass, which uses larger blocks
    and only the edges that cross the previous boundaries. The number of passes is thus independent of path length.
    """
    pass_labels = []
    while not pass_labels or not edges.isEmpty():
        blocks = edges.withColumns(
            {axis: F.shiftright(axis, block_bits) for axis in grid_cols}
        )
        labels = apply_per_group(
            blocks, grid_cols, _contract_block, "node bigint, label bigint"
        )
        labels = checkpoint(
            labels.withColumn(
                "component", F.min("label").over(Window.partitionBy("node"))
            )
        )
        pass_labels.append(labels.select("node", "component").distinct())
        edges = labels.filter("label != component").selectExpr(
            "label as node", "component as other_node", *grid_cols
        )
        block_bits = _LATER_BLOCK_BITS

    def propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        label_mapping = later.selectExpr("node as component", "component as onward")
        return lookup_join(earlier, label_mapping, ["component"], "left").selectExpr(
            "node", "coalesce(onward, component) as component"
        )

    return reduce(propagate_labels, reversed(pass_labels))


def _contract_block(edges: pa.Table) -> Columns:
    return dict(
        zip(
            ("node", "label"),
            label_components(*to_numpy_arrays(edges, "node", "other_node")),
        )
    )


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's nodes and the smallest node reachable from each, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while True:
        low, high = np.sort(parent[endpoints].reshape(2, -1), axis=0)
        if (low == high).all():
            return nodes, nodes[parent]
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]
