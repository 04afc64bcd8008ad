"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Self

import numpy as np

NODE_TYPE = "path array<int>, leaf int, centres array<array<double>>"


@dataclass
class Node:
    """A leaf with an ID, or an internal node with one centroid per child. Leaf IDs are assigned depth first."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each vector, following the nearest centroid at every level."""
        leaf_ids = np.full(len(vectors), self.leaf, np.int32)
        if self.children and len(vectors):
            nearest = squared_distances(vectors, self.centres).argmin(axis=1)
            for index, child in enumerate(self.children):
                leaf_ids[nearest == index] = child.leaves_of(vectors[nearest == index])
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent follows the nearest centroids and pushes the unvisited siblings onto a priority queue, keyed by
        centroid distance. The next descent starts from the nearest node in the queue.
        """
        queue, push_count = [(0.0, 0, self)], 0
        while queue:
            node = heapq.heappop(queue)[-1]
            while node.children:
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                nearest = node.children[distances.index(min(distances))]
                for distance, child in zip(distances, node.children):
                    if child is not nearest:
                        heapq.heappush(
                            queue, (distance, push_count := push_count + 1, child)
                        )
                node = nearest
            yield node.leaf

    def rows(self, path: tuple[int, ...] = ()) -> Iterator[tuple]:
        """Serialize each node as a :data:`NODE_TYPE` row. Its path lists the child indices from the root."""
        yield list(path), self.leaf, self.centres.tolist() if self.children else None
        for index, child in enumerate(self.children):
            yield from child.rows((*path, index))

    @classmethod
    def from_rows(cls, rows: Iterable[tuple]) -> Self:
        """Rebuild a tree from the output of :meth:`rows`, in any order, and return its root."""
        nodes = {}
        for path, leaf_id, centroids in sorted(rows):
            nodes[tuple(path)] = node = cls(
                leaf_id, np.array(centroids) if centroids else None
            )
            if path:
                nodes[tuple(path[:-1])].children.append(node)
        return nodes[()]


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int, max_depth: int = 24
) -> tuple[Node, int]:
    """Recursively partition ``sample`` with k-means and return the root and the leaf count.

    A node becomes a leaf if it has at most ``leaf_size`` vectors, reaches ``max_depth`` or cannot be split.
    """
    rng, leaves = np.random.default_rng(seed), []

    def build_subtree(vectors: np.ndarray, depth: int) -> Node:
        if len(vectors) > leaf_size and depth < max_depth:
            centroids, labels = kmeans(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            if len(centroids) > 1:
                children = [
                    build_subtree(vectors[labels == index], depth + 1)
                    for index in range(len(centroids))
                ]
                return Node(centres=centroids, children=children)
        leaves.append(Node(len(leaves)))
        return leaves[-1]

    return build_subtree(sample, 0), len(leaves)


def kmeans(
    vectors: np.ndarray, clusters: int, rng: np.random.Generator, max_iter: int = 15
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``clusters`` centroids and each vector's label, using k-means++ seeding. No cluster is empty."""
    seeds = [vectors[rng.integers(len(vectors))]]
    min_distances = np.full(len(vectors), np.inf)
    while len(seeds) < clusters:
        min_distances = np.minimum(
            min_distances, squared_distances(vectors, seeds[-1][None])[:, 0].clip(0)
        )
        if not 0 < min_distances.sum() < np.inf:
            break
        seeds.append(
            vectors[rng.choice(len(vectors), p=min_distances / min_distances.sum())]
        )
    centroids, labels = np.array(seeds), None
    for _ in range(max_iter):
        used_clusters, nearest = np.unique(
            squared_distances(vectors, centroids).argmin(axis=1), return_inverse=True
        )
        if np.array_equal(nearest, labels):
            break
        labels = nearest
        membership = (labels == np.arange(len(used_clusters))[:, None]).astype(
            vectors.dtype
        )
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, labels


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    Using a single matrix product is fast, but the rounding error scales with the norms of the rows.
    """
    left_norms, right_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)
    )
    return left_norms[:, None] + right_norms - 2 * (left @ right.T)
