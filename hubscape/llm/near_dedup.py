"""Near-duplicate document detection using b-bit MinHash.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no comparisons.
2. Nodes in the same LSH bucket are compared by their packed signatures. Those that may meet the similarity
   threshold, directly or transitively, form a *candidate cluster*.
3. Within each cluster, candidates are verified on their full shingle sets. Texts with no bucket collision are
   never shuffled.

Steps 2 and 3 never materialize pairs: each task processes a bounded block of one bucket or cluster and emits one
edge per member. A group that needs several blocks is first hashed into overlapping blocks, which connects its
large *core components* in linear time. A member is then compared with the blocks of a larger core component, or of
the unassigned remainder, only if enough of its shingles occur there for a match to be possible. As a result, no
group is ever truncated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.llm.components import connected_components
from hubscape.llm.corpus import KEY, to_keyed_rows, unpack_rows
from hubscape.llm.execution import (
    map_groups,
    apply_text_udf,
    bloom_prefilter,
    materialize,
)
from hubscape.llm.minhash import SKETCH_TYPE, MinHash
from hubscape.llm.shingle_bounds import ShingleBounds, shingle_sets
from hubscape.operators.groups import evaluate_once, lookup_join, top_rows
from hubscape.session import release_checkpoints

# Capacity of one slot in a block: this many signatures, or one text of up to this many shingles.
_SIGNATURES_PER_SLOT = 4
_SHINGLES_PER_SLOT = 2048

# Block count multiplier for the first pass over an oversized group: smaller blocks connect it with fewer comparisons.
_REFINEMENT_FACTOR = 8

# Up to this many of a group's largest components are searched as separate parts. The rest form the unassigned part.
_MAX_CORE_COMPONENTS = 16
_UNASSIGNED = -1
_PART_KEY = ["group", "part"]

# Takes the rows of one block and returns a function from a row index and candidate indices to the matching indices.
Matcher = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), texts_per_block: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for every row.

    A document is kept if its id equals its component id. Texts are not truncated; null texts and texts without
    words match nothing. Rows with a null id are matched normally, but are kept only if every id in their component
    is null. Duplicate rows each get a result. Other columns are ignored. Each task compares about
    ``texts_per_block`` texts.
    """
    return _assign_duplicate_groups(docs, minhash, texts_per_block).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id as component_id",
        "doc_id <=> first.doc_id as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), texts_per_block: int = 256
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the lowest id, breaking ties by hash."""
    key_counts = (
        _assign_duplicate_groups(docs, minhash, texts_per_block)
        .groupBy(*KEY, "first")
        .count()
    )
    is_first = F.expr("doc = first.doc and tie = first.tie").alias("is_first")
    # Most rows are the first of their group and occur only once, so let them bypass the shuffle.
    duplicate_keys = materialize(
        key_counts.filter(~is_first | (F.col("count") > 1)).select(*KEY, is_first)
    )
    candidates, unaffected = (
        bloom_prefilter(to_keyed_rows(docs), duplicate_keys, F.col("tie"), how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated = top_rows(candidates, KEY, ["tie"]).join(
        duplicate_keys.filter("not is_first"), list(KEY), "left_anti"
    )
    return unpack_rows(unaffected.unionByName(deduplicated))


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, texts_per_block: int
) -> DataFrame:
    """Return each row's key, ``doc_id`` and ``n_shingles``, plus the key and id of its group's ``first`` row."""
    texts = to_keyed_rows(docs).select(
        *KEY, F.col("row.doc_id").alias("doc_id"), F.col("row.text").alias("text")
    )
    sketch = apply_text_udf(F.col("text"), minhash.sketcher(), SKETCH_TYPE)
    sketches = materialize(
        evaluate_once(texts, sketch=sketch).select(*KEY, "doc_id", "sketch.*")
    )
    row_identity = F.struct(*KEY, "doc_id")
    # Node ids are arbitrary but stable once materialized; the result does not depend on their values.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "signature", "buckets")
        .agg(F.min(row_identity).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    buckets = nodes.select("node", F.explode("buckets").alias("group"))
    shared_buckets = (
        buckets.groupBy("group").count().filter("count > 1").select("group")
    )
    buckets = materialize(lookup_join(buckets, shared_buckets, ["group"], "left_semi"))
    candidate_nodes = nodes.join(buckets.select("node").distinct(), "node")
    candidate_nodes = materialize(
        candidate_nodes.select(
            "node", "n_shingles", "signature", "first.doc", "first.tie"
        )
    )
    candidates = materialize(
        top_rows(bloom_prefilter(texts, candidate_nodes, F.col("tie")), KEY, ["tie"])
        .join(candidate_nodes, list(KEY))
        .select("node", "n_shingles", "signature", F.col("text").cast("binary"))
    )

    linker = _Linker(minhash, candidates, texts_per_block)
    candidate_clusters = linker.components(
        buckets,
        ["signature"],
        F.lit(1 / _SIGNATURES_PER_SLOT),
        partial(_make_signature_matcher, minhash),
    )
    slots_per_node = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1.0))
    members = candidate_clusters.withColumnRenamed("component", "group")
    components = linker.components(
        members,
        ["signature", "text"],
        slots_per_node,
        partial(_make_exact_matcher, minhash),
    )
    release_checkpoints(buckets, candidate_nodes, candidates)

    labelled = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "first", "coalesce(component, node) as component"
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    by_fingerprint = lookup_join(labelled.drop("first"), representatives, ["component"])
    rows = sketches.select(*KEY, "doc_id", "n_shingles", "fingerprint")
    return lookup_join(rows, by_fingerprint, ["fingerprint"], "left").withColumn(
        "first", F.coalesce("first", row_identity)
    )


@dataclass(frozen=True)
class _Linker:
    """Connects the matching nodes within each group, processing blocks of about ``block_places`` slots."""

    minhash: MinHash
    candidates: DataFrame
    block_places: int

    def components(
        self,
        members: DataFrame,
        payload_cols: list[str],
        slots_per_node: Column,
        matcher: Matcher,
    ) -> DataFrame:
        """Return the ``component`` of each matched ``node``. The matcher receives the candidates' ``payload_cols``."""
        sized_members = members.join(
            self.candidates.select(
                "node", "n_shingles", slots_per_node.alias("places")
            ),
            "node",
        )
        group_stats = sized_members.groupBy("group").agg(
            self._blocks().alias("blocks"), F.min("n_shingles").alias("fewest")
        )
        oversized_groups = materialize(group_stats.filter("blocks > 1"))
        sized_members = materialize(
            lookup_join(sized_members, oversized_groups, ["group"], "left")
        )
        payloads = self.candidates.select("node", *payload_cols)

        block_ids = F.array_distinct(
            F.array(
                *(
                    _assign_block(_REFINEMENT_FACTOR * F.col("blocks"), salt)
                    for salt in (1, 2)
                )
            )
        )
        assignments = sized_members.select(
            "group", "node", F.explode(block_ids).alias("block")
        )
        assignments = assignments.selectExpr(
            "*", "node as component", "true as seeks", "true as is_sought"
        )
        edges = _find_spanning_edges(
            assignments.join(payloads, "node"), ["group", "block"], matcher
        )
        components = connected_components(edges)
        if not oversized_groups.isEmpty():
            unresolved = self._unsettled(
                sized_members.filter("blocks > 1").drop("blocks"), components
            )
            if not unresolved.isEmpty():
                probes, targets = self._meetings(unresolved)
                block_pairs = self._tiles(probes, targets).join(payloads, "node")
                edges = _find_spanning_edges(
                    block_pairs, [*_PART_KEY, "seeker_block", "block"], matcher
                )
                components = _merge_components(components, connected_components(edges))
                release_checkpoints(probes, targets)
            release_checkpoints(unresolved)
        release_checkpoints(sized_members, oversized_groups)
        return components

    def _blocks(self) -> Column:
        return F.least(F.ceil(F.sum("places") / self.block_places), F.count("*"))

    def _unsettled(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members that could match another node, from groups that still have multiple components."""
        members = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        disconnected_groups = (
            members.groupBy("group")
            .agg(F.expr("min(component) != max(component) as divided"))
            .filter("divided")
        )
        members = lookup_join(members, disconnected_groups, ["group"], "left_semi")
        bounds = ShingleBounds(
            self.minhash, shingle_sets(self.minhash, self.candidates, members)
        )
        return materialize(bounds.reaching_other_nodes(members))

    def _meetings(self, unresolved: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return probes (members with each ``part`` they must search) and targets (members with their own part)."""
        bounds = ShingleBounds(
            self.minhash,
            materialize(shingle_sets(self.minhash, self.candidates, unresolved)),
        )
        members = materialize(bounds.reaching_other_components(unresolved))
        sizes = members.groupBy("group", "component").agg(
            F.sum("places").alias("places")
        )
        sort_key = F.struct("places", "component")
        largest = top_rows(
            sizes.filter(F.col("places") > self.block_places),
            ["group"],
            [sort_key.desc()],
            _MAX_CORE_COMPONENTS,
        )
        largest_first = F.sort_array(F.collect_list(sort_key), asc=False)["component"]
        core_components = largest.groupBy("group").agg(largest_first.alias("bodies"))
        targets = materialize(
            lookup_join(members, core_components, ["group"], "left")
            .withColumn("rank", F.expr("int(array_position(bodies, component))"))
            .withColumn("part", F.expr(f"if(rank > 0, component, {_UNASSIGNED})"))
        )
        core_probes = targets.withColumn(
            "part", F.expr("explode(if(rank > 0, slice(bodies, 1, rank - 1), bodies))")
        )
        probes = materialize(
            bounds.reaching_part(core_probes).unionByName(
                targets.filter(F.col("part") == _UNASSIGNED)
            )
        )
        release_checkpoints(bounds.sets, members)
        return probes, targets

    def _tiles(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Replicate rows so that every probe block is paired with every target block of the same part."""
        probe_blocks = probes.groupBy(*_PART_KEY).agg(
            self._blocks().alias("seeker_blocks")
        )
        block_counts = (
            targets.groupBy(*_PART_KEY)
            .agg(self._blocks().alias("blocks"))
            .join(probe_blocks, _PART_KEY)
        )

        def replicate(
            rows: DataFrame, block_col: str, other_block_col: str, is_probe: bool
        ) -> DataFrame:
            return lookup_join(rows, block_counts, _PART_KEY).select(
                *_PART_KEY,
                "node",
                "component",
                _assign_block(F.col(f"{block_col}s"), 0).alias(block_col),
                F.expr(
                    f"explode(sequence(0L, {other_block_col}s - 1)) as {other_block_col}"
                ),
                F.lit(is_probe).alias("seeks"),
                F.lit(not is_probe).alias("is_sought"),
            )

        return replicate(probes, "seeker_block", "block", True).unionByName(
            replicate(targets, "block", "seeker_block", False)
        )


def _merge_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merged``, whose nodes are existing component ids or previously unmatched nodes."""
    mapping = merged.selectExpr("node as component", "component as onward")
    relabelled = lookup_join(components, mapping, ["component"], "left").selectExpr(
        "node", "coalesce(onward, component)"
    )
    return materialize(merged.join(components, "node", "left_anti").union(relabelled))


def _assign_block(n_blocks: Column, salt: int) -> Column:
    return F.coalesce(
        F.pmod(F.xxhash64("group", "node", F.lit(salt)), n_blocks), F.lit(0)
    )


def _find_spanning_edges(
    members: DataFrame, block_cols: list[str], matcher: Matcher
) -> DataFrame:
    """Return a spanning forest over the matching components in each block, skipping already connected pairs."""

    def generate_edges(rows: list) -> Iterator[tuple[int, int]]:
        find_matches = matcher(rows)
        labels = np.array([row.component for row in rows])
        is_pending = np.array([row.is_sought for row in rows])
        for index, row in enumerate(rows):
            if row.seeks:
                is_pending[index] = False
                candidates = np.flatnonzero(is_pending & (labels != labels[index]))
                if len(candidates) and len(
                    matched_labels := labels[find_matches(index, candidates)]
                ):
                    yield from (
                        (label, int(labels[index]))
                        for label in set(matched_labels.tolist())
                    )
                    labels[np.isin(labels, matched_labels, kind="sort")] = labels[index]

    return map_groups(members, block_cols, generate_edges, "node bigint, other bigint")


def _make_signature_matcher(
    minhash: MinHash, rows: list
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = minhash.unpack([row.signature for row in rows])
    min_estimate = minhash.least_estimate
    return lambda index, candidates: candidates[
        minhash.estimate(signatures[index], signatures[candidates]) >= min_estimate
    ]


def _make_exact_matcher(
    minhash: MinHash, rows: list
) -> Callable[[int, np.ndarray], np.ndarray]:
    match_signatures = _make_signature_matcher(minhash, rows)
    shingle_ids = {}
    id_counter = count()
    sets = [
        np.fromiter(
            map(shingle_ids.setdefault, minhash.shingles(row.text), id_counter),
            np.int64,
        )
        for row in rows
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    probe_mask = np.zeros(next(id_counter), bool)

    def find_matches(index: int, candidates: np.ndarray) -> np.ndarray:
        candidates = match_signatures(index, candidates)
        probe_mask[sets[index]] = True
        overlap = np.array(
            [np.count_nonzero(probe_mask[sets[candidate]]) for candidate in candidates],
            np.int64,
        )
        probe_mask[sets[index]] = False
        return candidates[
            minhash.reaches_threshold(
                overlap, sizes[index] + sizes[candidates] - overlap
            )
        ]

    return find_matches
