"""Prune candidate matches in large groups using shingle counts instead of pairwise comparisons.

A text's overlap with the union of other texts is an upper bound on its overlap with any one of them, and can be
computed in linear time with aggregations and joins. If the bound is below the threshold, so is every pair, so
pruning introduces no false negatives.

Member rows have a ``node``, its ``n_shingles``, its current ``component`` and ``fewest``, the minimum shingle count
in the group.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.llm.execution import apply_text_udf
from hubscape.llm.minhash import MinHash
from hubscape.operators.groups import lookup_join


@dataclass(frozen=True)
class ShingleBounds:
    """Similarity upper-bound filters for members. ``sets`` has ``node``, ``component`` and hashed ``shingles``."""

    minhash: MinHash
    sets: DataFrame

    def reaching_other_nodes(self, members: DataFrame) -> DataFrame:
        """Drop members with too many shingles found in no other node, e.g. boilerplate plus new text, or heavy edits.

        This is the cheapest filter because it scans the sets only once.
        """
        shingles = _explode_shingles(self.sets)
        frequencies = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            frequencies.filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        overlaps = members.join(unique_counts, "node", "left").withColumn(
            "common", F.expr("n_shingles - zeroifnull(private)")
        )
        return self._reaching(overlaps).select(*members.columns)

    def reaching_other_components(self, members: DataFrame) -> DataFrame:
        """Drop members that can only match within their own component, such as already linked near-duplicates."""
        shingles = _explode_shingles(self.sets)
        shingle_flags = shingles.groupBy("shingle").agg(
            F.expr("min(component) != max(component) as crosses")
        )
        shared = lookup_join(
            shingles, shingle_flags.filter("crosses"), ["shingle"], "left_semi"
        )
        shared_counts = shared.groupBy("node").agg(F.count("*").alias("common"))
        return self._reaching(members.join(shared_counts, "node")).select(
            *members.columns
        )

    def reaching_part(self, members: DataFrame) -> DataFrame:
        """Drop members that share too few shingles with the target component in their ``part`` column."""
        pairs = members.select("node", "part").distinct()
        component_sets = self.sets.selectExpr("component as part", "shingles")
        target_shingles = _explode_shingles(
            lookup_join(
                component_sets, pairs.select("part").distinct(), ["part"], "left_semi"
            )
        ).distinct()
        shared = lookup_join(
            _explode_shingles(pairs.join(self.sets, "node")),
            target_shingles,
            ["part", "shingle"],
            "left_semi",
        )
        shared_counts = shared.groupBy("node", "part").agg(F.count("*").alias("common"))
        return self._reaching(members.join(shared_counts, ["node", "part"])).select(
            *members.columns
        )

    def _reaching(self, overlaps: DataFrame) -> DataFrame:
        min_union_size = F.expr("n_shingles + greatest(fewest - common, 0)")
        return overlaps.filter(
            self.minhash.reaches_threshold(F.col("common"), min_union_size)
        )


def shingle_sets(minhash: MinHash, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the hashed shingle set of each member node from a table of ``node`` and ``text``."""
    hashes = apply_text_udf(
        F.col("text"),
        lambda text: minhash.shingle_hashes(text).view(np.int64),
        "array<bigint>",
    )
    nodes = members.select("node", "component").distinct()
    return texts.join(nodes, "node").select(
        "node", "component", hashes.alias("shingles")
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    # Sets are never empty. Use explode_outer because explode adds a non-empty filter that recomputes the sets.
    return sets.withColumn("shingle", F.explode_outer("shingles")).drop("shingles")
