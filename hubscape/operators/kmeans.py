"""Weighted k-means for many groups and many values of k in one job; MLlib fits one model at a time.

Every group uses twenty greedy k-means++ initialisations, sampled from all its points by hash. Each runs on the
full group until no assignment changes. A group that fits in one task is fitted locally. A larger group runs the
same algorithm distributed over blocks of its points, and converges to the same centres.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.functions.hashing import mix64
from hubscape.operators.distance_sums import EXACT
from hubscape.operators.geometry import POINT, TASK_POINTS
from hubscape.operators.groups import (
    broadcast_if_small,
    dispatch_by_group_size,
    lookup_join,
    repartition_by_keys,
    top_rows,
)
from hubscape.operators.silhouette import (
    mean_silhouette,
    with_silhouettes,
    compute_local_silhouettes,
)
from hubscape.operators.tasks import (
    Columns,
    apply_per_group,
    apply_per_cogroup,
    apply_to_lists,
    to_numpy_arrays,
    to_numpy_matrix,
)
from hubscape.operators.tiles import distinct_sites
from hubscape.session import checkpoint, checkpoint_as_table, release_checkpoints

# Maps a group's point count and distinct point count to the candidate values of k.
ClusterCounts = Callable[[int, int], Sequence[int]]

STARTS = 20

_TRIALS = 3
_BLOCK_TASKS = 8
_MAX_STEPS = 1000
_CONVERGENCE_TOLERANCE_DEGREES = 1e-12
_CENTRES = "centres array<struct<lat:double,lon:double>>"


def weighted_sites(points: DataFrame, by: Sequence[str], id_column: str) -> DataFrame:
    """Return ``distinct_sites`` with their total ``weight``, summed as decimals to be independent of row order."""
    return distinct_sites(
        points,
        by,
        id_column,
        weight=F.expr("double(sum(cast(weight as decimal(28, 18))))"),
    )


def nearest_centre() -> Column:
    """Return the zero-based index of the entry in ``centres`` nearest to the row's point."""
    sq_distances_sql = "transform(centres, c -> (lat - c.lat) * (lat - c.lat) + (lon - c.lon) * (lon - c.lon))"
    return F.expr(
        f"transform(array({sq_distances_sql}), d -> int(array_position(d, array_min(d))) - 1)[0]"
    )


def fit_centres(
    sites: DataFrame,
    by: Sequence[str],
    counts: ClusterCounts,
    seed: int,
    scored: bool = True,
    capacity: int = TASK_POINTS,
    summation: str = EXACT,
    bounded: bool = False,
) -> DataFrame:
    """Fit k-means to weighted sites, returning one row per group and ``k`` with the best run's sorted ``centres``.

    No cluster is empty, and each centre is the weighted mean of the points nearest to it. If ``scored``, also
    adds the group's point count (``points``) and weighted mean silhouette (``score``). The sites must be
    checkpointed unless all groups are known to be ``bounded`` by ``capacity``.
    """

    def fit_local(df: DataFrame) -> DataFrame:
        schema = f"k int, {_CENTRES}" + (
            ", points bigint, score double" if scored else ""
        )
        return apply_per_group(
            df, by, partial(_fit_group, counts, seed, scored), schema
        )

    def fit_distributed(df: DataFrame) -> DataFrame:
        blocks = _Blocks(df, by, _BLOCK_TASKS * capacity)
        runs = blocks.settle(blocks.draw_starts(counts, seed))
        best_runs = top_rows(runs, [*by, "k"], [F.col("cost").cast("float"), "start"])
        centres_sql = "transform(sequence(0, k - 1), c -> struct(centres[2 * c] as lat, centres[2 * c + 1] as lon))"
        models = checkpoint_as_table(
            best_runs.selectExpr(*by, "k", f"sort_array({centres_sql}) as centres")
        )
        release_checkpoints(runs)
        if not scored:
            return models
        labelled = lookup_join(
            repartition_by_keys(df, ["site"]), models, by
        ).withColumn("cluster", nearest_centre())
        scores = with_silhouettes(
            checkpoint(labelled.drop("centres")),
            [*by, "k"],
            "cluster",
            capacity,
            summation,
        )
        with_counts = models.join(blocks.groups.select(*by, "points"), list(by))
        return with_counts.join(
            mean_silhouette(scores, [*by, "k"]), [*by, "k", "points"], "left"
        ).fillna(0.0, ["score"])

    return (
        fit_local(sites)
        if bounded
        else dispatch_by_group_size(sites, by, capacity, fit_local, fit_distributed)
    )


def _fit_group(
    counts: ClusterCounts, seed: int, with_score: bool, group: pa.Table
) -> Columns:
    group = group.sort_by("site")
    points, (weight, copies) = to_numpy_matrix(group, POINT), to_numpy_arrays(
        group, "weight", "copies"
    )
    k_values = list(counts(int(copies.sum()), len(points)))
    if not k_values:
        return {}
    seeds, best_runs = np.empty((STARTS, 0, 2)), []
    for _ in range(max(k_values) + 1):
        seeds = _select_next_seeds(seeds, _propose_seeds(group, seeds, seed)[None])
    for k in k_values:
        # The first k seeds of a k-means++ initialisation are a valid initialisation for k clusters.
        centres, labels, cost = _run_lloyd(points, weight, seeds[:, :k])
        best_runs.append(
            (
                sorted(map(tuple, centres[_argmin_cost(cost)])),
                labels[_argmin_cost(cost)],
            )
        )
    result = {"k": k_values, "centres": [centres for centres, _ in best_runs]}
    if with_score:
        scores = compute_local_silhouettes(
            points, copies, [labels for _, labels in best_runs]
        )
        result |= {
            "points": [copies.sum()] * len(k_values),
            "score": np.average(scores, axis=1, weights=weight),
        }
    return result


class _Blocks:
    """Oversized groups hash-partitioned into blocks of about ``size`` sites.

    Each pass joins the model state to the checkpointed blocks and processes them in place.
    """

    def __init__(self, sites: DataFrame, by: Sequence[str], size: int) -> None:
        self.by, self.size = list(by), size
        aggregates = (
            F.count("*").alias("sites"),
            F.sum("copies").alias("points"),
            F.expr(f"ceil(count(*) / {size}) blocks"),
        )
        self.groups = checkpoint_as_table(sites.groupBy(*by).agg(*aggregates))
        block_id = F.pmod(F.xxhash64("site"), F.col("blocks")).alias("block")
        members = F.collect_list(F.struct("site", *POINT, "weight")).alias("members")
        partitioned = repartition_by_keys(
            lookup_join(sites, self.groups, by).select("*", block_id), [*by, "block"]
        )
        self.sites = checkpoint(partitioned.groupBy(*by, "block").agg(members))

    def draw_starts(self, counts: ClusterCounts, seed: int) -> DataFrame:
        """Return the flattened initial ``centres`` for every ``k`` and ``start``, using one pass per centre."""

        def get_k_values(group: pa.Table) -> Columns:
            return {
                "k": list(counts(group["points"][0].as_py(), group["sites"][0].as_py()))
            }

        def propose_candidates(state: pa.Table, block: pa.Table) -> Columns:
            return {
                "bids": [
                    _propose_seeds(
                        block,
                        _stack_column(state, "drawn").reshape(STARTS, -1, 2),
                        seed,
                    ).ravel()
                ]
            }

        def select_seeds(state: pa.Table, block_results: pa.Table) -> Columns:
            proposals = _stack_column(block_results.sort_by("block"), "bids").reshape(
                -1, STARTS, _TRIALS, _TRIALS, 4
            )
            return {
                "drawn": [
                    _select_next_seeds(
                        _stack_column(state, "drawn").reshape(STARTS, -1, 2), proposals
                    ).ravel()
                ]
            }

        k_values = checkpoint_as_table(
            apply_per_group(self.groups, self.by, get_k_values, "k int")
        )
        state = self.groups.select(
            *self.by, F.array().cast("array<double>").alias("drawn")
        )
        for _ in range((k_values.agg(F.max("k")).first()[0] or 0) + 1):
            previous_state, block_results = state, self._ask(
                state, propose_candidates, "bids array<double>"
            )
            state = checkpoint_as_table(
                apply_per_cogroup(
                    state, block_results, self.by, select_seeds, "drawn array<double>"
                )
            )
            release_checkpoints(previous_state)
        starts = k_values.join(state, self.by).withColumn(
            "start", F.explode(F.lit(list(range(STARTS))))
        )
        seeds_sql = (
            f"slice(drawn, int(start * size(drawn) div {STARTS}) + 1, 2 * k) as centres"
        )
        return starts.selectExpr(*self.by, "k", "start", seeds_sql)

    def settle(self, starts: DataFrame) -> DataFrame:
        """Run Lloyd's algorithm to convergence from every initialisation, and add each run's ``cost``.

        Each block emits the sites nearest a cluster boundary individually, and aggregates each cluster's interior
        sites into a weighted mean. Iterations on this summary are exact until a centre moves far enough for an
        interior site to change cluster.
        """
        runs = checkpoint_as_table(
            starts.withColumn("cost", F.lit(None).cast("double"))
        )
        run_keys = [*self.by, "k", "start"]
        schema = "k int, start int, slack double, inertia double, summary array<double>"
        for _ in range(_MAX_STEPS):
            if (active_runs := runs.filter("cost is null")).isEmpty():
                return runs
            summaries = self._ask(
                active_runs, partial(_summarise_block, self.size), schema
            )
            updated_runs = apply_per_cogroup(
                active_runs,
                summaries,
                run_keys,
                _update_centres,
                "centres array<double>, cost double",
            )
            previous_runs = runs
            runs = checkpoint_as_table(
                runs.filter("cost is not null").unionByName(updated_runs)
            )
            release_checkpoints(previous_runs)
        raise RuntimeError(f"k-means has not settled after {_MAX_STEPS} passes")

    def _ask(
        self,
        state: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        state_list = F.collect_list(F.struct(*state.columns, "blocks")).alias(
            "questions"
        )
        group_state = broadcast_if_small(
            checkpoint(
                state.join(self.groups, self.by).groupBy(*self.by).agg(state_list)
            )
        )
        blocks = lookup_join(self.sites, group_state, self.by)
        return apply_to_lists(
            blocks, [*self.by, "block"], ["questions", "members"], func, schema
        )


def _propose_seeds(block: pa.Table, seeds: np.ndarray, seed: int) -> np.ndarray:
    """Compute one block's proposals for a k-means++ seeding step.

    ``seeds`` holds each start's chosen centres, followed by the candidates for its next one. For each start,
    candidate and new sample, returns the block's cost if that candidate is chosen, and the highest sampling
    priority with its point. A site's priority is its sampling weight divided by an exponential variate hashed
    from its id, so it is selected with probability proportional to that weight.
    """
    points, (weight, site_ids) = to_numpy_matrix(block, POINT), to_numpy_arrays(
        block, "weight", "site"
    )
    sampling_weights = np.broadcast_to(weight, (STARTS, _TRIALS, len(weight)))
    if seeds.size:
        sq_distances = _squared_distances(points, seeds)
        sampling_weights = sampling_weights * np.minimum(
            sq_distances[:, -_TRIALS:],
            sq_distances[:, :-_TRIALS].min(1, initial=np.inf, keepdims=True),
        )
    salts = np.random.default_rng([seed, seeds.shape[1]]).integers(
        0, 2**64, (STARTS, 1, _TRIALS, 1), np.uint64
    )
    priorities = sampling_weights[:, :, None] / -np.log(
        ((mix64(salts ^ mix64(site_ids.astype(np.uint64))) >> 12) + 0.5) / 2**52
    )
    cost = np.broadcast_to(
        sampling_weights.sum(axis=2)[:, :, None, None], (STARTS, _TRIALS, _TRIALS, 1)
    )
    return np.concatenate(
        [
            cost,
            priorities.max(axis=3, keepdims=True),
            points[priorities.argmax(axis=3)],
        ],
        axis=3,
    )


def _select_next_seeds(seeds: np.ndarray, proposals: np.ndarray) -> np.ndarray:
    """Combine all blocks' proposals and accept each start's lowest-cost candidate as a seed.

    The highest-priority points become the next candidates.
    """
    starts = np.arange(STARTS)
    best_trial = _argmin_cost(proposals[:, :, :, 0, 0].sum(axis=0))
    samples = proposals[:, starts, best_trial]
    candidates = np.take_along_axis(
        samples, samples[..., 1:2].argmax(axis=0, keepdims=True), axis=0
    )[0, :, :, 2:]
    if not seeds.size:
        return candidates
    return np.concatenate(
        [seeds[:, :-_TRIALS], seeds[starts, best_trial - _TRIALS][:, None], candidates],
        axis=1,
    )


def _summarise_block(border_sites: int, runs: pa.Table, block: pa.Table) -> Columns:
    block = block.sort_by("site")
    points = to_numpy_matrix(block, POINT)
    weight = block["weight"].to_numpy()
    border_count = border_sites // runs["blocks"][0].as_py() + 1
    rows = []
    for flat_centres in runs["centres"].to_numpy():
        centres = flat_centres.reshape(-1, 2)
        distances = np.sqrt(_squared_distances(points, centres[None])[0])
        labels = distances.argmin(axis=0)
        min_distance = distances.min(axis=0)
        distances[labels, np.arange(len(points))] = np.inf
        margin = distances.min(axis=0) - min_distance
        border, interior = np.split(
            np.argpartition(margin, min(border_count, len(margin) - 1)), [border_count]
        )
        summary = [np.column_stack([points[border], weight[border]]).ravel()]
        inertia = 0.0
        for cluster in np.unique(labels[interior]):
            members = interior[labels[interior] == cluster]
            mean = centres[cluster] + np.average(
                points[members] - centres[cluster], axis=0, weights=weight[members]
            )
            summary.append([*mean, weight[members].sum()])
            inertia += np.square(points[members] - mean).sum(axis=1) @ weight[members]
        rows.append(
            (margin[interior].min(initial=np.inf) / 2, inertia, np.concatenate(summary))
        )
    return {
        "k": runs["k"],
        "start": runs["start"],
        **dict(zip(("slack", "inertia", "summary"), map(list, zip(*rows)))),
    }


def _update_centres(run: pa.Table, summaries: pa.Table) -> Columns:
    summaries = summaries.sort_by("block")
    sites = np.concatenate(summaries["summary"].to_numpy()).reshape(-1, 3)
    slack, inertia = to_numpy_arrays(summaries, "slack", "inertia")
    max_shift = max(slack.min(), _CONVERGENCE_TOLERANCE_DEGREES)
    centres, _, cost = _run_lloyd(
        sites[:, :2],
        sites[:, 2],
        _stack_column(run, "centres").reshape(1, -1, 2),
        max_shift,
    )
    return {
        "centres": [centres.ravel()],
        "cost": [None if cost is None else cost[0] + inertia.sum()],
    }


def _run_lloyd(
    points: np.ndarray, weight: np.ndarray, seeds: np.ndarray, max_shift: float = np.inf
):
    """Run Lloyd's algorithm from several starts until no assignment changes; return centres, labels and costs.

    A run that ends with an empty cluster has infinite cost. If any centre moves at least ``max_shift`` from its
    seed, iteration stops early and the costs are ``None``.
    """
    centres, (num_starts, k, _) = seeds.copy(), seeds.shape
    labels = np.full((num_starts, len(points)), -1)
    cost = np.zeros(num_starts)
    active = np.arange(num_starts)
    has_empty_cluster = np.zeros(num_starts, bool)
    # Sum offsets from a reference point to avoid losing precision when coordinates share their leading digits.
    moments = np.column_stack([(points - points[0]) * weight[:, None], weight])
    for _ in range(_MAX_STEPS):
        sq_distances = _squared_distances(points, centres[active])
        new_labels = sq_distances.argmin(axis=1)
        changed = (new_labels != labels[active]).any(axis=1)
        labels[active], cost[active] = new_labels, sq_distances.min(axis=1) @ weight
        if not len(active := active[changed]):
            break
        sums = (labels[active][:, None, :] == np.arange(k)[:, None]) @ moments
        is_empty = sums[:, :, 2:] == 0
        means = points[0] + sums[:, :, :2] / np.where(is_empty, 1, sums[:, :, 2:])
        centres[active], has_empty_cluster[active] = np.where(
            is_empty, centres[active], means
        ), is_empty.any(axis=(1, 2))
        if np.linalg.norm(centres - seeds, axis=2).max() >= max_shift:
            return centres, labels, None
    return centres, labels, np.where(has_empty_cluster, np.inf, cost)


def _argmin_cost(costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost, compared in float32 to be independent of summation order."""
    return costs.astype(np.float32).argmin(axis=-1)


def _stack_column(table: pa.Table, name: str) -> np.ndarray:
    return np.stack(table[name].to_numpy())


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    lat, lon = np.ascontiguousarray(points.T)
    return np.square(lat - centres[:, :, :1]) + np.square(lon - centres[:, :, 1:])
