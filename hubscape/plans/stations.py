"""Robot station placement: per neighbourhood, drop isolated housing complexes, then weight and cluster the rest.

Distances here are Euclidean on (lat, lon) in degrees, which is adequate inside one neighbourhood.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubscape.functions.maps import marker_size, palette_index
from hubscape.operators.distance_sums import EXACT, MULTILEVEL
from hubscape.operators.geometry import POINT, TASK_POINTS
from hubscape.operators.groups import (
    dispatch_by_group_size,
    has_oversized_group,
    lookup_join,
    top_rows,
    with_group_totals,
)
from hubscape.operators.hulls import compute_group_hulls
from hubscape.operators.kmeans import fit_centres, nearest_centre, weighted_sites
from hubscape.operators.nearest import nearest_other
from hubscape.operators.numbering import with_running_offset
from hubscape.operators.quantiles import with_group_quantile
from hubscape.operators.silhouette import (
    SECTORS,
    build_coreset,
    mean_silhouette,
    with_silhouettes,
)
from hubscape.plans.features import SEED
from hubscape.plans.housing import cached_complex_points, complex_points
from hubscape.plans.reporting import write_and_log_centre
from hubscape.plans.stores import DONG_KEY
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

COMPLEX_COLUMNS = ("complex_id", *DONG_KEY, "households", *POINT)

# A neighbourhood with fewer complexes is not analysed; it gets one station at its unweighted centroid.
MIN_COMPLEXES = 3
MAX_STATIONS = 8

# The isolation radius is this quantile of the nearest-neighbour distances, with the floor as a lower bound.
RADIUS_QUANTILE = 0.9
RADIUS_FLOOR_DEG = 0.0015
_RADIUS_TOLERANCE_DEG = 1e-12

# Output range for min-max scaling. The uniform weight applies when all household counts are equal.
MIN_WEIGHT = 0.15
MAX_WEIGHT = 1.0
UNIFORM_WEIGHT = 0.5


def compute_complex_weights(
    complexes: DataFrame, capacity: int = TASK_POINTS
) -> DataFrame:
    """Add ``nearest_deg``, ``radius_deg``, ``kept`` and ``weight`` (null if isolated) to geocoded complexes."""
    return dispatch_by_group_size(
        checkpoint(complexes),
        DONG_KEY,
        capacity,
        partial(_compute_weights, bounded=True),
        _compute_weights,
    )


def _compute_weights(complexes: DataFrame, bounded: bool = False) -> DataFrame:
    return _scale_weights(_flag_isolated(complexes, bounded), bounded)


def _flag_isolated(complexes: DataFrame, bounded: bool) -> DataFrame:
    """Apply DBSCAN's noise rule with minPts = 2: a point is ``kept`` if it has a neighbour within the radius."""
    distances = nearest_other(complexes, DONG_KEY, "complex_id", bounded)
    distances = distances if bounded else checkpoint(distances)
    return with_group_quantile(
        distances, DONG_KEY, "distance_deg", RADIUS_QUANTILE, bounded
    ).selectExpr(
        *complexes.columns,
        f"if(n < {MIN_COMPLEXES}, null, distance_deg) as nearest_deg",
        f"if(n < {MIN_COMPLEXES}, null, greatest(quantile, {RADIUS_FLOOR_DEG}d)) as radius_deg",
        f"n < {MIN_COMPLEXES} or nearest_deg - radius_deg <= {_RADIUS_TOLERANCE_DEG} as kept",
    )


def _scale_weights(flagged: DataFrame, bounded: bool) -> DataFrame:
    """Min-max scale household counts to weights across each neighbourhood's non-isolated complexes."""
    kept_households = F.expr("if(kept, households, null)")
    normalised = F.expr("try_divide(households - fewest, most - fewest)")
    weight = F.coalesce(
        MIN_WEIGHT + (MAX_WEIGHT - MIN_WEIGHT) * normalised, F.lit(UNIFORM_WEIGHT)
    )
    with_min_max = with_group_totals(
        flagged,
        DONG_KEY,
        bounded,
        fewest=F.min(kept_households),
        most=F.max(kept_households),
    )
    return with_min_max.select(
        *flagged.columns, F.when(F.col("kept"), weight).alias("weight")
    )


def station_counts(complexes: int, sites: int) -> range:
    """Return the candidate station counts; a silhouette score requires fewer clusters than complexes."""
    return range(2, min(MAX_STATIONS, complexes - 1, sites) + 1)


def assign_stations(
    complexes: DataFrame,
    seed: int = SEED,
    summation: str = MULTILEVEL,
    bounded: bool = False,
) -> DataFrame:
    """Add ``kept``, ``hub_id`` (null if isolated) and the per-dong count ``dong_complexes`` to geocoded complexes.

    Hub ids are consecutive from 0, with neighbourhoods ordered by their lowest complex id. Silhouette scores only
    select the number of stations here, so ``summation`` defaults to the near-linear method, accurate to eleven
    digits. Set ``bounded`` if every neighbourhood is known to fit in one task, to skip the group size checks.
    """

    def get_k_candidates(num_complexes: int, num_sites: int) -> Sequence[int]:
        # With no candidates to compare, use one cluster for each of the one or two distinct points.
        return station_counts(num_complexes, num_sites) or [num_sites]

    weighted = (
        _compute_weights(complexes, bounded=True)
        if bounded
        else compute_complex_weights(complexes)
    )
    dong_aggregates = {
        "first_complex": F.min("complex_id"),
        "dong_complexes": F.count("*"),
    }
    weighted = weighted.drop("nearest_deg", "radius_deg")
    flagged = checkpoint(
        with_group_totals(
            weighted if bounded else checkpoint(weighted),
            DONG_KEY,
            bounded,
            **dong_aggregates,
        )
    )
    sites = weighted_sites(
        flagged.filter("kept"), [*DONG_KEY, *dong_aggregates], "complex_id"
    )
    sites = sites if bounded else checkpoint(sites)
    fits = fit_centres(
        sites,
        [*DONG_KEY, *dong_aggregates],
        get_k_candidates,
        seed,
        summation=summation,
        bounded=bounded,
    )
    centres_expr = f"if(dong_complexes < {MIN_COMPLEXES}, slice(centres, 1, 1), centres) as centres"
    best_fits = top_rows(fits, DONG_KEY, [F.desc("score"), "k"]).selectExpr(
        *DONG_KEY, "first_complex", centres_expr
    )
    best_fits = with_running_offset(
        checkpoint(best_fits), "first_complex", F.size("centres"), "first_hub"
    )
    hub_id = F.when(F.col("kept"), F.col("first_hub") + nearest_centre())
    assigned = lookup_join(flagged, best_fits, DONG_KEY)
    return assigned.select(
        *complexes.columns, "kept", hub_id.alias("hub_id"), "dong_complexes"
    )


def stations_with_hulls(
    members: DataFrame, list_flat: bool = True, bounded: bool = False
) -> DataFrame:
    """Compute each station's size, centre and ``hull`` from checkpointed ``kept`` rows of :func:`assign_stations`."""
    aggregates = _station_aggregates(
        by_households=F.max("dong_complexes") >= MIN_COMPLEXES
    )
    return compute_group_hulls(
        members,
        ["hub_id", *DONG_KEY],
        "complex_id",
        aggregates,
        list_flat=list_flat,
        bounded=bounded,
    )


def station_centres(members: DataFrame) -> DataFrame:
    """Compute each station's size and centre as in :func:`stations_with_hulls`, without the convex hull."""
    return members.groupBy("hub_id").agg(
        *_station_aggregates(by_households=F.max("dong_complexes") >= MIN_COMPLEXES)
    )


def _station_aggregates(by_households: Column) -> list[Column]:
    """Build station size and centre aggregates. Weighted centres use raw household counts, not the scaled weights."""
    weighted_means = {
        axis: F.expr(f"try_divide(sum(households * {axis}), sum(households))")
        for axis in POINT
    }
    return [
        F.count("*").alias("complexes"),
        F.sum("households").alias("households"),
        *(
            F.when(by_households, weighted_means[axis])
            .otherwise(F.avg(axis))
            .alias(axis)
            for axis in POINT
        ),
    ]


def _read_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    return complex_points(spark, data_dir).select(*COMPLEX_COLUMNS)


def _checkpoint_weighted_sites(complexes: DataFrame) -> DataFrame:
    return checkpoint(weighted_sites(complexes, DONG_KEY, "complex_id"))


def apartment_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each housing complex's nearest neighbour within its neighbourhood."""
    find_nearest = partial(nearest_other, by=DONG_KEY, id_column="complex_id")
    complexes = checkpoint(_read_complexes(spark, data_dir).drop("households"))
    return dispatch_by_group_size(
        complexes,
        DONG_KEY,
        TASK_POINTS,
        partial(find_nearest, bounded=True),
        find_nearest,
    ).drop(*POINT)


def apartment_noise_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag isolated complexes using a radius derived from each neighbourhood's nearest-neighbour distances."""
    return compute_complex_weights(_read_complexes(spark, data_dir)).drop("weight")


def household_weight_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale households to clustering weights within each neighbourhood, so that huge complexes don't dominate."""
    return (
        compute_complex_weights(_read_complexes(spark, data_dir))
        .filter("kept")
        .select(*COMPLEX_COLUMNS, "weight")
    )


def household_weighted_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place one default station at each neighbourhood's household-weighted centre."""
    is_weighted = F.count("*") >= MIN_COMPLEXES
    stations = (
        _read_complexes(spark, data_dir)
        .groupBy(*DONG_KEY)
        .agg(
            F.min("complex_id").alias("first_complex"),
            is_weighted.alias("weighted"),
            *_station_aggregates(is_weighted),
        )
    )
    numbered = with_running_offset(
        checkpoint(stations), "first_complex", F.lit(1), "station_id"
    )
    return numbered.select(
        *DONG_KEY, "station_id", "complexes", "households", "weighted", *POINT
    )


def dong_silhouette(
    spark: SparkSession, data_dir: str, summation: str = EXACT
) -> DataFrame:
    """Compute exact silhouette scores for each district's housing, treating neighbourhoods as clusters.

    ``summation='multilevel'`` is accurate to eleven digits and runs in near-linear time.
    """
    weighted = checkpoint(household_weight_scaling(spark, data_dir))
    scored = checkpoint(
        with_silhouettes(
            _checkpoint_weighted_sites(weighted),
            ["district"],
            "dong",
            summation=summation,
        )
    )
    district_scores = mean_silhouette(scored, ["district"]).selectExpr(
        "district", "score as district_score"
    )
    scored = lookup_join(
        scored.select(*DONG_KEY, *POINT, "silhouette"), district_scores, ["district"]
    )
    return lookup_join(weighted, scored, [*DONG_KEY, *POINT]).select(
        "complex_id", *DONG_KEY, "silhouette", "district_score"
    )


def dong_silhouette_approx(
    spark: SparkSession, data_dir: str, sectors: int = SECTORS
) -> DataFrame:
    """Estimate each district's weighted silhouette score at a bounded cost per neighbourhood.

    Each neighbourhood's complexes are binned into a coreset with ``sectors`` bins per ring. Doubling ``sectors``
    halves each complex's displacement and quadruples the number of bins.
    """
    if sectors < 1:
        raise ValueError(f"sectors must be at least 1, not {sectors}")
    sites = _checkpoint_weighted_sites(household_weight_scaling(spark, data_dir))
    coreset = checkpoint(build_coreset(sites, ["district"], "dong", sectors))
    dong_counts = coreset.groupBy("district").agg(
        F.count_distinct("dong").alias("dongs")
    )
    scores = mean_silhouette(
        with_silhouettes(coreset, ["district"], "dong"), ["district"]
    )
    column_mapping = {"points": "complexes", "score": "score_estimate"}
    return (
        scores.join(dong_counts, "district")
        .select("district", "points", "dongs", "score")
        .withColumnsRenamed(column_mapping)
    )


def dong_weighted_kmeans(
    spark: SparkSession, data_dir: str, clusters: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster each neighbourhood's housing into a given number of station areas with household-weighted k-means."""
    if clusters < 1:
        raise ValueError(f"clusters must be at least 1, not {clusters}")
    weighted = checkpoint(household_weight_scaling(spark, data_dir))
    sites = _checkpoint_weighted_sites(weighted)
    fits = fit_centres(
        sites,
        DONG_KEY,
        lambda _, num_sites: [min(clusters, num_sites)],
        seed,
        scored=False,
    )
    return (
        lookup_join(weighted, fits, DONG_KEY)
        .withColumn("cluster", nearest_centre())
        .withColumns(
            {f"centre_{axis}": F.expr(f"centres[cluster].{axis}") for axis in POINT}
        )
        .select("complex_id", *DONG_KEY, "k", "cluster", "centre_lat", "centre_lon")
    )


def dong_hub_count_search(
    spark: SparkSession, data_dir: str, seed: int = SEED, summation: str = EXACT
) -> DataFrame:
    """Choose each neighbourhood's number of stations, two to eight, by comparing weighted silhouette scores."""
    sites = _checkpoint_weighted_sites(household_weight_scaling(spark, data_dir))
    rank = F.row_number().over(
        Window.partitionBy(*DONG_KEY).orderBy(F.desc("score"), "k")
    )
    return (
        fit_centres(sites, DONG_KEY, station_counts, seed, summation=summation)
        .selectExpr(*DONG_KEY, "k", "points as complexes", "centres", "score")
        .withColumn("chosen", rank == 1)
    )


def population_hub_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    summation: str = MULTILEVEL,
) -> DataFrame:
    """Assign geocoded complexes to stations, adding a marker size and palette index for map rendering."""
    assigned = assign_stations(_read_complexes(spark, data_dir), seed, summation).drop(
        *POINT, "dong_complexes"
    )
    style = {
        "marker_size": marker_size(F.col("households")),
        "palette_index": palette_index("hub_id"),
    }
    return Output(spark, output_dir)["station_assignment"].write_table(
        assigned.withColumns(style)
    )


def population_hub_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    seed: int = SEED,
    summation: str = MULTILEVEL,
) -> DataFrame:
    """Place robot stations in every neighbourhood, with each station's household count, centre and convex hull."""
    geocoded = cached_complex_points(Output(spark, cache_dir), data_dir)
    bounded = not has_oversized_group(geocoded, DONG_KEY, TASK_POINTS)
    complexes = checkpoint(assign_stations(geocoded, seed, summation, bounded))
    members = complexes.filter("kept")
    assigned = complexes.drop("dong_complexes")
    stations = checkpoint(stations_with_hulls(members, bounded=bounded))
    output = Output(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output["stations"].write_json(stations),
        lambda: output["station_complexes"].write_json(
            members.select("complex_name", *POINT, "hub_id", "households")
        ),
        lambda: write_and_log_centre(
            "housing complexes", assigned, output["complex_stations"].write_table
        ),
        lambda: log.info("%d stations in all", stations.count()),
    )
    return stations
