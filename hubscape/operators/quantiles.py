"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscape.operators.groups import (
    has_oversized_group,
    lookup_join,
    with_group_totals,
)
from hubscape.session import checkpoint, checkpoint_as_table

TASK_VALUES = 100_000

# Histogram buckets per power of two in each pass, up to double precision.
_RESOLUTIONS = (2**4, 2**16, 2**28, 2**40, 2**52)


def exact_quantiles(
    value_counts: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    capacity: int = TASK_VALUES,
) -> DataFrame:
    """Return the count ``n`` and the named, linearly interpolated quantiles for each group with non-null values.

    ``value_counts`` must be a checkpointed ``groupBy(*by, column).count()``. Spark's exact percentile holds a
    group's distinct values in one task's memory. If a group has more than ``capacity``, histograms of
    increasing resolution first narrow down the candidate values.
    """
    value_counts = value_counts.filter(F.isnotnull(column)).select(
        *by, F.col(column).cast("double").alias("value"), "count"
    )
    for resolution in _RESOLUTIONS:
        if not has_oversized_group(value_counts, by, capacity):
            break
        value_counts = checkpoint_as_table(
            _collapse_non_target_buckets(
                value_counts, by, list(quantiles.values()), resolution
            )
        )
    percentiles = F.percentile("value", list(quantiles.values()), F.col("count"))
    quantile_columns = (percentiles[i].alias(name) for i, name in enumerate(quantiles))
    return value_counts.groupBy(*by).agg(F.sum("count").alias("n"), *quantile_columns)


def with_group_quantile(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantile: float,
    bounded: bool = False,
) -> DataFrame:
    """Add the exact ``quantile`` of ``column`` in each row's group, and ``n``, the group's non-null count."""
    if bounded:
        return with_group_totals(
            df, by, bounded, n=F.count(column), quantile=F.percentile(column, quantile)
        )
    group_quantiles = exact_quantiles(
        checkpoint(df.groupBy(*by, column).count()), by, column, {"quantile": quantile}
    )
    return lookup_join(df, group_quantiles, by, "left").fillna({"n": 0})


def _collapse_non_target_buckets(
    value_counts: DataFrame,
    by: Sequence[str],
    quantiles: Sequence[float],
    resolution: int,
) -> DataFrame:
    """Collapse each bucket that contains no target rank into one row, preserving the values at the target ranks.

    Buckets are logarithmic, ``resolution`` per power of two, so outliers do not force all other values into one.
    """
    bucket_keys = [*by, "side", "step"]
    bucket_sql = f"coalesce(floor(log2(abs(value)) * {resolution}), 0) as step"
    bucketed = value_counts.selectExpr("*", "sign(value) as side", bucket_sql)
    cumulative_count = F.sum("count").over(Window.partitionBy(*by).orderBy("value"))
    last_rank = F.sum("count").over(Window.partitionBy(*by)) - 1
    rank_predicates = [
        f"{quantile!r}d * last_rank between through - count - 1 and through"
        for quantile in quantiles
    ]
    buckets = checkpoint(
        bucketed.groupBy(*bucket_keys)
        .agg(F.min("value").alias("value"), F.sum("count").alias("count"))
        .withColumns({"through": cumulative_count, "last_rank": last_rank})
        .withColumn("wanted", F.expr(" or ".join(rank_predicates)))
    )
    candidates = lookup_join(
        bucketed,
        buckets.filter("wanted").select(*bucket_keys),
        bucket_keys,
        "left_semi",
    )
    return candidates.select(*value_counts.columns).union(
        buckets.filter("not wanted").select(*value_counts.columns)
    )
