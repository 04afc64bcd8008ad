"""Bounded samples for model fitting. Sampling is hash-based, so reruns and task retries are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sampled(hash_value: Column, fraction: Column | float) -> Column:
    """Return whether a 64-bit hash falls in the lowest ``fraction`` of its range."""
    return hash_value / 2.0**64 + 0.5 <= fraction


def hash_sample(
    df: DataFrame, id_column: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes, out of approximately ``total_rows``.

    A prefilter keeps only about twice the sample size, so the final sort stays small regardless of the task count.
    """
    id_hash = F.xxhash64(id_column)
    return (
        df.filter(is_sampled(id_hash, (2 * sample_size + 100) / max(total_rows, 1)))
        .orderBy(id_hash, *df.columns)
        .limit(sample_size)
    )
