"""Short summaries that jobs write to the log."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def log_preview(title: str, rows: DataFrame, order: Sequence[str]) -> None:
    """Log the row count and the first rows of a stored or checkpointed result."""
    preview = "".join(
        f"\n  {row.asDict()}" for row in rows.orderBy(*order).take(PREVIEW_ROWS)
    )
    log.info("%s: %d rows%s", title, rows.count(), preview)


def log_map_centre(title: str, points: DataFrame) -> int:
    """Log where a map of ``points`` is centred, and return how many there are."""
    return _log_centre(title, *points.agg(*_centre_aggregates()).first())


def write_and_log_centre(
    title: str, points: DataFrame, write: Callable[[DataFrame], object]
) -> None:
    """Like :func:`report_map_centre`, but measured while ``write`` stores the points, in no job of its own."""
    observation = Observation()
    write(points.observe(observation, *_centre_aggregates()))
    _log_centre(title, **observation.get)


def _centre_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
    ]


def _log_centre(title: str, count: int, lat: float | None, lon: float | None) -> int:
    if count:
        log.info(
            "%s: %d located, map centre at lat %.7f, lon %.7f", title, count, lat, lon
        )
    else:
        log.warning("%s: nothing could be located", title)
    return count
