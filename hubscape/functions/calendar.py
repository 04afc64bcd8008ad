"""Weekday, holiday and time-of-day features for food order demand."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday names and the matching indicator columns, Monday first.
WEEKDAY_NAMES = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")
WEEKDAY_FLAGS = ("is_mon", "is_tue", "is_wed", "is_thu", "is_fri", "is_sat", "is_sun")

# Holidays in the study period, January to June 2021.
HOLIDAYS = (
    "2021-01-01",
    "2021-02-10",
    "2021-02-11",
    "2021-02-12",
    "2021-02-13",
    "2021-03-01",
    "2021-05-05",
    "2021-05-19",
    "2021-06-06",
)


def weekday_name(weekday: Column) -> Column:
    """Return the Korean name for a weekday index (Monday = 0)."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), weekday)


def weekday_flags(day: Column | str) -> dict[str, Column]:
    """One-hot encode the weekday as seven 0/1 columns, regardless of which weekdays appear in the data."""
    weekday = F.weekday(day)
    return {
        name: (weekday == index).cast("int") for index, name in enumerate(WEEKDAY_FLAGS)
    }


def is_holiday(day: Column, holidays: Sequence[str] = HOLIDAYS) -> Column:
    """Check whether a date is in ``holidays``, given as ``yyyy-MM-dd`` strings."""
    return day.isin([date.fromisoformat(holiday) for holiday in holidays])


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def is_lunch(hour: Column) -> Column:
    """Check whether the hour is between 11 and 13, inclusive."""
    return hour.between(11, 13)


def is_dinner(hour: Column) -> Column:
    """Check whether the hour is between 17 and 20, inclusive."""
    return hour.between(17, 20)


def is_late_night(hour: Column) -> Column:
    """Check whether the hour is between 21 and 3, inclusive, wrapping around midnight."""
    return ~hour.between(4, 20)


def cyclic_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine features, so the end of a cycle is adjacent to its start."""
    angle = value * math.tau / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
