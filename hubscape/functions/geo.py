"""Geospatial distance functions and the robot travel time model."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class TravelModel:
    """Delivery time limit, robot speed, and the detour and delay factors applied to straight-line travel."""

    # Defaults: 10-minute limit, 15 km/h, road distance 1.35x the straight line, and 2.22x travel time for waits.
    minutes: float = 10
    speed_kmh: float = 15.0
    detour_factor: float = 1.35
    delay_factor: float = 2.22

    def __post_init__(self) -> None:
        if not all(0 < value < math.inf for value in vars(self).values()):
            raise ValueError(f"travel settings must be positive and finite: {self}")

    @property
    def limit_km(self) -> float:
        """Maximum straight-line distance a robot can cover within the delivery time limit."""
        return (
            (self.minutes / 60)
            * self.speed_kmh
            / (self.detour_factor * self.delay_factor)
        )

    def trip_minutes(self, distance_km: Column) -> Column:
        """Estimate the travel time in minutes for a straight-line distance."""
        return (
            60 * distance_km * self.detour_factor * self.delay_factor / self.speed_kmh
        )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance between two points. Arguments name coordinate columns in degrees."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, so distances can be compared without trigonometry."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length, the straight-line distance through the Earth."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc(chord_km: Column) -> Column:
    """Convert chord length to great-circle distance (inverse of :func:`arc_to_chord`). Expects no nulls."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
