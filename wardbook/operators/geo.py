"""Geospatial nearest-neighbour search by great-circle distance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.neighbors import CELL_POINTS, DistanceMetric, nearest_neighbors

EARTH_RADIUS_KM = 6371.0


def _chord_to_arc_km(chord: np.ndarray) -> np.ndarray:
    arc = (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_KM), 1.0))
    )
    return np.floor(arc * 1000 + 0.5) / 1000


# Chord length never exceeds arc length, and the arc's rounding error is less than a metre.
GREAT_CIRCLE = DistanceMetric(
    report=_chord_to_arc_km, reach=lambda distance_km: distance_km + 0.001
)


def find_nearest_locations(
    origins: DataFrame,
    destinations: DataFrame,
    k: int,
    max_km: float,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Run ``nearest_neighbors`` on ``id``, ``lat`` and ``lon`` columns, in great-circle km rounded to 3 decimals.

    The search uses 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    cartesian_coords = {
        axis: coordinate * EARTH_RADIUS_KM for axis, coordinate in unit_vector.items()
    }
    return nearest_neighbors(
        origins.withColumns(cartesian_coords),
        destinations.withColumns(cartesian_coords),
        list(cartesian_coords),
        k,
        scale=GREAT_CIRCLE,
        max_distance=max_km,
        cell_points=cell_points,
    )
