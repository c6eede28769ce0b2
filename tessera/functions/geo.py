"""Spherical geometry as Column expressions.

Distances are great-circle distances on a sphere of radius 6,371,009 m (the mean Earth radius
used by common geodesy libraries for their great-circle distance).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_009.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def chord_for_distance(distance_m: float) -> float:
    """Straight-line (chord) length on the unit sphere for a great-circle distance in metres."""
    return 2.0 * math.sin(distance_m / (2.0 * EARTH_RADIUS_M))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """3-D unit vector of a point; unlike degrees it has no seams at the poles or date line."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def grid_cell(lat: Column, lon: Column, cell: float) -> Column:
    """Cubic grid cell (struct of three longs) of a point's unit vector, with edge ``cell``."""
    x, y, z = unit_vector(lat, lon)
    return F.struct(
        F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"), F.floor(z / cell).alias("cz")
    )


def neighbour_cells(cell_col: Column) -> Column:
    """Array of the 27 cells around (and including) a grid cell."""
    offs = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    return F.array(*[
        F.struct(
            (cell_col["cx"] + a).alias("cx"), (cell_col["cy"] + b).alias("cy"), (cell_col["cz"] + c).alias("cz")
        )
        for a, b, c in offs
    ])
