"""Great-circle distances and a hierarchical spatial grid of cubic cells.

The grid uses 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
A parent cell has four times the side length of its children. ``position`` arguments are SQL
expressions of type ``struct<lat, lon>``; ``point`` and ``cell`` are of type ``struct<x, y, z>``.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0088
CELLS_PER_PARENT_SIDE = 4

# Distance tolerance: smaller differences are within the rounding error of the coordinates.
PRECISION_KM = 1e-10


def distance_km_sql(position: str, other: str) -> str:
    """Return SQL for the great-circle distance between two positions, using the haversine formula."""
    lat_term = f"pow(sin(radians({other}.lat - {position}.lat) / 2), 2)"
    lon_term = f"pow(sin(radians({other}.lon - {position}.lon) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({position}.lat)) * cos(radians({other}.lat)) * {lon_term}"
    return f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {haversine})))"


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def to_cartesian(position: str) -> Column:
    """Convert a position to Earth-centred Cartesian coordinates in kilometres."""
    lat = f"radians({position}.lat)"
    lon = f"radians({position}.lon)"
    radius = f"{EARTH_RADIUS_KM}D"
    xy_radius = f"{radius} * cos({lat})"
    return expr(
        f"struct({xy_radius} * cos({lon}) AS x, {xy_radius} * sin({lon}) AS y, {radius} * sin({lat}) AS z)"
    )


def point_to_cell(point: str, cell_size_km: float) -> Column:
    """Return the grid cell of the given side length that contains the point."""
    return expr(
        _xyz_struct_sql(*(f"floor({point}.{axis} / {cell_size_km}D)" for axis in "xyz"))
    )


def get_parent_cell(cell: str) -> Column:
    """Return the enclosing cell at the next coarser grid level."""
    return expr(_xyz_struct_sql(*(f"shiftright({cell}.{axis}, 2)" for axis in "xyz")))


def get_neighbouring_parent_cells(cell: str) -> Column:
    """Return the eight parent cells that cover every cell up to two cells away from this one."""
    axis_bounds = [
        (f"shiftright({cell}.{axis} - 2, 2)", f"shiftright({cell}.{axis} + 2, 2)")
        for axis in "xyz"
    ]
    return expr(
        "array("
        + ", ".join(_xyz_struct_sql(*corner) for corner in product(*axis_bounds))
        + ")"
    )


def min_distance_between_cells(cell: str, other: str, cell_size_km: float) -> Column:
    """Return a lower bound on the distance between any point in one cell and any point in the other."""
    return _distance_lower_bound(
        f"(abs({cell}.{axis} - {other}.{axis}) - 1) * {cell_size_km}D" for axis in "xyz"
    )


def min_distance_to_cell(point: str, cell: str, cell_size_km: float) -> Column:
    """Return a lower bound on the distance from ``point`` to any point in the cell."""
    return _distance_lower_bound(
        f"abs({point}.{axis} - ({cell}.{axis} + 0.5D) * {cell_size_km}D) - {cell_size_km / 2}D"
        for axis in "xyz"
    )


def _xyz_struct_sql(x: str, y: str, z: str) -> str:
    return f"struct({x} AS x, {y} AS y, {z} AS z)"


def _distance_lower_bound(axis_gaps) -> Column:
    sum_of_squares = " + ".join(f"pow(greatest(0D, {gap}), 2)" for gap in axis_gaps)
    return expr(f"sqrt({sum_of_squares}) - {PRECISION_KM}D")
