"""Distance and grid cell functions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftright,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
# Metres per degree in the service area, used for the planar projection.
METRES_PER_LATITUDE = 111_000.0
METRES_PER_LONGITUDE = 78_000.0

CELL_COLUMNS = ("cell_lat", "cell_lon")

_CELL_ID_BASE = 1 << 32


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance between two positions in metres, using the haversine formula."""
    sin_lat = sin(radians(lat_b - lat_a) / 2)
    sin_lon = sin(radians(lon_b - lon_a) / 2)
    half_chord = sqrt(
        sin_lat * sin_lat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_lon * sin_lon
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def step_length_m() -> Column:
    """Return each row's distance in metres from ``previous_latitude`` and ``previous_longitude``."""
    column_names = ("previous_latitude", "previous_longitude", "latitude", "longitude")
    return great_circle_m(*map(col, column_names))


def cell_index(degrees: Column, cells_per_degree: int | Column) -> Column:
    """Return the grid index of a coordinate, rounded down; null on integer overflow."""
    return floor(degrees * cells_per_degree).try_cast("int")


def grid_cell(cells_per_degree: int | Column) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon`` for a row's position, for use with ``withColumns``."""
    return {
        "cell_lat": cell_index(col("latitude"), cells_per_degree),
        "cell_lon": cell_index(col("longitude"), cells_per_degree),
    }


def cell_id(cell_lat: Column, cell_lon: Column) -> Column:
    """Encode a cell as a ``bigint`` that sorts by latitude index, then longitude index."""
    return cell_lat.cast("bigint") * _CELL_ID_BASE + cell_lon + _CELL_ID_BASE // 2


def grid_cell_id(cells_per_degree: int) -> Column:
    """Return the :func:`cell_id` of a row's position."""
    return cell_id(**grid_cell(cells_per_degree))


def decode_cell_id(encoded_id: Column) -> dict[str, Column]:
    """Decode a :func:`cell_id` into ``cell_lat`` and ``cell_lon``, for use with ``withColumns``."""
    return {
        "cell_lat": shiftright(encoded_id, 32).cast("int"),
        "cell_lon": (
            encoded_id.bitwiseAND(_CELL_ID_BASE - 1) - _CELL_ID_BASE // 2
        ).cast("int"),
    }


def surrounding_cells(encoded_id: Column) -> Column:
    """Return the IDs of a cell and its eight neighbours."""
    offsets = [
        d_lat * _CELL_ID_BASE + d_lon for d_lat in (-1, 0, 1) for d_lon in (-1, 0, 1)
    ]
    return array(*[encoded_id + offset for offset in offsets])


def plane_point(latitude: Column, longitude: Column) -> Column:
    """Project a position to planar ``struct<x, y>`` coordinates in metres."""
    x = longitude * METRES_PER_LONGITUDE
    y = latitude * METRES_PER_LATITUDE
    return struct(x.alias("x"), y.alias("y"))


def fraction_along_segment(point: Column, start: Column, end: Column) -> Column:
    """Project a point onto a segment, returning a fraction clamped between 0 (start) and 1 (end)."""
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    dot_product = (point["x"] - start["x"]) * dx + (point["y"] - start["y"]) * dy
    return least(
        greatest(try_divide(dot_product, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )


def distance_to_segment(point: Column, start: Column, end: Column) -> Column:
    """Return the point-to-segment distance in metres. All arguments are :func:`plane_point` structs."""
    fraction = fraction_along_segment(point, start, end)
    dx = point["x"] - start["x"] - fraction * (end["x"] - start["x"])
    dy = point["y"] - start["y"] - fraction * (end["y"] - start["y"])
    return sqrt(dx * dx + dy * dy)
