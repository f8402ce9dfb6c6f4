"""Geospatial expressions for coordinates, distances and grid cells, using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def to_cartesian(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> list[Column]:
    """Convert a point to Earth-centred x, y and z in metres, avoiding edge cases at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return [
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_M,
    ]


def squared_chord_to_metres(squared_chord: Column) -> Column:
    """Convert the squared chord length between two points to their great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_M
    # For antipodal points, floating-point error can push the arcsine argument slightly above 1.
    return F.nanvl(F.asin(F.sqrt(squared_chord) / diameter), F.pi() / 2) * diameter


def distance_metres(
    start: tuple[ColumnOrName, ColumnOrName], end: tuple[ColumnOrName, ColumnOrName]
) -> Column:
    """Compute the haversine distance in metres between two (latitude, longitude) points."""
    (lat1, lon1), (lat2, lon2) = (map(F.radians, point) for point in (start, end))
    lon_term = F.cos(lat1) * F.cos(lat2) * F.sin((lon1 - lon2) / 2) ** 2
    return squared_chord_to_metres(
        (F.sin((lat1 - lat2) / 2) ** 2 + lon_term) * (2 * EARTH_RADIUS_M) ** 2
    )


def grid_cell(cells_per_degree: int | Column) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices for a row with valid coordinates."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).try_cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).try_cast("int"),
    }


def cell_neighbourhood() -> Column:
    """Return a row's grid cell and its eight neighbours, each with its Manhattan distance in ``steps``."""
    cells = (
        f"struct(cell_y + {dy} AS cell_y, cell_x + {dx} AS cell_x, {abs(dy) + abs(dx)} AS steps)"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    return F.expr(f"array({', '.join(cells)})")
