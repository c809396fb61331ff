"""Exact k-nearest-neighbour search on geographic coordinates, without a cross join.

Coordinates are projected onto the unit sphere, where Euclidean distance preserves great-circle ordering
and the poles and date line need no special handling. Points are indexed in a multi-level grid of cubic
cells. For each location, the smallest enclosing cell with enough stations sets the search radius: the
distance to the farthest corner of those stations' bounding box. Only cells within that radius are
searched. Dense areas use smaller cells, so each cell is searched by only a few locations.

Spark's size estimates ignore the rows added by explode, so joins on cell keys use hints to prevent broadcasting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.geography import EARTH_RADIUS_M, haversine_distance_m
from spokeflow.sources.scratch import materialize

_AXES = ["x", "y", "z"]
_LOCATION_COLUMNS = ["lat", "lon"]
_CELL_KEYS = ["level", "cell_x", "cell_y", "cell_z"]

# At level 0 one cell covers the whole globe; at the finest level a cell is about 3 mm wide.
_FINEST_LEVEL = 33
# Distances are ranked at millimetre precision, so pad the search radius to include ties.
_DISTANCE_TOLERANCE = 0.002 / EARTH_RADIUS_M


def _cell_index(coordinate: str) -> Column:
    """Return a coordinate's grid cell index along one axis at the row's ``level``."""
    return F.expr(f"floor(({coordinate} + 2) * pow(2, level - 2))")


def _candidate_points(stations: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` stations per location (row number ``turn``) and project them onto the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return (
        stations.withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy(_LOCATION_COLUMNS).orderBy("station")
            ),
        )
        .filter(F.col("turn") <= k)
        .withColumns(
            {
                "x": F.cos(lat) * F.cos(lon),
                "y": F.cos(lat) * F.sin(lon),
                "z": F.sin(lat),
            }
        )
    )


def _explode_grid_levels(points: DataFrame) -> DataFrame:
    levels = points.withColumn(
        "level", F.expr(f"explode(sequence(0, {_FINEST_LEVEL}))")
    )
    return levels.withColumns({f"cell_{axis}": _cell_index(axis) for axis in _AXES})


def _find_search_cells(grid_points: DataFrame, k: int) -> DataFrame:
    """For each location, return a set of cells guaranteed to contain its ``k`` nearest stations."""
    bounds = (
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    )
    eligible_cells = (
        grid_points.groupBy(_CELL_KEYS)
        .agg(F.count("*").alias("held"), *bounds)
        .filter(f"held >= {k} OR level = 0")
    )
    max_squared_distance = sum(
        F.expr(f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)")
        for axis in _AXES
    )
    cells = (
        grid_points.filter("turn = 1")
        .join(eligible_cells.hint("shuffle_hash"), _CELL_KEYS)
        .groupBy(*_LOCATION_COLUMNS, *_AXES)
        .agg(
            F.max("level").alias("level"),
            (F.sqrt(F.min(max_squared_distance)) + _DISTANCE_TOLERANCE).alias("reach"),
        )
    )
    for axis in _AXES:
        cell_range = F.sequence(
            _cell_index(f"{axis} - reach"), _cell_index(f"{axis} + reach")
        )
        cells = cells.withColumn(f"cell_{axis}", F.explode(cell_range))
    return cells.select(*_LOCATION_COLUMNS, *_CELL_KEYS)


def _top_k_nearest(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank_window = Window.partitionBy(keys).orderBy(
        F.round("distance_m", 3), "neighbour"
    )
    return pairs.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def nearest_neighbours(stations: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other stations for each station with valid coordinates, with no distance limit.

    Ties are broken by the lower station key. Only the first ``k + 1`` stations at a location can
    therefore be neighbours, and co-located stations share a single search.
    """
    valid_stations = stations.select("station", *_LOCATION_COLUMNS).filter(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
    )
    search_k = k + 1
    grid_points = _explode_grid_levels(
        materialize(_candidate_points(valid_stations, search_k))
    )
    grid_index = grid_points.selectExpr(
        *_CELL_KEYS, "station AS neighbour", "lat AS other_lat", "lon AS other_lon"
    )
    distance = haversine_distance_m(
        F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")
    )
    pairs = (
        _find_search_cells(grid_points, search_k)
        .join(grid_index.hint("merge"), _CELL_KEYS)
        .select(*_LOCATION_COLUMNS, "neighbour", distance.alias("distance_m"))
    )
    candidates = valid_stations.join(
        _top_k_nearest(pairs, _LOCATION_COLUMNS, search_k), _LOCATION_COLUMNS
    ).filter("station != neighbour")
    return _top_k_nearest(candidates, ["station"], k).select(
        "station", "place", "neighbour", "distance_m"
    )
