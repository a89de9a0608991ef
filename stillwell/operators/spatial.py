"""Exact nearest-neighbour search on the globe, at any distance and point density.

Coordinates are snapped to a 3D millimetre grid. A *cell* of level n is a cube with sides of 2**n mm,
and each non-empty cell stores its target count and their bounding box. A search starts from a radius
guaranteed to contain enough targets, visits the few cells of about that size that intersect the
radius, and subdivides dense cells while shrinking the radius. Sources are only compared with the
targets of cells that contain at most `MAX_CELL_SIZE` of them.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.functions.geo import to_ecef_mm, haversine_distance_m
from stillwell.operators.components import connected_components
from stillwell.operators.joins import hint_shuffle_join, lookup_join
from stillwell.operators.rows import union_all
from stillwell.scratch import checkpoint, checkpoint_and_measure

MAX_CELL_SIZE = 256
# Level of the root cell, which contains the whole globe.
_MAX_GRID_LEVEL = 34
# Allows for grid rounding error at both endpoints of two distances.
_TOLERANCE_MM = 4
_AXES = ("x", "y", "z")
_BOUND_SIGNS = {"low": -1, "high": 1}
_LOCATION_KEY = ("group", "lon", "lat")


def nearest(
    sources: DataFrame,
    targets: DataFrame,
    k: int,
    max_distance_m: float | None = None,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Join each source row to its `k` nearest targets in the same `group`, adding `target`, `distance_m` and `rank`.

    Both sides need `group`, `lon` and `lat`; targets also need the label `target`, which breaks ties.
    Targets in the same cubic millimetre also count as tied.
    """
    targets = checkpoint(
        _top_k_per_location(
            _with_grid_coordinates(targets.select(*_LOCATION_KEY, "target")), k
        )
    )
    locations = _with_grid_coordinates(sources.select(*_LOCATION_KEY).distinct())
    max_level = (
        _MAX_GRID_LEVEL
        if max_distance_m is None
        else min(
            int(max_distance_m * 1000 + _TOLERANCE_MM).bit_length(), _MAX_GRID_LEVEL
        )
    )
    cell_members = _explode_grid_levels(targets, max_level)
    cells = checkpoint(_compute_bounding_boxes(cell_members, "group", "cell"))
    if max_distance_m is None:
        locations = _with_search_radius(locations, cells, k)
    else:
        locations = locations.withColumn(
            "radius", F.lit(max_distance_m * 1000.0 + _TOLERANCE_MM)
        )

    cell_targets = cell_members.select(
        "group",
        "cell",
        "target",
        F.col("lon").alias("to_lon"),
        F.col("lat").alias("to_lat"),
    )
    candidates = _find_candidate_cells(locations, cells, k, max_cell_size).join(
        hint_shuffle_join(cell_targets), ["group", "cell"]
    )
    distances = candidates.withColumn(
        "distance_m",
        haversine_distance_m(*map(F.col, ("lon", "lat", "to_lon", "to_lat"))),
    )
    if max_distance_m is not None:
        distances = distances.filter(F.col("distance_m") <= max_distance_m)
    rank = F.row_number().over(
        Window.partitionBy("lon", "lat", "group").orderBy("distance_m", "target")
    )
    neighbours = distances.select(
        *_LOCATION_KEY, "target", "distance_m", rank.alias("rank")
    ).filter(F.col("rank") <= k)
    return lookup_join(sources, neighbours, _LOCATION_KEY, "inner")


def with_site(
    df: DataFrame, max_distance_m: float, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Add `site`, the cluster ID from single-linkage clustering with a threshold of `max_distance_m`.

    Cells are small enough that all locations in a cell are linked, so only edges between cells are computed.
    """
    level = int((max_distance_m * 1000 - _TOLERANCE_MM) / 3**0.5).bit_length() - 1
    gridded = _with_grid_coordinates(df).withColumn(
        "cell", _cell_at_level(F.lit(level))
    )
    locations = checkpoint(gridded.select("lon", "lat", *_AXES, "cell").distinct())
    sites = connected_components(
        _find_linked_cells(locations, max_distance_m, max_cell_size)
    ).toDF("cell", "site")
    return lookup_join(gridded, sites, ["cell"]).select(
        *df.columns, F.coalesce("site", "cell").alias("site")
    )


def _find_linked_cells(
    locations: DataFrame, max_distance_m: float, max_cell_size: int
) -> DataFrame:
    """Find pairs of cells that contain locations within `max_distance_m` of each other.

    A location is compared with every location in a nearby sparse cell, but only with the nearest in a dense one.
    """
    boxes = _compute_bounding_boxes(locations, "cell")
    buffer_mm = math.ceil(max_distance_m * 1000) + _TOLERANCE_MM
    buffered_bounds = {
        f"{axis}_{bound}": F.col(f"{axis}_{bound}") + sign * buffer_mm
        for axis in _AXES
        for bound, sign in _BOUND_SIGNS.items()
    }
    overlapping = _explode_overlapping_cells(
        boxes.withColumns(buffered_bounds).withColumnRenamed("cell", "group"),
        F.col("group.level"),
    )
    adjacent = overlapping.filter("cell < group").join(
        hint_shuffle_join(boxes.select("cell")), "cell"
    )
    is_dense = F.col("size") > max_cell_size
    probes = lookup_join(
        locations.select("cell", "lon", "lat"),
        adjacent.select("cell", "group", "size"),
        ["cell"],
        "inner",
    )
    probes, n_dense = checkpoint_and_measure(probes, F.count_if(is_dense))

    targets = locations.select(
        F.col("cell").alias("group"),
        "lon",
        "lat",
        F.struct("lon", "lat").alias("target"),
    )
    in_range = (
        haversine_distance_m(*map(F.col, ("lon", "lat", "target.lon", "target.lat")))
        <= max_distance_m
    )
    edge_dfs = [
        probes.filter(~is_dense)
        .join(hint_shuffle_join(targets.select("group", "target")), "group")
        .filter(in_range)
    ]
    if n_dense:
        edge_dfs.append(
            nearest(probes.filter(is_dense), targets, 1, max_distance_m, max_cell_size)
        )
    return union_all(edges.select("cell", "group") for edges in edge_dfs)


def _find_candidate_cells(
    locations: DataFrame, cells: DataFrame, k: int, max_cell_size: int
) -> DataFrame:
    """Pair each location with sparse cells that together contain its `k` nearest targets."""
    search_bounds = {
        f"{axis}_{bound}": F.col(axis) + sign * F.ceil("radius")
        for axis in _AXES
        for bound, sign in _BOUND_SIGNS.items()
    }
    regions = locations.withColumns(search_bounds)
    radius_upper_bound = F.min(F.when(F.col("size") >= k, _max_distance_to_box())).over(
        Window.partitionBy("lon", "lat", "group")
    )
    is_dense = (F.col("size") > max_cell_size) & (F.col("cell.level") > 0)
    candidate_dfs = []
    while True:
        # Use cells at least half as wide as the region: at most three per axis, and smaller than the subdivided cell.
        extent = F.greatest(
            *(F.col(f"{axis}_high") - F.col(f"{axis}_low") for axis in _AXES), F.lit(1)
        )
        level = F.least(F.length(F.bin(extent)) - 1, F.lit(_MAX_GRID_LEVEL))
        probes = _explode_overlapping_cells(regions, level).select(
            *_LOCATION_KEY, *_AXES, "radius", "cell"
        )
        cells_in_range = (
            probes.join(hint_shuffle_join(cells), ["group", "cell"])
            .filter(_min_distance_to_box() <= F.col("radius"))
            .withColumn("radius", F.least("radius", radius_upper_bound))
            .filter(_min_distance_to_box() <= F.col("radius"))
        )
        cells_in_range, n_dense = checkpoint_and_measure(
            cells_in_range, F.count_if(is_dense)
        )
        candidate_dfs.append(
            cells_in_range.filter(~is_dense).select(*_LOCATION_KEY, "cell")
        )
        if not n_dense:
            return union_all(candidate_dfs)
        regions = cells_in_range.filter(is_dense).drop("cell")


def _with_search_radius(locations: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Add a `radius` that covers `k` targets, derived from the smallest enclosing cell with that many."""
    eligible_cells = cells.filter(
        (F.col("size") >= k) | (F.col("cell.level") == _MAX_GRID_LEVEL)
    )
    enclosing_cells = _explode_grid_levels(locations, _MAX_GRID_LEVEL)
    # Nearly all locations share the large cells, so this join has hot keys.
    matched_cells = lookup_join(
        enclosing_cells, eligible_cells, ["group", "cell"], "inner"
    )
    return matched_cells.groupBy(*_LOCATION_KEY, *_AXES).agg(
        F.min(_max_distance_to_box()).alias("radius")
    )


def _with_grid_coordinates(df: DataFrame) -> DataFrame:
    """Add grid coordinates, offset to be non-negative."""
    offset = 1 << (_MAX_GRID_LEVEL - 1)
    return df.withColumns(
        {axis: value + offset for axis, value in zip(_AXES, to_ecef_mm("lon", "lat"))}
    )


def _top_k_per_location(targets: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` targets by label at each grid point; the rest can never be among the `k` nearest."""
    rank = F.row_number().over(Window.partitionBy(*_AXES, "group").orderBy("target"))
    return (
        targets.withColumn("_place", rank).filter(F.col("_place") <= k).drop("_place")
    )


def _cell_at_level(level: Column) -> Column:
    indexes = (
        F.call_function("shiftright", F.col(axis), level).alias(axis) for axis in _AXES
    )
    return F.struct(level.alias("level"), *indexes)


def _explode_grid_levels(df: DataFrame, max_level: int) -> DataFrame:
    exploded = df.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    return exploded.withColumn("cell", _cell_at_level(F.col("_level"))).drop("_level")


def _compute_bounding_boxes(df: DataFrame, *key: str) -> DataFrame:
    lower_bounds = (F.min(axis).alias(f"{axis}_low") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"{axis}_high") for axis in _AXES)
    return df.groupBy(*key).agg(
        F.count("*").alias("size"), *lower_bounds, *upper_bounds
    )


def _explode_overlapping_cells(boxes: DataFrame, level: Column) -> DataFrame:
    """Explode each row into one row per `cell` at `level` that overlaps its bounding box."""
    exploded = boxes.withColumn("_level", level)
    for axis in _AXES:
        indexes = F.expr(
            f"sequence(shiftright({axis}_low, _level), shiftright({axis}_high, _level))"
        )
        exploded = exploded.withColumn(f"_{axis}", F.explode(indexes))
    cell = F.struct(*(F.col(f"_{name}").alias(name) for name in ("level", *_AXES)))
    return exploded.select(*boxes.columns, cell.alias("cell"))


def _min_distance_to_box() -> Column:
    return _euclidean_norm("greatest({a}_low - {a}, {a} - {a}_high, 0)")


def _max_distance_to_box() -> Column:
    return _euclidean_norm("greatest({a} - {a}_low, {a}_high - {a})") + _TOLERANCE_MM


def _euclidean_norm(component_template: str) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'power({component_template.format(a=axis)}, 2)' for axis in _AXES)})"
    )
