"""Exact density clustering (DBSCAN) on the sphere, without enumerating point pairs in dense regions.

Space is partitioned into cubes small enough that any two points in a cube are within the radius (Gan
and Tao, "DBSCAN revisited", 2015). All points in a dense cube are then core points with no distance
checks, and clusters are found by linking cubes instead of points. One pair within the radius is enough
to link two cubes, so likely pairs are checked first, with a full comparison only as a fallback.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from skirmish.functions.geo import haversine_m, to_xyz
from skirmish.operators.components import connected_components
from skirmish.operators.grid import in_cubes
from skirmish.operators.proximity import pairs_within
from skirmish.scratch import MaterializedTable, materialize, store

_AXES = "xyz"
_CUBE_PAIR_COLUMNS = ["cube_a", "cube_b"]
_POINT_COLUMNS = ("id", "latitude", "longitude")


def dense_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Return `is_core` and `cluster` (null for noise) for each point. Each `id` must be unique.

    A core point has at least `min_points` points, itself included, less than `radius_m` away.
    Transitively neighbouring core points form a cluster, labelled with their minimum id. A border
    point takes the minimum cluster label among its core neighbours.
    """
    points = _assign_cubes(points, radius_m, min_points)
    non_core = _non_core_neighbours(points, radius_m, min_points)
    core = points.join(non_core.lookup, "id", "left_anti")
    core_labels = core.join(_cube_clusters(core, radius_m).lookup, "cube").select(
        "id", "cluster"
    )
    non_core_labels = (
        non_core.rows.join(
            core_labels.toDF("neighbour", "cluster"), "neighbour", "left"
        )
        .groupBy("id")
        .agg(lit(False).alias("is_core"), F.min("cluster").alias("cluster"))
    )
    return core_labels.select("id", lit(True).alias("is_core"), "cluster").unionByName(
        non_core_labels
    )


def _assign_cubes(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Add each point's `cube`, a sparse-cube flag (`is_thin`) and a representative id (`stand_in`).

    All points in a dense cube belong to the same cluster, so the minimum id represents them.
    """
    cube_m = 0.999 * radius_m / math.sqrt(3)
    binned = materialize(
        in_cubes(points.select(*_POINT_COLUMNS), cube_m).withColumnRenamed(
            "_cube", "cube"
        )
    )
    cubes = store(
        binned.groupBy("cube").agg(
            (count("*") < min_points).alias("is_thin"), F.min("id").alias("least")
        )
    )
    rep_id = when(col("is_thin"), col("id")).otherwise(col("least"))
    return binned.join(cubes.lookup, "cube").select(
        *_POINT_COLUMNS, "cube", "is_thin", rep_id.alias("stand_in")
    )


def _non_core_neighbours(
    points: DataFrame, radius_m: float, min_points: int
) -> MaterializedTable:
    """Pair each non-core point's `id` with the representative of each `neighbour`, itself included.

    Only points in sparse cubes need a neighbour count, and any point is near only a bounded number of those.
    """
    return store(
        pairs_within(points.filter("is_thin"), points, radius_m)
        .groupBy(col("id_a").alias("id"), col("stand_in_b").alias("neighbour"))
        .count()
        .withColumn("nb_near", F.sum("count").over(Window.partitionBy("id")))
        .filter(col("nb_near") < min_points)
        .select("id", "neighbour")
    )


def _cube_clusters(core: DataFrame, radius_m: float) -> MaterializedTable:
    """Return the `cluster` of each `cube` that contains a core point."""
    cubes = materialize(_summarize_cubes(core))
    components = connected_components(_cube_links(core, cubes, radius_m).toDF("a", "b"))
    cube_components = materialize(
        cubes.join(components.withColumnRenamed("node", "cube"), "cube", "left").select(
            "cube", "least_id", coalesce("component", "cube").alias("component")
        )
    )
    labels = cube_components.groupBy("component").agg(
        F.min("least_id").alias("cluster")
    )
    return store(
        cube_components.join(store(labels).lookup, "component").select(
            "cube", "cluster"
        )
    )


def _summarize_cubes(core: DataFrame) -> DataFrame:
    """Return each cube's minimum point id, that point's coordinates, and the bounding `box` of its points."""
    bounds = [
        agg_func(coord).alias(f"{name}_{axis}")
        for axis, coord in zip(_AXES, to_xyz(), strict=True)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    return core.groupBy("cube").agg(
        F.min("id").alias("least_id"),
        min_by("latitude", "id").alias("latitude"),
        min_by("longitude", "id").alias("longitude"),
        struct(*bounds).alias("box"),
    )


def _cube_links(core: DataFrame, cubes: DataFrame, radius_m: float) -> DataFrame:
    """Return the cube pairs connected by two core points less than `radius_m` apart."""
    is_within_radius = col("distance_m") < radius_m

    # First compare the cubes' representative points. For linked cubes, these are under three radii apart.
    bounds = [(col(f"box_a.low_{axis}"), col(f"box_a.high_{axis}")) for axis in _AXES]
    neighbours = store(
        pairs_within(cubes, cubes, 3 * radius_m, ascending=["cube"])
        .filter(_min_box_distance_m(bounds, "box_b") < radius_m)
        .select(
            *_CUBE_PAIR_COLUMNS, "box_a", "box_b", is_within_radius.alias("is_linked")
        )
    )

    # Then compare the point on each side that is closest to the centre of the other bounding box.
    def get_closest_coord(side: str, coordinate: str) -> Column:
        return min_by(coordinate, when(col("side") == side, struct("remoteness", "id")))

    distance_m = haversine_m(
        *(
            get_closest_coord(side, name)
            for side in "ab"
            for name in ("latitude", "longitude")
        )
    )
    rechecked = store(
        _candidate_link_points(core, neighbours, radius_m)
        .groupBy(*_CUBE_PAIR_COLUMNS, "box_a", "box_b")
        .agg((distance_m < radius_m).alias("is_linked"))
        .filter(col("is_linked").isNotNull())
    )

    # For pairs still unresolved, compare all distinct locations within the radius of the other bounding box.
    links = (
        neighbours.rows.unionByName(rechecked.rows)
        .filter("is_linked")
        .select(*_CUBE_PAIR_COLUMNS)
    )
    locations = store(
        _candidate_link_points(core, rechecked, radius_m)
        .select(*_CUBE_PAIR_COLUMNS, "side", "latitude", "longitude")
        .distinct()
    )
    if not locations.count:
        return links
    matches = pairs_within(
        *(locations.rows.filter(col("side") == side) for side in "ab"),
        radius_m,
        same=_CUBE_PAIR_COLUMNS,
    )
    return links.unionByName(
        materialize(matches.select(*_CUBE_PAIR_COLUMNS).distinct())
    )


def _candidate_link_points(
    core: DataFrame, pairs: MaterializedTable, radius_m: float
) -> DataFrame:
    """For each unlinked cube pair, return the points on either `side` within `radius_m` of the other box."""
    sides = [
        struct(
            lit(side).alias("side"),
            col(f"cube_{side}").alias("cube"),
            col(f"box_{other}").alias("far"),
        )
        for side, other in ("ab", "ba")
    ]
    unlinked_sides = pairs.lookup.filter(~col("is_linked")).select(
        "*", inline(array(*sides))
    )
    position = to_xyz()
    squared_distance_to_centre = sum(
        (coord - (col(f"far.low_{axis}") + col(f"far.high_{axis}")) / 2) ** 2
        for axis, coord in zip(_AXES, position, strict=True)
    )
    return (
        core.join(unlinked_sides, "cube")
        .filter(
            _min_box_distance_m([(coord, coord) for coord in position], "far")
            < radius_m
        )
        .withColumn("remoteness", squared_distance_to_centre)
    )


def _min_box_distance_m(bounds: list[tuple[Column, Column]], box_col: str) -> Column:
    """Return a lower bound on the distance from any point within `bounds` to any point in the box `box_col`."""
    gaps = (
        greatest(
            lit(0.0),
            low - col(f"{box_col}.high_{axis}"),
            col(f"{box_col}.low_{axis}") - high,
        )
        for axis, (low, high) in zip(_AXES, bounds, strict=True)
    )
    return sqrt(sum(gap**2 for gap in gaps)) - 1e-6
