"""An exact distance join on the sphere, implemented as an equi-join on grid cells.

Each left row is assigned to the cell that contains it. Each right row is replicated to every cell within
its radius. A chord is never longer than its arc, so no pair is missed, and a left row has only one cell,
so no pair is duplicated.

Players are mostly far apart, so cells are wide and few rows need replicating. Hot cells are subdivided
into narrow ones and joined tile by tile, which spreads a hotspot such as a stadium across the cluster.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from skirmish.functions import all_of
from skirmish.functions.clock import floor_div
from skirmish.functions.geo import EARTH_RADIUS_M, haversine_m, is_finite
from skirmish.operators.grid import MIN_CUBE_M, in_cubes
from skirmish.operators.tiles import suffixed, tiled_candidates
from skirmish.scratch import materialize, store

HOT_CELL_ROWS = 1_000

# Wider cells mean fewer replicated rows to shuffle but more candidate pairs to check.
_RADII_PER_WIDE_CUBE = 16
_RADII_PER_NARROW_CUBE = 3
_TOLERANCES_PER_SLOT = 4
_ROUNDING_MARGIN_M = 0.001


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    *,
    same: Sequence[str] = (),
    close: tuple[str, int] | None = None,
    differ: Sequence[str] = (),
    ascending: Sequence[str] = (),
    crowd_rows: int | None = HOT_CELL_ROWS,
) -> DataFrame:
    """Return every pair of left and right rows that are strictly less than `radius_m` apart.

    Both sides need `latitude` and `longitude`; rows without finite coordinates never match. The result has
    the `same` columns, all others with the suffix `_a` (left) or `_b` (right), and `distance_m`.
    The inputs are read more than once, so materialize any that are expensive to compute.

    Args:
        same: columns in which the two rows must be equal.
        close: an integer column and the maximum difference allowed between the two rows.
        differ: columns in which the two rows must differ.
        ascending: columns in which the left value must be less than the right.
        crowd_rows: the row count above which a cell is treated as hot, or None if the caller
            knows there are no hot cells. It never affects the result.
    """
    spec = _ProximitySpec(radius_m, same, close)
    is_comparable = all_of(map(isnotnull, [*differ, *ascending]))
    left_cells = spec.in_cells(left.filter(is_comparable), visiting=False)
    right_cells = spec.in_cells(right.filter(is_comparable), visiting=True)

    # In a self-join the replicated right side includes every row in its own cell, so it covers both sides.
    sides = [right_cells] if right is left else [left_cells, right_cells]
    hot_cells = (
        None if crowd_rows is None else store(_find_hot_cells(sides, crowd_rows))
    )
    if hot_cells is None or not hot_cells.count:
        candidates = _join_on_cell(left_cells, right_cells)
    else:
        unskewed_pairs = _join_on_cell(
            *(
                side.join(hot_cells.lookup, "_cell", "anti")
                for side in (left_cells, right_cells)
            )
        )
        skewed_sides = [
            materialize(side.join(hot_cells.lookup, "_cell", "semi")) for side in sides
        ]
        skewed_pairs = tiled_candidates(
            spec.in_narrow_cubes(spec.at_home(skewed_sides[0]), visiting=False),
            spec.in_narrow_cubes(skewed_sides[-1], visiting=True),
            ["_cell", "_cube"],
            differ,
            ascending,
        )
        candidates = unskewed_pairs.unionByName(skewed_pairs.drop("_cube"))

    conditions = spec.cheap_tests()
    conditions += [col(f"{name}_a") < col(f"{name}_b") for name in ascending]
    conditions += [col(f"{name}_a") != col(f"{name}_b") for name in differ]
    return (
        within_radius(candidates.filter(all_of(conditions)), radius_m)
        .drop("_cell", *(f"{name}_b" for name in same))
        .withColumnsRenamed({f"{name}_a": name for name in same})
    )


def within_radius(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Add `distance_m` between the `_a` and `_b` coordinates, and keep pairs strictly below the radius."""
    distance = haversine_m("latitude_a", "longitude_a", "latitude_b", "longitude_b")
    return pairs.withColumn("distance_m", distance).filter(col("distance_m") < radius_m)


def prefilter_nearby(
    df: DataFrame,
    other_df: DataFrame,
    radius_m: float,
    same: Sequence[str] = (),
    close: tuple[str, int] | None = None,
) -> DataFrame:
    """Filter `df` to a superset of the rows that match `other_df`. If `other_df` is small, `df` is not shuffled."""
    spec = _ProximitySpec(radius_m, same, close)
    candidate_cells = store(
        spec.in_cells(other_df, visiting=True).select("_cell").distinct()
    )
    return (
        spec.in_cells(df, visiting=False)
        .join(candidate_cells.lookup, "_cell", "semi")
        .drop("_cell")
    )


def has_hot_cell(
    df: DataFrame,
    radius_m: float,
    same: Sequence[str] = (),
    crowd_rows: int = HOT_CELL_ROWS,
) -> bool:
    """Return whether a self-join of `df` would have more than `crowd_rows` rows in any cell."""
    return not _find_hot_cells(
        [_ProximitySpec(radius_m, same, None).in_cells(df, visiting=False)], crowd_rows
    ).isEmpty()


@dataclass(frozen=True)
class _ProximitySpec:
    """The match criteria of a distance join and the grid derived from them."""

    radius_m: float
    same: Sequence[str]
    close: tuple[str, int] | None

    def __post_init__(self):
        if not 0 < self.radius_m < math.inf:
            raise ValueError(
                f"the radius must be positive and finite, not {self.radius_m}"
            )

    @property
    def _reach_m(self) -> float:
        return self.radius_m + _ROUNDING_MARGIN_M

    def in_cells(self, df: DataFrame, visiting: bool) -> DataFrame:
        """Assign each valid row to its `_cell` or, if `visiting`, replicate it to every cell that could match.

        A cell combines a wide cube, a slot of the `close` column and the `same` columns. These are
        hashed into one integer, the kind of join key that Spark sorts fastest. A collision only adds
        candidates, since the cells of any one row always differ in their cube or their slot's parity.
        """
        is_valid = all_of(
            [is_finite("latitude"), is_finite("longitude"), *map(isnotnull, self.same)]
        )
        gridded_df = self._in_cubes(df.filter(is_valid), _RADII_PER_WIDE_CUBE, visiting)
        cell_hash = xxhash64("_slot", *self.same).bitwiseXOR(col("_cube"))
        return (
            gridded_df.withColumn("_slot", self._slot(visiting))
            .withColumn("_cell", shiftleft(cell_hash, 1) + pmod("_slot", lit(2)))
            .drop("_slot", "_cube")
        )

    def at_home(self, gridded_df: DataFrame) -> DataFrame:
        """Drop replicas from the output of `in_cells`, keeping each row only in its own cell."""
        own_cells = self.in_cells(
            gridded_df.withColumnRenamed("_cell", "_visited"), visiting=False
        )
        return own_cells.filter(col("_cell") == col("_visited")).drop("_visited")

    def in_narrow_cubes(self, df: DataFrame, visiting: bool) -> DataFrame:
        """Like `in_cells`, but assign rows to the narrow `_cube`s that subdivide a hot cell."""
        return self._in_cubes(df, _RADII_PER_NARROW_CUBE, visiting)

    def cheap_tests(self) -> list[Column]:
        """Return cheap predicates that filter candidate pairs before the distance is computed."""
        lat_a = col("latitude_a")
        lat_b = col("latitude_b")
        lat_out_of_range = greatest(F.abs(lat_a), F.abs(lat_b)) > 90
        predicates = [
            (F.abs(lat_a - lat_b) < math.degrees(self._reach_m / EARTH_RADIUS_M))
            | lat_out_of_range
        ]
        # Use `between` because Spark would turn an equality into an extra join key.
        predicates += [
            col(f"{name}_a").between(col(f"{name}_b"), col(f"{name}_b"))
            for name in self.same
        ]
        if self.close:
            name, tolerance = self.close
            predicates.append(F.abs(col(f"{name}_a") - col(f"{name}_b")) <= tolerance)
        return predicates

    def _in_cubes(
        self, df: DataFrame, radii_per_cube: int, visiting: bool
    ) -> DataFrame:
        return in_cubes(
            df,
            max(radii_per_cube * self._reach_m, MIN_CUBE_M),
            self._reach_m if visiting else 0.0,
        )

    def _slot(self, visiting: bool) -> Column:
        if self.close is None:
            return lit(0)
        name, tolerance = self.close
        width = max(_TOLERANCES_PER_SLOT * tolerance, 1)
        if not visiting:
            return floor_div(name, width)
        first_slot = floor_div(col(name) - tolerance, width)
        last_slot = floor_div(col(name) + tolerance, width)
        return explode(sequence(first_slot, last_slot))


def _find_hot_cells(sides: Sequence[DataFrame], crowd_rows: int) -> DataFrame:
    cells = reduce(DataFrame.union, (side.select("_cell") for side in sides))
    return (
        cells.groupBy("_cell")
        .agg(count("_cell").alias("rows"))
        .filter(col("rows") > crowd_rows)
        .drop("rows")
    )


def _join_on_cell(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: both sides grow with the data, and the optimizer's estimates ignore replicated rows.
    return (
        suffixed(left, "_a", ["_cell"])
        .hint("merge")
        .join(suffixed(right, "_b", ["_cell"]), "_cell")
    )
