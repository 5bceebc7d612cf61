"""Douglas-Peucker simplification of tracks on the sphere."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from skirmish.functions.clock import floor_div
from skirmish.functions.geo import EARTH_RADIUS_M

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINT_COLUMNS = ("ts", "latitude", "longitude")


def simplify(
    points: DataFrame, keys: Sequence[str], tolerance_m: float, track_ms: int
) -> DataFrame:
    """Simplify each track so that every dropped point is within `tolerance_m` of the result.

    A track is a key's points within one tumbling window of `track_ms`. This bounds its size, since a
    key has at most one point per `ts`. The first and last points of a track are always kept.
    """
    output_columns = [*keys, *_POINT_COLUMNS]

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tracks = batch["track"]
            ts, latitude, longitude = tracks.flatten().flatten()
            vectors = _unit_vectors(latitude.to_numpy(), longitude.to_numpy())
            keep_mask = douglas_peucker(
                vectors, tracks.value_lengths().to_numpy(), tolerance_m / EARTH_RADIUS_M
            )
            track_indices = tracks.value_parent_indices().filter(keep_mask)
            point_arrays = [
                column.filter(keep_mask) for column in (ts, latitude, longitude)
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[key].take(track_indices) for key in keys), *point_arrays],
                output_columns,
            )

    tracks = points.groupBy(*keys, floor_div("ts", track_ms)).agg(
        sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("track")
    )
    return tracks.select(*keys, "track").mapInArrow(
        simplify_batches, points.select(*output_columns).schema
    )


def douglas_peucker(
    points: np.ndarray, lengths: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the unit vectors to keep, splitting all concatenated tracks together, level by level."""
    keep_mask = np.zeros(len(points), dtype=bool)
    ends = np.cumsum(lengths, dtype=np.int64) - 1
    starts = ends - lengths + 1
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        segment_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = np.arange(len(segment_idx)) + (starts + 1 - offsets)[segment_idx]
        error = _angle_to_arc(
            points[interior_idx], points[starts][segment_idx], points[ends][segment_idx]
        )
        max_error = np.maximum.reduceat(error, offsets)
        # Break ties with the most central point; otherwise a zigzag would split one point at a time.
        off_centre = np.where(
            error == max_error[segment_idx],
            np.abs(2 * interior_idx - (starts + ends)[segment_idx]),
            2 * len(points),
        )
        splits = np.minimum.reduceat(
            off_centre * len(points) + interior_idx, offsets
        ) % len(points)
        exceeds_tolerance = max_error > tolerance
        splits = splits[exceeds_tolerance]
        keep_mask[splits] = True
        starts = np.concatenate([starts[exceeds_tolerance], splits])
        ends = np.concatenate([splits, ends[exceeds_tolerance]])
    return keep_mask


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _angle_to_arc(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the distance in radians from each point to the shorter great-circle arc from `start` to `end`."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)

    from_start, from_end = point - start, point - end
    normal = np.cross(start, end - start)
    sine = np.sqrt(dot(normal, normal))
    is_arc = sine > 1e-12
    projects_on_arc = (
        is_arc
        & (dot(np.cross(normal, start), from_start) >= 0)
        & (dot(np.cross(normal, end), from_end) <= 0)
    )
    sin_cross_track = np.abs(dot(normal, from_start)) / np.where(is_arc, sine, 1.0)
    chord = np.sqrt(np.minimum(dot(from_start, from_start), dot(from_end, from_end)))
    return np.where(
        projects_on_arc,
        np.arcsin(np.minimum(sin_cross_track, 1.0)),
        2 * np.arcsin(np.minimum(chord / 2, 1.0)),
    )
