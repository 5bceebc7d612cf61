"""Tests that the distance join returns the same pairs as a brute-force cross join."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skirmish.operators.proximity import pairs_within
from tests.made_up import TOWNS
from tests.support import (
    assert_same_rows,
    offset_coordinates,
    make_df,
    great_circle_distance_m,
    collect_rows,
)

POINTS_SCHEMA = (
    "id INT, latitude DOUBLE, longitude DOUBLE, team STRING, room INT, ts LONG"
)
PARAMETRIZE_DENSITY_THRESHOLDS = pytest.mark.parametrize(
    "crowd_rows", [None, 12], ids=["by cell", "by tile"]
)


def generate_random_points(count: int, spread_m: float, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    centers = (*TOWNS, (-90.0, 0.0))
    return [
        (
            point_id,
            *offset_coordinates(
                *rng.choice(centers), rng.gauss(0, spread_m), rng.gauss(0, spread_m)
            ),
            rng.choice(["red", "red", "blue", "", None]),
            rng.choice([1, 1, 1, 2, None]),
            rng.randint(-50, 50),
        )
        for point_id in range(count)
    ]


def find_pairs_within_radius(
    left: list[tuple], right: list[tuple], radius_m: float
) -> list[tuple[tuple, tuple]]:
    return [
        (a, b)
        for a, b in itertools.product(left, right)
        if great_circle_distance_m(*a[1:3], *b[1:3]) < radius_m
    ]


@PARAMETRIZE_DENSITY_THRESHOLDS
@pytest.mark.parametrize("radius_m", [0.2, 50.0, 500.0, 3e6])
def test_finds_each_pair_once_at_poles_and_across_antimeridian(
    spark, radius_m, crowd_rows
):
    left = generate_random_points(300, 2 * radius_m)
    right = generate_random_points(200, 2 * radius_m, seed=2)
    pairs_df = pairs_within(
        make_df(spark, POINTS_SCHEMA, left),
        make_df(spark, POINTS_SCHEMA, right),
        radius_m,
        crowd_rows=crowd_rows,
    )
    expected = [
        (a[0], b[0]) for a, b in find_pairs_within_radius(left, right, radius_m)
    ]
    assert len(expected) > 300
    assert_same_rows(pairs_df.select("id_a", "id_b"), expected)


@PARAMETRIZE_DENSITY_THRESHOLDS
def test_applies_all_join_conditions_and_preserves_duplicates(spark, crowd_rows):
    points = generate_random_points(500, 40.0)
    points += points[:60]
    df = make_df(spark, POINTS_SCHEMA, points)
    pairs_df = pairs_within(
        df,
        df,
        50.0,
        same=["room"],
        close=("ts", 10),
        differ=["team"],
        ascending=["id"],
        crowd_rows=crowd_rows,
    )
    expected = [
        (a[4], a[0], b[0])
        for a, b in find_pairs_within_radius(points, points, 50.0)
        if None not in a + b
        and a[0] < b[0]
        and a[3] != b[3]
        and a[4] == b[4]
        and abs(a[5] - b[5]) <= 10
    ]
    assert len(expected) > 200
    assert_same_rows(pairs_df.select("room", "id_a", "id_b"), expected)


def test_wraps_out_of_range_coordinates_and_ignores_non_finite_coordinates(spark):
    coords = [(91.0, 181.0), (89.0, 1.0), (0.0, 360.0), (0.0, 0.0)]
    coords += [(math.nan, 0.0), (0.0, math.inf), (None, 0.0)] * 2
    df = make_df(
        spark,
        "id INT, latitude DOUBLE, longitude DOUBLE",
        [(i, *coord) for i, coord in enumerate(coords)],
    )
    assert_same_rows(
        pairs_within(df, df, 50.0, ascending=["id"]).select("id_a", "id_b"),
        [(0, 1), (2, 3)],
    )


@pytest.mark.parametrize("radius_m", [0, -1, math.nan, math.inf])
def test_rejects_invalid_radius(spark, radius_m):
    df = make_df(spark, POINTS_SCHEMA, [])
    with pytest.raises(ValueError, match="radius"):
        pairs_within(df, df, radius_m)


def test_distributes_skewed_input_across_partitions(spark):
    num_points = 2_000
    skewed_df = spark.range(num_points).select(
        "id", lit(1.0).alias("latitude"), lit(1.0).alias("longitude")
    )
    pairs_df = pairs_within(skewed_df, skewed_df, 50.0, ascending=["id"])
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == num_points * (num_points - 1) // 2
    assert max(partition_sizes) <= 3 * sum(partition_sizes) / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_skew_handling_adds_at_most_one_input_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr(
        "id", "greatest(id, 29) / 10D AS latitude", "0D AS longitude"
    )
    df = df.mapInArrow(count_rows, df.schema)
    assert (
        len(pairs_within(df, df, 50.0, ascending=["id"], crowd_rows=12).collect())
        == 30 * 29 // 2
    )
    assert rows_read.value <= 4 * 100
