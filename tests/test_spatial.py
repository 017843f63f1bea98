"""Test indexed spatial searches against brute-force reference implementations."""

from __future__ import annotations

import math
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from parcelflow.functions.geometry import make_point
from parcelflow.operators.districts import districts_by_key, districts_by_row
from parcelflow.operators.nearest import NearestNeighbourSearch
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.plans.comparables import comparable_sales
from parcelflow.plans.school_districts import nearest_district
from parcelflow.sources.storage import glob_paths, scratch_path, create_local_dataframe
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    make_residential_records,
    low_size_limits,
    to_tuples,
    write_tables,
)

SHAPE_SCHEMA = "shape array<array<array<array<double>>>>"


def is_point_in_ring(x: float, y: float, ring: list) -> bool | None:
    """Test containment by ray casting with exact arithmetic. Return None on the boundary."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return None
        if (y1 > y) != (y2 > y):
            inside ^= x - x1 < Fraction(y - y1) * Fraction(x2 - x1) / Fraction(y2 - y1)
    return inside


def contains(shape: list, x: float, y: float) -> bool:
    polygon_results = [
        [is_point_in_ring(x, y, ring) for ring in polygon] for polygon in shape
    ]
    on_boundary = any(None in ring_results for ring_results in polygon_results)
    return not on_boundary and any(
        in_exterior and not any(in_holes) for in_exterior, *in_holes in polygon_results
    )


@pytest.fixture(scope="module")
def tangle():
    """Return overlapping, self-intersecting shapes, a point grid and the expected matches."""
    rng = Random(5)

    def make_random_ring() -> list:
        num_vertices = rng.randint(3, 7)
        vertices = [
            [float(rng.randint(-6, 6)) for _ in "xy"] for _ in range(num_vertices)
        ]
        return [*vertices, vertices[0]]

    shapes = [
        [
            [make_random_ring() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(25)
    ]
    points = [(x / 2, y / 2) for x in range(-14, 15) for y in range(-14, 15)]
    expected_matches = [
        (*point, n)
        for point in points
        for n, shape in enumerate(shapes)
        if contains(shape, *point)
    ]
    return shapes, points, expected_matches


def join_points(spark, shapes, points, cell_size=None, how="inner"):
    shapes_df = create_local_dataframe(
        spark, enumerate(shapes), f"n int, {SHAPE_SCHEMA}"
    )
    index = ShapeIndex.of(shapes_df, cell_size=cell_size)
    return index.join(
        create_local_dataframe(spark, points, "x double, y double"),
        make_point("x", "y"),
        how,
    )


@pytest.mark.parametrize("cell_size", [None, 0.3, 0.5, 2.0, 100.0])
def test_spatial_join_is_independent_of_cell_size(spark, tangle, cell_size):
    shapes, points, expected_matches = tangle
    assert_same_rows(join_points(spark, shapes, points, cell_size), expected_matches)


def test_spatial_join_without_broadcast(spark, tangle):
    shapes, points, expected_matches = tangle
    with low_size_limits(spark):
        assert_same_rows(join_points(spark, shapes, points), expected_matches)


def test_invalid_points_and_shapes_are_unmatched(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    shapes = [[[square]], None, [], [[[]]], [[[*square[:2], [4.0], *square[3:]]]]]
    invalid_points = [(None, 1.0), (1.0, None), (math.inf, 1.0), (1.0, -1e300)]
    joined_df = join_points(spark, shapes, [(1.0, 1.0), *invalid_points], how="left")
    assert_same_rows(
        joined_df, [(1.0, 1.0, 0), *((*point, None) for point in invalid_points)]
    )


def test_duplicate_keys_fan_out_when_joined_by_key_but_not_by_row(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    schema = f"district_id long, school_district_name string, {SHAPE_SCHEMA}"
    index = ShapeIndex.of(
        create_local_dataframe(spark, [(1, "Square", [[square]])], schema)
    )
    rows = [("same", "1", "1")] * 1001 + [("same", None, None)]
    homes_df = create_local_dataframe(
        spark, rows, "listing_key string, longitude string, latitude string"
    )
    counts_by_row, counts_by_key = (
        to_tuples(
            join_districts(homes_df, index).agg(
                count("*"), count("school_district_name")
            )
        )
        for join_districts in (districts_by_row, districts_by_key)
    )
    assert counts_by_row == [(1002, 1001)]
    assert counts_by_key == [(1002 * 1001, 1002 * 1001)]


def test_nearest_search_prunes_candidates_without_missing_neighbours(spark):
    rng = Random(6)
    stddevs = [1e-6] * 1500 + [1.0] * 1500
    items = [
        (n, rng.gauss(0, stddev), rng.gauss(0, stddev))
        for n, stddev in enumerate(stddevs)
    ]
    probes = [
        (rng.gauss(0, stddev), rng.gauss(0, stddev))
        for stddev in [1e-6, 1.0, 50.0] * 20
    ]
    bboxes_df = create_local_dataframe(
        spark, items, "item int, x_low double, y_low double"
    ).withColumns({"x_high": col("x_low"), "y_high": col("y_low")})
    search = NearestNeighbourSearch(
        axes=["x", "y"], probe_id=["x", "y"], count=3, tolerance=1e-12
    )
    candidates_df = search.candidates(
        create_local_dataframe(spark, probes, "x double, y double"), bboxes_df
    )
    candidate_pairs = set(to_tuples(candidates_df.select("x", "y", "item")))

    for probe in probes:
        nearest = sorted(items, key=lambda item: math.dist(probe, item[1:]))[:3]
        assert {(*probe, item[0]) for item in nearest} <= candidate_pairs
    assert len(candidate_pairs) < 20 * len(probes)


def test_nearest_search_retains_one_scratch_copy_of_items(spark):
    items_df = spark.range(200).toDF("item")
    items_df = items_df.withColumns(
        dict.fromkeys(("x_low", "x_high"), F.pow("item", 2))
    )
    scratch_glob = scratch_path(spark).rpartition("/")[0] + "/*"
    existing_paths = set(glob_paths(spark, scratch_glob))
    search = NearestNeighbourSearch(axes=["x"], probe_id=["x"], leaf_size=8)
    candidates_df = search.candidates(
        create_local_dataframe(spark, [(50.0,)], "x double"), items_df
    )
    assert (7,) in to_tuples(candidates_df.select("item"))
    new_paths = set(glob_paths(spark, scratch_glob)) - existing_paths
    assert sum("item" in spark.read.parquet(path).columns for path in new_paths) == 1


@pytest.mark.parametrize("latitude", [34.0, 89.99])
def test_comparable_sales_match_spec_in_dense_neighbourhood(spark, tmp_path, latitude):
    rng = Random(8)

    def make_home_record(home_id: int) -> dict:
        spread = rng.choice([0, 1e-5, 0.01])
        listing_date = (date(2024, 1, 1) + timedelta(rng.randint(0, 400))).isoformat()
        return {
            "listing_key": f"k{home_id}",
            "mls_status": "Active",
            "property_sub_type": "Condo",
            "longitude": str(-118 + 3 * rng.uniform(-spread, spread)),
            "latitude": str(latitude + rng.uniform(-spread, spread)),
            "listing_contract_date": listing_date,
            "close_date": rng.choice([listing_date, "2024-03-01"]),
            "close_price": str(home_id),
        }

    homes = make_residential_records(*map(make_home_record, range(1500)))
    input_dir = write_tables(tmp_path, listing_records=homes[:300], sold_records=homes)
    assert_matches_spec(
        comparable_sales(spark, input_dir), "comparable_sales", input_dir
    )


def test_nearest_district_is_null_when_no_districts_exist(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sold_records=make_residential_records({"longitude": "-118", "latitude": "34"}),
    )
    assert to_tuples(nearest_district(spark, input_dir)) == [(1, None, None, None)]
