"""Test point-in-polygon joins and boundary name suggestions against brute-force searches."""

import math
import struct
from collections import defaultdict

import numpy as np

from commonpot.operators.spatial import with_containing_polygon_names
from commonpot.operators.spelling import find_nearest_names
from commonpot.queries import maps
from commonpot.sources.shapes import parse_polygons
from tests.awkward_tables import box, polygon_wkb
from tests.helpers import (
    assert_same_rows,
    make_df,
    group_records,
    get_projects_linked_by_id,
    rows,
    stored,
    sum_column,
)
from tests.plain_names import strip_parentheticals, dictionary, edit_distance


def ring_contains_point(ring: np.ndarray, point: complex) -> bool:
    """Return whether the point is inside the ring, using the winding number algorithm."""
    return abs(np.angle(np.roll(ring - point, -1) / (ring - point)).sum()) > math.pi


def test_projects_are_assigned_to_containing_polygons(spark, data_dir):
    boundaries_df = make_df(spark, "boundaries", stored(data_dir, "boundaries"))
    polygons = [
        (name, [np.array([complex(*vertex) for vertex in ring]) for ring in rings])
        for name, rings in parse_polygons(boundaries_df).collect()
    ]
    projects_by_location = defaultdict(list)
    for project in get_projects_linked_by_id(data_dir):
        x, y = project["longitude"], project["latitude"]
        if None in (x, y) or not (abs(x) <= 180 and abs(y) <= 90) or x == y == 0:
            projects_by_location["no_position", ""].append(project)
            continue
        point = complex(x, y)
        names = {
            name
            for name, (shell, *holes) in polygons
            if ring_contains_point(shell, point)
            and not any(ring_contains_point(hole, point) for hole in holes)
        }
        for location in [("inside", name) for name in names] or [("outside", "")]:
            projects_by_location[location].append(project)
    expected = (
        (
            *location,
            len(group),
            sum_column(group, "budget"),
            sum_column(group, "beneficiaries"),
        )
        for location, group in projects_by_location.items()
    )
    assert_same_rows(maps.projects_by_boundary(spark, data_dir), expected)


def test_parse_polygons_decodes_valid_wkb_and_skips_invalid(spark):
    shell = box(0, 0, 4, 4)
    hole = [(1, 1), (2, 1), (1, 2)]
    # The invalid geometries are synthetic cases written for this test.
    geometries = {
        "holed": polygon_wkb(shell, hole),
        "two": struct.pack(">BII", 0, 6, 2)
        + polygon_wkb(hole)
        + polygon_wkb(shell, order=">"),
        "cut off": polygon_wkb(shell)[:-1],
        "a point": struct.pack("<BIdd", 1, 1, 2.0, 2.0),
        "endless": struct.pack("<BIII", 1, 3, 1, 2**32 - 1),
        "not finite": polygon_wkb([(0, 0), (math.nan, 1), (1, 0)]),
        "no bytes": b"",
        "null": None,
    }
    records = [
        {"boundary_name": name, "geometry_wkb": wkb} for name, wkb in geometries.items()
    ]
    closed_shell = [*shell, shell[0]]
    closed_hole = [*hole, hole[0]]
    assert rows(parse_polygons(make_df(spark, "boundaries", records))) == [
        ("holed", [closed_shell, closed_hole]),
        ("two", [closed_shell]),
        ("two", [closed_hole]),
    ]


def test_points_on_grid_lines_and_at_vertex_latitudes(spark):
    geometries = {
        "diamond": polygon_wkb([(4, -2), (10, 4), (4, 10), (-2, 4)]),
        "rim": polygon_wkb(box(170, 80, 1e9, 95)),
        "flat": polygon_wkb([(0, 4), (8, 4)]),
        "hollow": polygon_wkb(),
    }
    records = [
        {"boundary_name": name, "geometry_wkb": wkb} for name, wkb in geometries.items()
    ]
    expected = {
        (4, 4): "diamond",
        (0, 4): "diamond",
        (-3, 4): "",
        (3, 10): "",
        (180, 90): "rim",
    }
    points_df = make_df(
        spark, "fund_projects", ({"longitude": x, "latitude": y} for x, y in expected)
    )
    result = with_containing_polygon_names(
        points_df, parse_polygons(make_df(spark, "boundaries", records)), "names"
    )
    actual = rows(result, "longitude", "latitude", "names")
    assert {(x, y): "".join(names or ()) for x, y, names in actual} == expected


def test_unmapped_funds_suggest_nearest_boundary_name(spark, data_dir):
    names = {row["boundary_name"] for row in stored(data_dir, "boundaries")} - {None}
    expected = []
    by_fund = group_records(stored(data_dir, "fund_contributions"), "pooled_fund_name")
    for (fund,), group in by_fund.items():
        map_name = dictionary(data_dir, "boundary").get(
            strip_parentheticals(fund), strip_parentheticals(fund)
        )
        if map_name not in names:
            distance, nearest = min(
                (edit_distance(map_name, name), name) for name in names
            )
            paid = sum_column(group, "paid_amt")
            expected.append((fund, map_name, len(group), paid, nearest, distance))
    assert_same_rows(maps.unmapped_funds(spark, data_dir), expected)


def test_nearest_name_is_found_across_blocks(spark):
    names_df = spark.createDataFrame([("land",), ("Zhemé",)], "name string")
    candidates = [
        (text,) for text in ("sand", "band", "lands", "Zheme", "Zhemée x", "", None)
    ]
    candidates_df = spark.createDataFrame(candidates, "nearest string")
    result = find_nearest_names(names_df, candidates_df, block_size=2)
    assert rows(result) == [("Zhemé", "Zheme", 1), ("land", "band", 1)]
    assert (
        rows(find_nearest_names(names_df, candidates_df.limit(0)).drop("name"))
        == [(None, None)] * 2
    )
