"""Hand-worked cases for the geometry kernel (no Spark)."""

import numpy as np
import pytest

from tilewise.functions.geometry import Geoms, satisfies, relate_geoms
from tilewise.functions.wkt import check_geometry

S = "POLYGON ((0 0,4 0,4 4,0 4,0 0))"
T = "POLYGON ((0 0,4 0,0 4,0 0))"


def box(a, b, c, d):
    return f"POLYGON (({a} {b},{c} {b},{c} {d},{a} {d},{a} {b}))"


def rings(text):
    kind, r, why = check_geometry(text)
    assert why is None, (text, why)
    return r


PREDICATES = ["intersects", "touches", "crosses", "contains", "within", "equals", "overlaps", "disjoint"]

CASES = [
    (S, "POLYGON ((4 4,0 4,0 0,4 0,4 4))", {"intersects", "equals", "contains", "within"}, 16.0),
    (S, box(2, 2, 8, 8), {"intersects", "overlaps"}, 4.0),
    (S, box(4, 0, 8, 4), {"intersects", "touches"}, 0.0),
    ("POLYGON ((0 0,4 0,4 2,2 2,2 4,0 4,0 0))", box(1, 1, 3, 3), {"intersects", "overlaps"}, 3.0),
    ("POLYGON ((0 0,6 0,6 6,0 6,0 0),(2 2,2 4,4 4,4 2,2 2))", box(1, 1, 5, 5), {"intersects", "overlaps"}, 12.0),
    (T, box(1, 1, 3, 3), {"intersects", "overlaps"}, 2.0),
    (T, box(3, 3, 5, 5), {"disjoint"}, 0.0),
    (S, "LINESTRING (-1 2,5 2)", {"intersects", "crosses"}, 0.0),
    (S, "POINT (4 2)", {"intersects", "touches"}, 0.0),
    ("POINT (1 1)", S, {"intersects", "within"}, 0.0),
    ("MULTIPOINT ((1 1),(9 9))", S, {"intersects", "crosses"}, 0.0),
    # a box lying in a hole, touching its corners, is not contained
    (box(1, 1, 2, 2), "POLYGON ((0 0,6 0,6 6,0 6,0 0),(1 1,3 1,3 3,1 3,1 1))", {"intersects", "touches"}, 0.0),
    (S, "POLYGON ((0 0,2 0,4 0,4 4,0 4,0 0))", {"intersects", "equals", "contains", "within"}, 16.0),
    # the second part lies inside the box without touching its boundary
    ("MULTIPOLYGON (((20 20,21 20,21 21,20 20)),((1 1,2 1,2 2,1 1)))", S, {"intersects", "overlaps"}, 0.5),
    ("MULTILINESTRING ((20 20,21 21),(1 1,2 2))", S, {"intersects", "crosses"}, 0.0),
]


def test_hand_worked_predicates_and_areas():
    A = Geoms.from_rings([rings(a) for a, _, _, _ in CASES]).prepare()
    B = Geoms.from_rings([rings(b) for _, b, _, _ in CASES]).prepare()
    f = relate_geoms(A, B, max_distance=10.0)
    for i, (_, _, want, area) in enumerate(CASES):
        got = {p for p in PREDICATES if satisfies(f, p)[i]}
        assert got == want, (i, got, want)
        assert f["area_i"][i] == pytest.approx(area, abs=1e-9)
    assert f["distance"][6] == pytest.approx(np.sqrt(2))


def test_scores_of_the_square_pair():
    A = Geoms.from_rings([rings(S)]).prepare()
    B = Geoms.from_rings([rings(box(2, 2, 8, 8))]).prepare()
    f = relate_geoms(A, B)
    i, a, b = f["area_i"][0], f["area_a"][0], f["area_b"][0]
    assert i / (a + b - i) == pytest.approx(1 / 12)
    assert 2 * i / (a + b) == pytest.approx(2 / 13)


def test_bad_input_reasons():
    assert check_geometry("")[2] == "missing_geometry"
    assert check_geometry(None)[2] == "missing_geometry"
    assert check_geometry("POLYGON((0 0,1")[2] == "unparsable"
    assert check_geometry("POLYGON EMPTY")[2] == "empty"
    assert check_geometry("POLYGON ((0 0,2 2,2 0,0 2,0 0))")[2] == "invalid"
    assert check_geometry("polygon((-1 -1,1 -1,1 1,-1 1,-1 -1))")[2] is None
    assert check_geometry("POINT Z (1 2 3)")[2] == "unparsable"
