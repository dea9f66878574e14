"""Lines against polygons and other lines: hand-worked cases and an exact check."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tilewise.functions.geometry import Geoms, relate_geoms, satisfies
from tilewise.functions.wkt import check_geometry

PREDICATES = ("touches", "crosses", "contains", "within", "equals", "overlaps")
SQUARE = "POLYGON ((0 0,4 0,4 4,0 4,0 0))"
HOLED = "POLYGON ((0 0,6 0,6 6,0 6,0 0),(2 2,2 4,4 4,4 2,2 2))"

CASES = [
    ("LINESTRING (-2 2,0 2)", SQUARE, {"touches"}),
    ("LINESTRING (0 1,0 3)", SQUARE, {"touches"}),
    ("LINESTRING (-2 0,8 0)", SQUARE, {"touches"}),
    ("LINESTRING (1 1,2 2)", SQUARE, {"within"}),
    ("LINESTRING (0 1,3 1)", SQUARE, {"within"}),
    ("LINESTRING (0 0,4 4)", SQUARE, {"within"}),
    ("LINESTRING (-1 -1,5 5)", SQUARE, {"crosses"}),
    ("LINESTRING (-1 1,1 -1)", SQUARE, {"touches"}),
    ("LINESTRING (1 1,5 1)", SQUARE, {"crosses"}),
    ("LINESTRING (1 3,5 3)", HOLED, {"crosses"}),
    ("LINESTRING (2 2,2 4,4 4)", HOLED, {"touches"}),
    ("LINESTRING (1 1,1 1)", SQUARE, {"within"}),
    ("LINESTRING (0 1,0 1)", SQUARE, {"touches"}),
    ("LINESTRING (9 9,9 9)", SQUARE, set()),
    (SQUARE, "LINESTRING (1 1,2 2)", {"contains"}),
    (SQUARE, "LINESTRING (0 1,0 3)", {"touches"}),
    ("LINESTRING (0 0,4 4)", "LINESTRING (4 4,2 2,0 0)", {"equals", "contains", "within"}),
    ("LINESTRING (0 0,4 4)", "LINESTRING (0 4,4 0)", {"crosses"}),
    ("LINESTRING (0 0,4 4)", "LINESTRING (4 4,8 0)", {"touches"}),
    ("LINESTRING (0 0,4 0)", "LINESTRING (2 0,2 5)", {"touches"}),
    ("LINESTRING (0 0,4 0)", "LINESTRING (2 0,9 0)", {"overlaps"}),
    ("LINESTRING (1 0,2 0)", "LINESTRING (0 0,9 0)", {"within"}),
    # a closed path has no end points
    ("LINESTRING (0 0,4 0,4 4,0 0)", "LINESTRING (-2 1,0 0,-2 -1)", {"crosses"}),
]


def _geoms(texts):
    return Geoms.from_rings([check_geometry(t)[1] for t in texts]).prepare()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_worked_lines(i):
    a, b, want = CASES[i]
    facts = relate_geoms(_geoms([a]), _geoms([b]))
    assert {p for p in PREDICATES if satisfies(facts, p)[0]} == want


def _turn(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _place(ring, p):
    """1 inside, 0 on the boundary, -1 outside, in exact arithmetic."""
    odd = False
    for u, v in zip(ring, ring[1:]):
        if (_turn(u, v, p) == 0 and min(u[0], v[0]) <= p[0] <= max(u[0], v[0])
                and min(u[1], v[1]) <= p[1] <= max(u[1], v[1])):
            return 0
        if (u[1] > p[1]) != (v[1] > p[1]):
            odd ^= p[0] < u[0] + Fraction(p[1] - u[1]) * (v[0] - u[0]) / (v[1] - u[1])
    return 1 if odd else -1


def _exact(path, ring):
    """The places that the points of a path take, from exact cuts and midpoints."""
    places = {_place(ring, p) for p in path}
    for p, q in zip(path, path[1:]):
        cuts = {Fraction(0), Fraction(1)}
        d = (q[0] - p[0], q[1] - p[1])
        for u, v in zip(ring, ring[1:]):
            e = (v[0] - u[0], v[1] - u[1])
            det = d[0] * e[1] - d[1] * e[0]
            if det:
                cuts.add(Fraction((u[0] - p[0]) * e[1] - (u[1] - p[1]) * e[0], det))
            elif d != (0, 0):
                cuts.add(Fraction((u[0] - p[0]) * d[0] + (u[1] - p[1]) * d[1], d[0] ** 2 + d[1] ** 2))
        cuts = sorted(c for c in cuts if 0 <= c <= 1)
        for m in cuts + [(s + t) / 2 for s, t in zip(cuts, cuts[1:])]:
            places.add(_place(ring, (p[0] + m * d[0], p[1] + m * d[1])))
    return places


def test_random_paths_match_exact_arithmetic():
    rnd = random.Random(5)
    ring = [(0, 0), (3, 1), (6, 0), (6, 6), (4, 3), (3, 6), (2, 3), (0, 5), (0, 0)]
    polygon = "POLYGON ((" + ",".join(f"{x} {y}" for x, y in ring) + "))"
    paths = [[(rnd.randint(-1, 7), rnd.randint(-1, 7)) for _ in range(rnd.randint(2, 4))] for _ in range(4000)]
    A = _geoms(["LINESTRING (" + ",".join(f"{x} {y}" for x, y in p) + ")" for p in paths])
    facts = relate_geoms(A, _geoms([polygon] * len(paths)))
    places = [_exact(p, ring) for p in paths]
    assert list(facts["crosses"]) == [{1, -1} <= s for s in places]
    assert list(satisfies(facts, "touches")) == [0 in s and 1 not in s for s in places]
    assert list(satisfies(facts, "within")) == [1 in s and -1 not in s for s in places]
    assert np.sum(facts["crosses"]) > 100
