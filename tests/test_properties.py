"""Property tests: exact areas of boxes and diamonds, symmetric laws, and
join results that do not depend on the grid's cell size."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import box, objects
from tilewise.functions.geometry import Geoms, satisfies, relate_geoms
from tilewise.functions.wkt import check_geometry
from tilewise.operators import join

coord = st.integers(min_value=-20, max_value=20)


def boxes():
    return st.tuples(coord, coord, st.integers(1, 12), st.integers(1, 12)).map(
        lambda t: (t[0], t[1], t[0] + t[2], t[1] + t[3]))


def diamond(cx, cy, r):
    return f"POLYGON (({cx - r} {cy},{cx} {cy - r},{cx + r} {cy},{cx} {cy + r},{cx - r} {cy}))"


def _g(texts):
    return Geoms.from_rings([check_geometry(t)[1] for t in texts]).prepare()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(boxes(), boxes()), min_size=1, max_size=20))
def test_box_areas_and_laws(pairs):
    A = _g([box(*a) for a, _ in pairs])
    B = _g([box(*b) for _, b in pairs])
    f, g = relate_geoms(A, B), relate_geoms(B, A)
    for i, (a, b) in enumerate(pairs):
        w = max(0, min(a[2], b[2]) - max(a[0], b[0]))
        h = max(0, min(a[3], b[3]) - max(a[1], b[1]))
        assert abs(f["area_i"][i] - w * h) < 1e-9
        meet = max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
        assert bool(f["intersects"][i]) == meet
    for p, q in [("contains", "within"), ("intersects", "intersects"), ("touches", "touches"),
                 ("overlaps", "overlaps"), ("equals", "equals")]:
        assert (satisfies(f, p) == satisfies(g, q)).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(coord, coord, st.integers(1, 6), coord, coord, st.integers(1, 6)),
                min_size=1, max_size=20))
def test_diamond_areas(ds):
    # a diamond of radius r is a box of side 2r in u = x + y, v = x - y, at half the area
    A = _g([diamond(a, b, r) for a, b, r, *_ in ds])
    B = _g([diamond(c, d, s) for *_, c, d, s in ds])
    f = relate_geoms(A, B)
    for i, (a, b, r, c, d, s) in enumerate(ds):
        ua, va, ub, vb = a + b, a - b, c + d, c - d
        w = max(0, min(ua + r, ub + s) - max(ua - r, ub - s))
        h = max(0, min(va + r, vb + s) - max(va - r, vb - s))
        assert abs(f["area_i"][i] - w * h / 2) < 1e-9


@settings(max_examples=6, deadline=None)
@given(st.lists(boxes(), min_size=2, max_size=25), st.lists(boxes(), min_size=2, max_size=25),
       st.integers(-2, 5))
def test_join_does_not_depend_on_cell_size(spark, left, right, log2cs):
    rows = [(i, "a", "c", box(*b)) for i, b in enumerate(left)]
    rows += [(100 + i, "b", "c", box(*b)) for i, b in enumerate(right)]
    objs = objects(spark, rows).cache()
    L, R = objs.where("algo = 'a'"), objs.where("algo = 'b'")
    auto = {tuple(r) for r in join.spatial_join(L, R, "intersects", keep=("line_id",))
            .select("left_line_id", "right_line_id").collect()}

    def levels(bs):
        return sorted({max(log2cs, math.ceil(math.log2(max(b[2] - b[0], b[3] - b[1])))) for b in bs})

    forced = {tuple(r) for r in join.spatial_join(
        L, R, "intersects", keep=("line_id",),
        stats=spark.createDataFrame([("c", log2cs, levels(left), levels(right))],
                                    "case_id string, log2cs int, left_levels array<int>, right_levels array<int>"))
        .select("left_line_id", "right_line_id").collect()}
    want = {(i, 100 + j) for i, a in enumerate(left) for j, b in enumerate(right)
            if max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])}
    assert auto == want
    assert forced == want
