"""Outlines joined by their covers of cells, against the plain grid join and brute force."""

import math
import random

import numpy as np
import pytest
from helpers import box, objects
from pyspark.sql import functions as F

from tilewise.functions.geometry import Geoms
from tilewise.functions.wkt import parse_wkt
from tilewise.operators import join
from tilewise.operators.cover import contained, cover, outline_facts


def star(x, y, radius, points, rng, hole=None):
    """A jagged outline around (x, y), with an optional square hole."""
    turn = [2 * math.pi * i / points for i in range(points)]
    ring = [(x + math.cos(t) * r, y + math.sin(t) * r) for t in turn for r in [radius * rng.uniform(0.6, 1)]]
    rings = [ring + ring[:1]]
    if hole:
        rings.append([(x - hole, y - hole), (x - hole, y + hole), (x + hole, y + hole), (x + hole, y - hole), (x - hole, y - hole)])
    return "POLYGON (" + ",".join("(" + ",".join(f"{a} {b}" for a, b in r) + ")" for r in rings) + ")"


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(4)
    outlines = [star(0, 0, 4000, 300, rng, 900), star(-2000, 1500, 1500, 40, rng), box(0, 0, 2048, 1024), "POINT (5 5)",
                "GEOMETRYCOLLECTION (" + star(900, 900, 800, 12, rng) + ",POINT (3000 3000))", "LINESTRING (0 0, 4096 4096)",
                "MULTIPOLYGON (((0 0,800 0,800 800,0 800,0 0)),((900 400,1700 400,1700 1500,900 1500,900 400)))"]
    small = [(rng.randrange(-4200, 4200), rng.randrange(-4200, 4200), rng.choice((1, 12, 30, 700))) for _ in range(1500)]
    small += [(0, 0, 16), (2032, 1008, 16), (2040, 1000, 16), (-16, -16, 16), (1024, 1024, 30)]
    shapes = [box(x, y, x + s, y + s) if s > 1 else f"POINT ({x} {y})" for x, y, s in small] + ["POINT (3000 3000)", "POINT (5 5)"]
    rows = [(i, "a", "c", w) for i, w in enumerate(outlines)] + [(100 + i, "b", "c", w) for i, w in enumerate(shapes)]
    objs = objects(spark, rows).cache()
    return objs.where("algo = 'a'"), objs.where("algo = 'b'")


def test_cover_join_equals_the_plain_join(sides):
    def rows(df, where):
        return sorted((r.left_line_id, r.right_line_id, round(r.left_area, 3), round(r.right_area, 3), round(r.intersection_area, 3))
                      for r in df.where(where).collect())

    outlines, small = sides
    want = rows(join.spatial_join(outlines, small, "contains"), "true")
    found = rows(contained(outlines, small), "true")
    assert len(want) > 500 and found == want
    for predicate in ("intersects", "touches", "contains", "crosses"):
        accept = join.predicate_column(predicate)
        want = rows(join.spatial_join(outlines, small, predicate), "true")
        assert want and rows(outline_facts(outlines, small), accept) == want, predicate


def test_only_border_cells_need_the_exact_test():
    outline = Geoms.from_rings([parse_wkt(star(0, 0, 4000, 300, random.Random(1)))[1]]).prepare()
    _, ix, iy, inner = cover(outline, np.array([0]), np.array([8]))
    # the cells of a square around the outline are 32 x 32; those outside are left out
    assert inner.sum() > 150 and len(inner) < 900
    assert len(set(zip(ix, iy))) == len(ix)


def test_empty_sides(sides):
    outlines, small = sides
    assert contained(outlines.where(F.lit(False)), small).count() == 0
    assert contained(outlines, small.where(F.lit(False))).count() == 0
