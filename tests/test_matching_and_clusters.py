"""Matches, consensus groups, clusters, densities and chosen tilings against direct computations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tilewise.operators import clusters, coverage, tiling
from tilewise.plans import jobs, partitioned

PAIR = "case_id string, left_line_id long, right_line_id long, jaccard double"


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_consensus_counts_every_object_once(spark, root):
    algos = ("wshed-v1", "unet-v2", "unet-v3")
    found = jobs.consensus_nuclei(spark, root).groupBy("case_id").agg(F.sum("n_objects")).collect()
    want = jobs.load_objects(spark, root, algos).groupBy("case_id").count().collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in want}
    swapped = jobs.consensus_nuclei(spark, root, algos[::-1]).select("group_id", "n_objects", "found_by")
    assert swapped.exceptAll(jobs.consensus_nuclei(spark, root).select(*swapped.columns)).isEmpty()


def brute_clusters(points, radius, least):
    reach = {i: [(round(math.dist(p, q), 6), j) for j, (d, *q) in points.items()
                 if d == c and round(math.dist(p, q), 6) <= radius] for i, (c, *p) in points.items()}
    core = {i for i in points if len(reach[i]) >= least}
    name = {}
    for i in sorted(core):
        todo = [i] if i not in name else []
        while todo:
            j = todo.pop()
            if j not in name:
                name[j] = i
                todo += [k for _, k in reach[j] if k in core]
    out = {}
    for i in points:
        near = min(((d, j) for d, j in reach[i] if j in core), default=None)
        out[i] = (name[i], "core") if i in core else (name[near[1]], "border") if near else (None, "noise")
    return out


def test_clusters_equal_a_direct_search(spark):
    rng = random.Random(3)
    points = {i: (rng.choice("ab"), float(rng.randrange(60)), float(rng.randrange(60))) for i in range(400)}
    points |= {400 + i: ("a", 200.0, 200.0) for i in range(6)} | {500: ("a", 203.0, 204.0), 501: ("a", 900.0, 0.0)}
    table = spark.createDataFrame([(i, *p) for i, p in points.items()], "line_id long, case_id string, xmin double, ymin double")
    for radius, least in ((5.0, 7), (3.0, 4)):
        rows = clusters.density_clusters(table, radius, least).collect()
        assert len(rows) == len(points)
        assert {r.line_id: (r.cluster_id, r.role) for r in rows} == brute_clusters(points, radius, least)
    assert clusters.density_clusters(table.where("false"), 5.0, 7).isEmpty()


def test_density_counts_overlaps_once(spark):
    rng = random.Random(8)
    boxes = [(x, y, x + rng.randrange(700), y + rng.randrange(700)) for x, y in
             ((rng.randrange(-100, 900), rng.randrange(-100, 900)) for _ in range(12))]
    rows = [(i, "a", rng.choice(("Tumor", "tumor ", "TUMOR")), *map(float, b)) for i, b in enumerate(boxes + boxes[:3])]
    rows += [(90, "a", None, 0.0, 0.0, 9.0, 9.0), (91, "a", "off", 5000.0, 0.0, 6000.0, 9.0), (92, "b", "tumor", 0.0, 0.0, 9.0, 9.0),
             (93, "c", "tumor", 0.0, 0.0, 10.0, 10.0), (94, "c", "flat", 5.0, 0.0, 5.0, 10.0)]
    rois = spark.createDataFrame(rows, "roi_id long, case_id string, label string, xmin double, ymin double, xmax double, ymax double")
    images = spark.createDataFrame([("a", 1000, 800, 0.5), ("a", 1000, 800, 0.5), ("c", 50, 50, None)],
                                   "case_id string, width long, height long, mpp double")
    spots = [(i, "a", float(rng.randrange(1200)), float(rng.randrange(1000))) for i in range(300)] + [(300, "c", 5.0, 10.0)]
    points = spark.createDataFrame([(*p, *p[2:]) for p in spots],
                                   "line_id long, case_id string, xmin double, ymin double, xmax double, ymax double")
    cut = [(max(a, 0), max(b, 0), min(c, 1000), min(d, 800)) for a, b, c, d in boxes]
    area = sum(any(a <= x < c and b <= y < d for a, b, c, d in cut) for x in range(1000) for y in range(800))
    n = sum(any(a <= x <= c and b <= y <= d for a, b, c, d in cut) for _, case, x, y in spots if case == "a")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in coverage.density_by_label(rois, images, points).collect()}
    mm2 = pytest.approx(area * 0.25 / 1e6)
    assert found == {("a", "tumor"): (pytest.approx(area), n, mm2, pytest.approx(n / (area * 0.25 / 1e6))),
                     ("a", "off"): (0.0, 0, 0.0, None), ("c", "tumor"): (100.0, 1, None, None), ("c", "flat"): (0.0, 1, None, None)}


def test_exact_grid_has_steps_of_any_size(spark):
    extent = spark.createDataFrame([("c", 1.0, 2.0, 1.5, 0.0)], "case_id string, xmin double, ymin double, span_x double, span_y double")
    rows = sorted(tuple(r)[1:] for r in tiling.exact_grid_tiles(extent, 4).collect())
    assert rows == [(1.0, 2.0, 1.5, 2.0), (1.5, 2.0, 2.0, 2.0), (2.0, 2.0, 2.5, 2.0), (2.5, 2.0, 3.0, 2.0)]


def test_heatmaps_on_every_tiling(spark, root):
    with pytest.raises(ValueError, match="hexagons"):
        jobs.heatmap_partitioned(spark, root, partitioners=["strip", "hexagons"])
    pairs = defaultdict(list)
    for r in jobs._scored_pairs(spark, root, jobs.LEFT, jobs.RIGHT).collect():
        pairs[r.case_id].append(r)
    rows = jobs.heatmap_partitioned(spark, root, tilesize=8).collect()
    cases = jobs.combined_extent(spark, root).count()
    assert Counter(r.partitioner for r in rows)["exact_grid"] == 64 * cases
    assert {r.partitioner for r in rows} == set(partitioned.PARTITIONERS)
    for t in rows:
        met = [p.jaccard for p in pairs[t.case_id] if all(
            p[f"{s}_xmin"] <= t.xmax and p[f"{s}_xmax"] >= t.xmin and p[f"{s}_ymin"] <= t.ymax and p[f"{s}_ymax"] >= t.ymin
            for s in ("left", "right"))]
        assert t.n_pairs == len(met)
        scores = [s for s in met if s is not None]
        assert t.value == pytest.approx(sum(scores) / len(scores) if scores else 0.0)
