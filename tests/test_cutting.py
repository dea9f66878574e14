"""Cutting paths against nuclei: worked cases and a scan of all pairs of a case."""

import os

from helpers import box, objects
from tilewise.functions.geometry import Geoms, relate_geoms
from tilewise.functions.wkt import check_geometry
from tilewise.operators import cutting
from tilewise.plans import jobs


def test_contacts_and_lengths(spark):
    cuts = spark.createDataFrame([
        (1, "c", "LINESTRING (-500 5, 500 5)"),
        (2, "c", "linestring(2 2 , 8 2)"),
        (3, "c", "LINESTRING (0 0, 0 10)"),
        (4, "c", "LINESTRING (3 3, 3 3)"),
        (5, "c", "MULTILINESTRING ((1 1, 2 1), (900 900, 903 904))"),
        (6, "d", "LINESTRING (0 5, 50 5)"),
        (7, "c", "LINESTRING (1 1)"), (8, "c", None), (9, "c", "POINT (1 1)"), (10, "c", "LINESTRING EMPTY"),
    ], "cut_id long, case_id string, wkt string")
    nuclei = objects(spark, [(1, "a", "c", box(0, 0, 10, 10)), (2, "a", "c", box(20, 5, 30, 15))])
    paths = cutting.planned_paths(cuts)
    rows = cutting.damage(paths, cutting.path_hits(paths, nuclei)).collect()
    assert {r.cut_id: (r.length, r.n_crossed, r.n_touched, r.n_holding) for r in rows} == {
        1: (1000.0, 1, 1, 0), 2: (6.0, 0, 0, 1), 3: (10.0, 0, 1, 0), 4: (0.0, 0, 0, 1),
        5: (6.0, 1, 0, 0), 6: (50.0, 0, 0, 0)}


def test_every_contact_is_found(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cuts = {}
    for r in spark.read.parquet(f"{root}/cut_lines.parquet").collect():
        kind, rings, why = check_geometry(r.wkt)
        if why is None and "LINE" in kind and all(len(xs) > 1 for _, xs, _ in rings):
            cuts[r.cut_id] = (r.case_id, rings)
    nuclei = [(r.line_id, r.case_id, check_geometry(r.wkt)[1])
              for r in jobs.load_objects(spark, root, ["wshed-v1"]).select("line_id", "case_id", "wkt").collect()]
    want, totals = set(), dict.fromkeys(cuts, 0)
    for cut_id, (case_id, rings) in cuts.items():
        near = [(i, g) for i, c, g in nuclei if c == case_id]
        if near:
            facts = relate_geoms(Geoms.from_rings([rings] * len(near)).prepare(),
                                 Geoms.from_rings([g for _, g in near]).prepare())
            want |= {(cut_id, i) for (i, _), hit in zip(near, facts["crosses"]) if hit}
            totals[cut_id] = int(facts["intersects"].sum())
    got = [(r.cut_id, r.line_id) for r in jobs.join_crosses_lines(spark, root).collect()]
    assert want and len(got) == len(want) and set(got) == want
    damage = jobs.cut_line_damage(spark, root).collect()
    assert {r.cut_id: r.n_crossed + r.n_touched + r.n_holding for r in damage} == totals
