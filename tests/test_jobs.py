"""Jobs over whole tables, held against direct computations on their inputs."""

from collections import Counter

import pytest
from helpers import box, objects
from pyspark.sql import functions as F

from tilewise.functions.wkt import rings_valid
from tilewise.operators import join
from tilewise.plans import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def parsed(spark, root):
    return jobs.parsed_lines(spark, root).select(
        "line_id", "algo", "case_id", "id", "wkt", "reject_reason", "xmin", "ymin", "xmax", "ymax").collect()


def rows(df, *columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_window_query_reads_one_case(spark, root, parsed):
    case = "SL-0000417-01-DX1"
    found = jobs.range_query_window(spark, root, case_id=case, window=(0.0, 0.0, 1e9, 1e9))
    want = {r.line_id for r in parsed if r.case_id == case and r.algo == jobs.RIGHT and not r.reject_reason}
    assert {r.line_id for r in found.collect()} == want and want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(case_id,SL-" in plan and "InMemoryTableScan" not in plan


def test_reject_summary_counts_every_bad_line(spark, root, parsed):
    want = Counter(r.reject_reason for r in parsed if r.reject_reason)
    found = Counter()
    for r in jobs.reject_summary(spark, root).collect():
        values = r.asDict()
        reason = next(v for k, v in values.items() if "reason" in k)
        found[reason] += next(v for k, v in values.items() if isinstance(v, int))
    assert found == want


def test_dedupe_keeps_the_first_of_equal_lines(spark, root):
    kept = jobs.dedupe_objects(spark, root)
    every = jobs.load_objects(spark, root)
    assert kept.count() < every.count()
    assert kept.join(every, "line_id", "left_anti").isEmpty()


def test_joins_that_only_change_the_form(spark, root):
    plain = rows(jobs.join_intersects(spark, root), "left_line_id", "right_line_id")
    prepared = jobs.join_prepared(spark, root)
    for predicate, single in (("intersects", jobs.join_intersects), ("within", jobs.join_within)):
        chosen = rows(prepared.where(F.col("predicate") == predicate), "left_line_id", "right_line_id")
        assert chosen == rows(single(spark, root, jobs.LEFT, jobs.RIGHT), "left_line_id", "right_line_id")
    pairs = jobs.join_all_pairs(spark, root).where(
        (F.col("left_algo") == jobs.LEFT) & (F.col("right_algo") == jobs.RIGHT))
    assert rows(pairs, "left_line_id", "right_line_id") == plain


def test_nucleus_at_the_edge_of_a_large_outline(spark):
    outline = objects(spark, [(1, "t", "c", box(0, 0, 20000, 20000))])
    nuclei = objects(spark, [(2, "n", "c", box(19990.02, 500, 20000.02, 510)), (3, "n", "c", box(19990, 500, 20000, 510)),
                             (4, "n", "c", box(19999.98, 700, 20009.98, 710)), (5, "n", "c", box(20000, 700, 20010, 710))])
    ids = lambda predicate: {r.right_line_id for r in join.spatial_join(outline, nuclei, predicate).collect()}
    assert ids("contains") == {3}
    assert ids("touches") == {5}
    assert ids("overlaps") == {2, 4}


def test_rings_without_points_are_invalid():
    import numpy as np

    square = np.array([0.0, 4, 4, 0, 0]), np.array([0.0, 0, 4, 4, 0])
    empty = np.zeros(0), np.zeros(0)
    assert list(rings_valid([square, empty])) == [True, False]
    assert list(rings_valid([empty, square, empty])) == [False, True, False]
    assert list(rings_valid([empty])) == [False]
