"""Jobs that return pairs with their fields, on boxes whose areas are known."""

import pytest
from helpers import box

from tilewise.plans import jobs


@pytest.fixture(scope="module")
def boxes(spark, tmp_path_factory):
    """Made-up segmentation lines: overlapping boxes of two algorithms, and one that meets nothing."""
    root = str(tmp_path_factory.mktemp("boxes"))
    shapes = [("wshed-v1", "l1", (0, 0, 10, 10)), ("wshed-v1", "l2", (100, 100, 110, 110)),
              ("unet-v2", "r1", (5, 0, 15, 10)), ("unet-v2", "r2", (0, 5, 10, 10)), ("unet-v2", "r3", (50, 50, 60, 60))]
    lines = [(i, algo, "c", f"{name}\t {box(*b)} ") for i, (algo, name, b) in enumerate(shapes)]
    spark.createDataFrame(lines, "line_id long, algo string, case_id string, line string").write.parquet(
        f"{root}/seg_lines.parquet")
    return root


def test_projected_pairs(spark, boxes):
    found = jobs.join_project(spark, boxes)
    assert found.columns == ["case_id", "left_line_id", "right_line_id", "left_id", "left_wkt", "right_id"]
    left = box(0, 0, 10, 10)
    assert sorted(map(tuple, found.collect())) == [("c", 0, 2, "l1", left, "r1"), ("c", 0, 3, "l1", left, "r2")]
    with pytest.raises(ValueError, match="unknown fields"):
        jobs.join_project(spark, boxes, left_fields=["colour"])


def test_exported_pairs_have_areas_and_scores(spark, boxes):
    found = {(r.left_id, r.right_id): r for r in jobs.export_pairs(spark, boxes).collect()}
    assert set(found) == {("l1", "r1"), ("l1", "r2")}
    first, second = found["l1", "r1"], found["l1", "r2"]
    assert (first.left_area, first.right_area, second.right_area) == (100, 100, 50)
    assert (first.jaccard, first.dice) == (pytest.approx(50 / 150), pytest.approx(100 / 200))
    assert (second.jaccard, second.dice) == (pytest.approx(50 / 100), pytest.approx(100 / 150))
    assert first.right_wkt == box(5, 0, 15, 10)
    with pytest.raises(ValueError, match="unknown predicate"):
        jobs.export_pairs(spark, boxes, predicate="near")
