"""Objects and points in regions that are far larger than they are."""

from helpers import box, objects
from tilewise.operators import coverage
from tilewise.operators.range import objects_in_rois

ROI = "roi_id long, case_id string, label string, xmin double, ymin double, xmax double, ymax double"


def test_objects_meet_a_region_once_wherever_it_is_cut(spark):
    rois = spark.createDataFrame([(1, "a", "x", 100.0, 100.0, 2000.0, 1500.0), (2, "a", "x", 512.0, 512.0, 512.0, 512.0),
                                  (3, "b", "x", 0.0, 0.0, 10.0, 10.0), (4, "a", "x", 9.0, 0.0, 1.0, 5.0)], ROI)
    corner = "POLYGON ((90 80,130 80,90 120,90 80))"  # its envelope reaches into the region, and it touches none of it
    objs = objects(spark, [(1, "s", "a", box(500, 500, 530, 530)), (2, "s", "a", box(2000, 1500, 2010, 1510)),
                           (3, "s", "a", box(0, 0, 3000, 3000)), (4, "s", "a", corner.replace("130", "105").replace("120", "105")),
                           (5, "s", "a", "POINT (1024 1024)"), (6, "s", "b", box(11, 11, 12, 12)),
                           (7, "s", "a", box(2001, 100, 2005, 110))])
    found = sorted((r.roi_id, r.line_id) for r in objects_in_rois(rois, objs).collect())
    assert found == [(1, 1), (1, 2), (1, 3), (1, 5), (2, 1), (2, 3)]


def test_points_meet_overlapping_boxes_through_few_pieces(spark):
    boxes = spark.createDataFrame([("a", "t", 0.0, 0.0, 1024.0, 600.0 + i) for i in range(50)]
                                  + [("a", "u", 5.0, 5.0, 5.0, 9.0)], "case_id string, label string, xmin double, ymin double, xmax double, ymax double")
    # whole cells inside many boxes are one piece, so points there meet one instead of fifty
    assert coverage._distinct_pieces(boxes, ["case_id", "label"]).where("cx = 0 AND cy = 0 AND label = 't'").count() == 1
    points = spark.createDataFrame([(i, "a", x, y, x, y) for i, (x, y) in enumerate(
        [(0.0, 0.0), (512.0, 512.0), (1024.0, 649.0), (1024.0, 649.5), (5.0, 7.0), (5.0, 9.0)])],
        "line_id long, case_id string, xmin double, ymin double, xmax double, ymax double")
    found = {r.label: r.n_points for r in coverage.covered_points(boxes, points, ["case_id", "label"]).collect()}
    assert found == {"t": 5, "u": 2}
