"""Heatmap tiles of boxes against a comparison of every box with every tile."""

import random

from pyspark.sql import functions as F

from tilewise.operators import tiling


def test_boxes_get_every_tile_that_they_meet(spark):
    rng = random.Random(12)
    extents, boxes = [], []
    for case, (x, y, w, h) in enumerate([(0, 0, 310, 4000.5), (-77.5, -900.25, 47, 1801), (5000.5, 3, 61.9, 32)]):
        extents.append((str(case), float(x), float(y), float(x + w), float(y + h), float(w), float(h)))
        for _ in range(150):
            x0, y0 = x + rng.random() * w, y + rng.random() * h
            if rng.random() < 0.5:
                x0, y0 = round(x0), round(y0)
            boxes.append((str(case), len(boxes), float(x0), float(y0), float(x0 + rng.choice([0, 1, w / 3])), y0 + rng.random() * 9))
    params = tiling.heatmap_grid_params(spark.createDataFrame(
        extents, "case_id string, xmin double, ymin double, xmax double, ymax double, span_x double, span_y double"))
    tagged = tiling.tag_boxes(spark.createDataFrame(
        boxes, "case_id string, box long, xmin double, ymin double, xmax double, ymax double"), params)
    tiles = [tuple(t) for t in tiling.heatmap_tiles(params).collect()]
    want = sorted((box, tile) for case, box, x0, y0, x1, y1 in boxes for c, tile, tx0, ty0, tx1, ty1 in tiles
                  if c == case and tx0 <= x1 and tx1 >= x0 and ty0 <= y1 and ty1 >= y0)
    assert sorted(map(tuple, tagged.select("box", "tile_id").collect())) == want


def test_boxes_are_not_compared_with_all_origins(spark):
    """Millions of boxes are tagged, so each may look at few tiles only."""
    params = tiling.heatmap_grid_params(spark.createDataFrame(
        [("a", 0.0, 0.0, 31000.0, 31000.0, 31000.0, 31000.0)],
        "case_id string, xmin double, ymin double, xmax double, ymax double, span_x double, span_y double"))
    box = spark.range(1).select(F.lit("a").alias("case_id"), *[F.lit(v).alias(c) for c, v in (
        ("xmin", 10.0), ("ymin", 10.0), ("xmax", 20.0), ("ymax", 20.0))])
    plan = tiling.tag_boxes(box, params)._jdf.queryExecution().analyzed().toString()
    assert "explode(sequence(" in plan and "explode(filter(" not in plan
