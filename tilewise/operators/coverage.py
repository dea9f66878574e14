"""Area covered by overlapping boxes, and how densely points lie in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewise.operators.range import CELL, box_pieces, usable_rois


def covered_area(boxes: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by`` and ``area_px``: the area that a group's boxes cover, overlaps once.

    Boxes are cut into grid cells, where equal pieces (cells inside several boxes
    above all) collapse.  Each cell is then swept: between neighbouring vertical
    edges, the y ranges of the pieces there are merged by a running maximum.
    """
    cell = [*by, "cx", "cy"]
    pieces = _distinct_pieces(boxes, by).where("x0 < x1 AND y0 < y1")
    edges = pieces.select(*cell, F.explode(F.array("x0", "x1")).alias("a")).distinct()
    slabs = edges.withColumn("b", F.lead("a").over(Window.partitionBy(*cell).orderBy("a"))).where("b IS NOT NULL")
    ranges = pieces.join(slabs, cell).where("x0 <= a AND x1 >= b")
    below = Window.partitionBy(*cell, "a").orderBy("y0", "y1").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("y1") - F.greatest("y0", F.max("y1").over(below)), F.lit(0.0))
    return (ranges.withColumn("area", (F.col("b") - F.col("a")) * fresh)
            .groupBy(*by).agg(F.sum("area").alias("area_px")))


def _distinct_pieces(boxes: DataFrame, by: Sequence[str]) -> DataFrame:
    return box_pieces(boxes).select(*by, "cx", "cy", "x0", "y0", "x1", "y1").distinct()


def covered_points(boxes: DataFrame, points: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by`` and ``n_points``: the points of a case in at least one of a group's boxes, borders included.

    Each point lies in one grid cell and meets only the boxes' pieces there.
    """
    x, y = F.col("xmin"), F.col("ymin")
    placed = points.select("case_id", "line_id", x.alias("x"), y.alias("y"),
                           F.floor(x / CELL).alias("cx"), F.floor(y / CELL).alias("cy"))
    met = _distinct_pieces(boxes, by).join(placed, ["case_id", "cx", "cy"]).where(
        "x0 <= x AND x <= x1 AND y0 <= y AND y <= y1")
    return met.select(*by, "line_id").distinct().groupBy(*by).agg(F.count("*").alias("n_points"))


def density_by_label(rois: DataFrame, images: DataFrame, points: DataFrame) -> DataFrame:
    """Points per square millimetre in the regions of each case and label.

    Regions are cut to their slide; those without a label or without a known
    slide are left out.  Where regions of a label overlap, area and points count
    once.  ``area_mm2`` and ``density`` are NULL where the pixel size is unknown.
    """
    slides = images.groupBy("case_id").agg(*[F.max(c).alias(c) for c in ("width", "height", "mpp")])
    label = F.lower(F.regexp_replace("label", r"^\s+|\s+$", ""))
    regions = (usable_rois(rois).where(F.col("label").isNotNull()).join(slides, "case_id")
               .select("case_id", label.alias("label"), "mpp",
                       F.greatest("xmin", F.lit(0.0)).alias("xmin"), F.greatest("ymin", F.lit(0.0)).alias("ymin"),
                       F.least("xmax", F.col("width").cast("double")).alias("xmax"),
                       F.least("ymax", F.col("height").cast("double")).alias("ymax")))
    on_slide = regions.where("xmin <= xmax AND ymin <= ymax").drop("mpp").distinct()
    keys = ["case_id", "label"]
    inside = covered_points(on_slide, points, keys).withColumnRenamed("n_points", "n_nuclei")
    area_mm2 = F.col("area_px") * F.col("mpp") * F.col("mpp") / 1_000_000
    return (regions.groupBy(*keys).agg(F.max("mpp").alias("mpp"))
            .join(covered_area(on_slide, keys), keys, "left").join(inside, keys, "left")
            .fillna(0, ["area_px", "n_nuclei"])
            .select(*keys, "area_px", "n_nuclei", area_mm2.alias("area_mm2"),
                    F.try_divide("n_nuclei", area_mm2).alias("density")))
