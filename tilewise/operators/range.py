"""Range queries: objects against one query window or a table of windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.functions.columns import GEOM
from tilewise.operators.join import candidate_pairs, predicate_column, relate_pairs, trim

WINDOW_PREDICATES = ("intersects", "within", "contains", "touches", "overlaps", "disjoint",
                     "crosses", "equals")

CELL = 512.0  # pixels; boxes are cut at this grid, so that a crowded slide is shared out


def box_pieces(boxes: DataFrame) -> DataFrame:
    """``boxes`` cut at the grid: cell ``cx``, ``cy`` and the closed piece ``x0``, ``y0``, ``x1``, ``y1`` in it."""
    out = boxes
    for axis in ("x", "y"):
        low, high, cell = F.col(f"{axis}min"), F.col(f"{axis}max"), F.col(f"c{axis}")
        out = out.withColumn(f"c{axis}", F.explode(F.sequence(F.floor(low / CELL), F.floor(high / CELL)))).withColumns(
            {f"{axis}0": F.greatest(low, cell * CELL), f"{axis}1": F.least(high, (cell + 1) * CELL)})
    return out


def box_geometry(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """A closed axis-aligned box as a ``geom`` struct.

    A box of zero width or height is a segment, and of both a point.
    """
    flat_x = xmin == xmax
    flat_y = ymin == ymax
    kind = (F.when(flat_x & flat_y, F.lit("POINT"))
            .when(flat_x | flat_y, F.lit("LINESTRING")).otherwise(F.lit("POLYGON")))
    xs = (F.when(flat_x & flat_y, F.array(xmin))
          .when(flat_x | flat_y, F.array(xmin, xmax))
          .otherwise(F.array(xmin, xmax, xmax, xmin, xmin)))
    ys = (F.when(flat_x & flat_y, F.array(ymin))
          .when(flat_x | flat_y, F.array(ymin, ymax))
          .otherwise(F.array(ymin, ymin, ymax, ymax, ymin)))
    rlen = F.when(flat_x & flat_y, F.array(F.lit(1))).when(flat_x | flat_y, F.array(F.lit(2))) \
        .otherwise(F.array(F.lit(5)))
    rcode = F.when(flat_x & flat_y, F.array(F.lit(0))).when(flat_x | flat_y, F.array(F.lit(1))) \
        .otherwise(F.array(F.lit(2)))
    return F.struct(kind.alias("kind"), xs.alias("xs"), ys.alias("ys"),
                    rlen.alias("rlen"), rcode.alias("rcode")).cast(GEOM)


def range_query_window(objects: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float,
                       predicate: str = "intersects") -> DataFrame:
    """Objects for which ``predicate(object, window)`` holds; window is a closed box.

    The envelope test runs first as a plain filter; only objects whose
    envelope meets the window go through the exact test.  For
    ``disjoint`` the objects whose envelopes miss the window qualify
    directly.
    """
    p = predicate.strip().lower()
    if p not in WINDOW_PREDICATES:
        raise ValueError(f"unknown predicate {predicate!r}; expected one of {WINDOW_PREDICATES}")
    if xmin > xmax or ymin > ymax:
        raise ValueError("window needs xmin <= xmax and ymin <= ymax")
    w = [F.lit(float(v)) for v in (xmin, ymin, xmax, ymax)]
    meets = ((F.col("xmin") <= w[2]) & (F.col("xmax") >= w[0])
             & (F.col("ymin") <= w[3]) & (F.col("ymax") >= w[1]))
    near = objects.where(meets).select(
        "line_id", "id", F.col("geom").alias("l_geom"), box_geometry(*w).alias("r_geom"))
    hits = relate_pairs(near).where(predicate_column(p)).select("line_id", "id")
    if p == "disjoint":
        hits = hits.unionByName(objects.where(~meets).select("line_id", "id"))
    return hits


def usable_rois(rois: DataFrame) -> DataFrame:
    """Regions with four corners, xmin <= xmax and ymin <= ymax, as objects."""
    ok = (F.col("xmin").isNotNull() & F.col("ymin").isNotNull() & F.col("xmax").isNotNull()
          & F.col("ymax").isNotNull() & (F.col("xmin") <= F.col("xmax"))
          & (F.col("ymin") <= F.col("ymax")))
    return rois.where(ok).select(
        "roi_id", "case_id", "label", "xmin", "ymin", "xmax", "ymax",
        box_geometry(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("geom"))


def objects_in_rois(rois: DataFrame, objects: DataFrame) -> DataFrame:
    """Pairs (roi_id, line_id) of usable rois and objects of the same case that meet.

    Rois are searched piece by piece, since one is far larger than most objects.  A pair
    counts in the piece that holds the lower-left corner of their overlap.  Only
    objects that reach beyond the roi need the exact test.
    """
    env = ["xmin", "ymin", "xmax", "ymax"]
    pieces = box_pieces(usable_rois(rois)).select(
        "case_id", "roi_id", "cx", "cy", *[F.col(c).alias(f"roi_{c}") for c in env],
        *[F.col(c).alias(e) for c, e in zip(("x0", "y0", "x1", "y1"), env)])
    # a large outline carries its edge table instead of its geometry
    shapes = objects.select("case_id", "line_id", *env, "area", "edges", "edge_reach",
                            F.when(F.col("edges").isNull(), F.col("geom")).alias("geom"))
    near = candidate_pairs(pieces, shapes).where(
        (F.floor(F.greatest("l_roi_xmin", "r_xmin") / CELL) == F.col("l_cx"))
        & (F.floor(F.greatest("l_roi_ymin", "r_ymin") / CELL) == F.col("l_cy")))
    inside = ((F.col("l_roi_xmin") <= F.col("r_xmin")) & (F.col("r_xmax") <= F.col("l_roi_xmax"))
              & (F.col("l_roi_ymin") <= F.col("r_ymin")) & (F.col("r_ymax") <= F.col("l_roi_ymax")))
    cut = trim(F.lit("POLYGON"), F.col("r_edges"), F.col("r_edge_reach"), F.col("l_roi_xmin"), F.col("l_roi_xmax"))
    shape = F.when(F.col("r_edges").isNull(), F.col("r_geom")).otherwise(cut.cast(GEOM))
    pairs = near.select(
        F.col("l_roi_id").alias("roi_id"), F.col("l_case_id").alias("case_id"), F.col("r_line_id").alias("line_id"),
        F.when(~inside, box_geometry(*[F.col(f"l_roi_{c}") for c in env])).alias("l_geom"),
        F.when(~inside, shape).alias("r_geom"), F.lit(None).cast("double").alias("l_area"), "r_area",
        F.when(inside, F.lit(2)).alias("_inner_dim"))
    return relate_pairs(pairs).where(predicate_column("intersects")).select("roi_id", "case_id", "line_id")
