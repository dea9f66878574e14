"""Cutting paths drawn on a slide against the outlines of its objects.

A path across a whole slide has an envelope that holds every nucleus.  Paths are
therefore joined piece by piece: short pieces only find the objects near them,
the exact test sees the whole segment, and the answers of a path's segments are
combined per object.  An object met by several pieces gets the same answer again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.functions.columns import ENVELOPE, GEOM
from tilewise.operators import clean, join

# Longest side of a piece's envelope, in pixels: a few nuclei wide.
PIECE = 128.0
# Rounding of the points where a segment is divided stays far below this margin.
MARGIN = 1e-6


def planned_paths(cuts: DataFrame) -> DataFrame:
    """Readable line paths of ``cuts`` (cut_id, case_id, wkt) with their ``segments``.

    Other shapes, unreadable texts and paths with a part of a single vertex are left out.
    """
    parsed = clean.accepted(clean.parse_geometries(cuts.select("cut_id", "case_id", "wkt")))
    lines = parsed.where(F.col("kind").isin("LINESTRING", "MULTILINESTRING")
                         & F.forall("geom.rlen", lambda n: n >= 2))
    xs, ys = F.col("geom.xs"), F.col("geom.ys")
    # vertices before each part, then every vertex of a part but its last starts a segment
    before = F.aggregate("geom.rlen", F.array(F.lit(0)),
                         lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
    lines = lines.withColumn("before", before)
    starts = F.flatten(F.transform("geom.rlen", lambda n, part: F.sequence(
        F.get("before", part), F.get("before", part) + n - 2)))
    # get, not element_at: Spark may evaluate this for rows that the filter drops
    segments = F.transform(starts, lambda i: F.struct(
        F.get(xs, i).alias("x0"), F.get(ys, i).alias("y0"),
        F.get(xs, i + 1).alias("x1"), F.get(ys, i + 1).alias("y1")))
    return lines.select("cut_id", "case_id", *ENVELOPE, segments.alias("segments"))


def _pieces(paths: DataFrame) -> DataFrame:
    """One row per piece: the whole segment as ``geom`` and the piece's own envelope."""
    s = F.col("s")
    dx, dy = s["x1"] - s["x0"], s["y1"] - s["y0"]
    count = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / PIECE)).cast("int")
    rows = (paths.select("*", F.explode("segments").alias("s"))
            .withColumn("count", count)
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("count") - 1))))
    ends = {}
    for axis, d in (("x", dx), ("y", dy)):
        a = s[f"{axis}0"] + d * F.col("i") / F.col("count")
        b = s[f"{axis}0"] + d * (F.col("i") + 1) / F.col("count")
        ends[f"{axis}min"] = F.least(a, b) - MARGIN
        ends[f"{axis}max"] = F.greatest(a, b) + MARGIN
    geom = F.struct(F.lit("LINESTRING").alias("kind"), F.array(s["x0"], s["x1"]).alias("xs"),
                    F.array(s["y0"], s["y1"]).alias("ys"), F.array(F.lit(2)).alias("rlen"),
                    F.array(F.lit(1)).alias("rcode")).cast(GEOM)
    return rows.select("case_id", F.col("cut_id").alias("line_id"), F.lit(None).cast("string").alias("id"),
                       *[F.col(c).alias(f"whole_{c}") for c in ENVELOPE],
                       *[ends[c].alias(c) for c in ENVELOPE], geom.alias("geom"))


def path_hits(paths: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per path and object of a case that share a point, with their ``contact``.

    ``crossed``: the path has points inside the object and outside it;
    ``holding``: points inside and none outside; ``touched``: none inside.
    """
    whole = [f"whole_{c}" for c in ENVELOPE]
    # without their edge tables, since a piece stands for its whole segment
    shapes = objects.select("case_id", "line_id", "id", *ENVELOPE, "geom",
                            *[F.col(c).alias(w) for c, w in zip(ENVELOPE, whole)])
    facts = join.spatial_join(_pieces(paths), shapes, None, keep=("line_id", "id", *whole))
    # segments that never come near the object are outside it and widen the path's envelope
    leaves = (~F.col("_a_in_b")
              | (F.col("left_whole_xmin") < F.col("right_whole_xmin"))
              | (F.col("left_whole_ymin") < F.col("right_whole_ymin"))
              | (F.col("left_whole_xmax") > F.col("right_whole_xmax"))
              | (F.col("left_whole_ymax") > F.col("right_whole_ymax")))
    hits = (facts.groupBy("case_id", F.col("left_line_id").alias("cut_id"),
                          F.col("right_line_id").alias("line_id"))
            .agg(F.first("right_id").alias("id"), F.bool_or("_intersects").alias("meets"),
                 F.bool_or("_interiors").alias("enters"), F.bool_or(leaves).alias("leaves")))
    contact = (F.when(~F.col("enters"), "touched").when(F.col("leaves"), "crossed").otherwise("holding"))
    return hits.where("meets").select("case_id", "cut_id", "line_id", "id", contact.alias("contact"))


def damage(paths: DataFrame, hits: DataFrame) -> DataFrame:
    """Every path with its length and its number of objects per kind of contact."""
    kinds = ("crossed", "touched", "holding")
    counts = hits.groupBy("cut_id").agg(*[F.count_if(F.col("contact") == k).alias(f"n_{k}") for k in kinds])
    length = F.aggregate("segments", F.lit(0.0),
                         lambda acc, s: acc + F.hypot(s["x1"] - s["x0"], s["y1"] - s["y0"]))
    return (paths.select("cut_id", "case_id", length.alias("length")).join(counts, "cut_id", "left")
            .select("cut_id", "case_id", "length",
                    *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds]))
