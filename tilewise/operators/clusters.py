"""Dense clusters of points, such as nests of lymphocytes on a slide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.operators.components import connected_components
from tilewise.operators.join import candidate_pairs
from tilewise.session import discard, materialize


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """``line_id, case_id, cluster_id, role`` of every point (``line_id, case_id, xmin, ymin``).

    A point with at least ``min_points`` points within ``radius`` (itself
    included, distances rounded to 6 decimals) is a core point; core points
    within reach of each other share a cluster, named by its smallest core line
    id.  Other points join their nearest core point within reach, ties to the
    smaller line id, as ``border``; the rest are ``noise`` without a cluster.

    Points on one position are counted first and then searched as one, so
    repeated lines do not multiply the pairs.
    """
    spots = materialize(points.groupBy("case_id", "xmin", "ymin").agg(
        F.min("line_id").alias("spot"), F.count("*").alias("n")), "spots")
    boxes = spots.select("*", F.col("xmin").alias("xmax"), F.col("ymin").alias("ymax"))
    distance = F.round(F.hypot(F.col("l_xmin") - F.col("r_xmin"), F.col("l_ymin") - F.col("r_ymin")), 6)
    near = materialize(
        candidate_pairs(boxes, boxes, distance=radius + 1e-6)
        .select(F.col("l_spot").alias("spot"), F.col("r_spot").alias("other"), "r_n", distance.alias("distance"))
        .where(F.col("distance") <= radius), "neighbours")
    core = materialize(near.groupBy("spot").agg(F.sum("r_n").alias("n")).where(F.col("n") >= min_points)
                       .select("spot"), "core")
    reached = near.join(core.withColumnRenamed("spot", "other"), "other")
    roots = connected_components(reached.join(core, "spot").select(F.col("spot").alias("a"), F.col("other").alias("b")))
    # the nearest core point of a core point is itself, or one of its own cluster
    nearest = reached.groupBy("spot").agg(F.min_by("other", F.struct("distance", "other")).alias("node"))
    placed = (spots.join(nearest, "spot", "left").join(roots, "node", "left")
              .join(core.withColumn("is_core", F.lit(True)), "spot", "left")
              .select("case_id", "xmin", "ymin", F.coalesce("root", "node").alias("cluster_id"),
                      F.when(F.col("is_core"), "core").when(F.col("node").isNotNull(), "border")
                      .otherwise("noise").alias("role")))
    placed = materialize(placed, "clusters")
    discard(spots, near, core)
    return points.join(placed, ["case_id", "xmin", "ymin"]).select("line_id", "case_id", "cluster_id", "role")
