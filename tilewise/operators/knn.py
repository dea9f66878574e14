"""Exact k-nearest-neighbour joins.

Distances are the smallest planar distance between the two shapes (0 when
they meet).  Every search is one distance join.  Without a given limit,
each left object first gets a radius that surely reaches ``k`` right objects,
from counts of right objects in a pyramid of cells; no pair is made for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewise.operators.join import spatial_join
from tilewise.session import materialize

# Levels of the pyramid below the one whose cells hold about k objects.
DEEPER = 3

OUT = ["case_id", "left_line_id", "rank", "right_line_id", "distance"]


def _top_k(cand: DataFrame, k: int) -> DataFrame:
    # row_number with a limit is planned as a per-partition group limit
    # before the shuffle, so a left object with many candidates is cut early
    w = Window.partitionBy("left_line_id").orderBy(F.asc("distance"), F.asc("right_line_id"))
    return (cand.select("case_id", "left_line_id", "right_line_id", "distance",
                        F.row_number().over(w).cast("int").alias("rank"))
            .where(F.col("rank") <= k).select(*OUT))


def _candidates(left, right, radius, exclude_self):
    out = spatial_join(left, right, "dwithin", distance=radius, keep=("line_id",))
    out = out.select("case_id", "left_line_id", "right_line_id", "distance")
    if exclude_self:
        out = out.where(F.col("left_line_id") != F.col("right_line_id"))
    return out


def knn_bounded(left: DataFrame, right: DataFrame, k: int, limit: float,
                exclude_self: bool = False) -> DataFrame:
    """Up to ``k`` nearest right objects strictly closer than ``limit``."""
    if k < 1:
        raise ValueError("k must be >= 1")
    cand = _candidates(left, right, float(limit), exclude_self).where(F.col("distance") < limit)
    return _top_k(cand, k)


def knn_join(left: DataFrame, right: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """The ``k`` nearest right objects of the same case for every left object."""
    if k < 1:
        raise ValueError("k must be >= 1")
    reach = safe_radius(left, right, k, exclude_self)
    cols = ["case_id", "line_id", "geom", "xmin", "ymin", "xmax", "ymax"]
    cols += [c for c in ("area", "edges", "edge_reach") if c in right.columns and c in left.columns]
    near = left.select(*cols).join(reach, ["case_id", "line_id"])
    return _top_k(_candidates(near, right.select(*cols), "_radius", exclude_self), k)


def safe_radius(left: DataFrame, right: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
    """(case_id, line_id, _radius): a distance that surely reaches ``k`` right objects, or all there are.

    One vertex stands for each object.  Right vertices are counted in the cells of a
    pyramid, whose top cell is the case and whose other cells halve the ones above.
    A left object takes the lowest level at which the block of 3 x 3 cells around its
    vertex holds enough others; the farthest corner of that block is its radius.
    """
    own = 1 if exclude_self else 0
    vertex = ["case_id", F.get("geom.xs", F.lit(0)).alias("x"), F.get("geom.ys", F.lit(0)).alias("y")]
    L, R = left.select("line_id", *vertex), right.select(*vertex)
    both = L.select("case_id", "x", "y", F.lit(0).alias("r")).unionByName(R.withColumn("r", F.lit(1)))
    span = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    cases = both.groupBy("case_id").agg(F.min("x").alias("x0"), F.min("y").alias("y0"), span.alias("span"),
                                        F.sum("r").alias("n")).where(F.col("n") > own)
    # the lowest cells hold about k / 64 objects on average, fewer than k also where they crowd
    depth = F.least(F.ceil(F.log2(F.sqrt(F.col("n") / F.lit(k)) + 1)) + DEEPER, F.lit(30)).cast("int")
    cases = materialize(cases.select("case_id", "x0", "y0", depth.alias("depth"),
                                     F.least(F.lit(k) + own, "n").alias("need"),
                                     (F.greatest("span", F.lit(1e-6)) * (1 + 1e-9)).alias("span")), "knn-cases")

    def placed(points: DataFrame) -> DataFrame:
        size = F.col("span") / F.pow(F.lit(2.0), "depth")
        return points.join(cases, "case_id").withColumns(
            {"ix": F.floor((F.col("x") - F.col("x0")) / size), "iy": F.floor((F.col("y") - F.col("y0")) / size)})

    def above(cells: DataFrame, *more: str) -> DataFrame:
        """Every cell with the cells over it, up to the one below the top."""
        up = F.expr("shiftright(ix, up)").alias("cx"), F.expr("shiftright(iy, up)").alias("cy")
        return (cells.withColumn("up", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)))
                .select("case_id", "up", *up, *more))

    low = placed(R).groupBy("case_id", "depth", "need", "ix", "iy").agg(F.count(F.lit(1)).alias("n"))
    counts = above(low, "need", "n").groupBy("case_id", "need", "up", "cx", "cy").agg(F.sum("n").alias("n"))
    for c in ("cx", "cy"):
        counts = counts.withColumn(c, F.explode(F.array(*[F.col(c) + F.lit(d) for d in (-1, 0, 1)])))
    full = (counts.groupBy("case_id", "need", "up", "cx", "cy").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= F.col("need")).select("case_id", "up", "cx", "cy"))
    at = placed(L)
    cells = at.select("case_id", "depth", "ix", "iy").distinct()
    lowest = (above(cells, "ix", "iy").join(full, ["case_id", "up", "cx", "cy"])
              .groupBy("case_id", "ix", "iy").agg(F.min("up").alias("up")))
    at = at.join(lowest, ["case_id", "ix", "iy"], "left").withColumn("up", F.coalesce("up", "depth"))
    size = F.col("span") / F.pow(F.lit(2.0), F.col("depth") - F.col("up"))

    def farthest(v: str, v0: str, i: str) -> Column:
        start = F.col(v0) + (F.expr(f"shiftright({i}, up)") - 1) * size
        return F.greatest(F.col(v) - start, start + 3 * size - F.col(v))

    block = F.hypot(farthest("x", "x0", "ix"), farthest("y", "y0", "iy"))
    whole = F.hypot("span", "span")
    return at.select("case_id", "line_id", (F.least(block, whole) * (1 + 1e-9)).alias("_radius"))
