"""Joins of large outlines with the objects in and around them, over covers of cells.

An outline is covered by grid cells about ``2**-FINENESS`` of its size.  A cell
stands for itself and its upper and right neighbours: every object that is no
larger than a cell and has its lower-left corner in it lies in that block.  A block
that no edge of the outline meets is fully inside or fully outside.  Outside cells
are left out, objects of inside cells need no exact test, and only objects of the
cells along the border meet the outline itself, reduced to the edges above and
below their cell.

Objects therefore spread over many cells however large the outline is, and each
pair meets in exactly one of them.  Objects larger than the outline's cells meet it
at their own level, where the cells are as large as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.functions.columns import GEOM, add_fields
from tilewise.functions.geometry import SHELL, Geoms
from tilewise.functions.lines import blocks
from tilewise.functions.primitives import line_at, ranges
from tilewise.operators.join import edge_search, size_class, grid_statistics, predicate_column, relate_pairs, trim

# An outline spans up to 2**FINENESS cells along its longer side.
FINENESS = 5

CELLS = T.ArrayType(T.StructType([
    T.StructField("m", T.IntegerType()),
    T.StructField("ix", T.LongType()),
    T.StructField("iy", T.LongType()),
    T.StructField("inner", T.BooleanType()),
]))


def cover(g: Geoms, owner: np.ndarray, level: np.ndarray, margin: int = 0) -> tuple[np.ndarray, ...]:
    """Cells of the geometries ``owner`` at size ``2**level``: (position in owner, ix, iy, inner).

    ``margin`` adds cells to the left and below, whose objects can still touch the outline.
    """
    size = np.exp2(level.astype(np.float64))
    left, low = (np.floor(v[owner] / size).astype(np.int64) - margin for v in (g.xmin, g.ymin))
    wide, high = (np.floor(v[owner] / size).astype(np.int64) - first + 1 for v, first in ((g.xmax, left), (g.ymax, low)))
    plain = np.bincount(g.ring_geom, weights=g.rcode < SHELL, minlength=g.n) == 0
    edges = np.diff(g.eoff)[owner]
    out = []
    for part in blocks(wide * high + 12 * edges):
        job, cell = ranges(np.zeros(part.stop - part.start, dtype=np.int64), (wide * high)[part])
        job += part.start
        column, row = np.divmod(cell, high[job])
        first = np.r_[0, np.cumsum((wide * high)[part])]
        met = ~plain[owner[job]]
        own, e = ranges(g.eoff[owner[part]], edges[part])
        at = own + part.start
        s = size[at]
        # cells whose block meets the box around an edge
        i0 = np.maximum(np.ceil(g.exmin[e] / s).astype(np.int64) - 2 - left[at], 0)
        i1 = np.minimum(np.floor(g.exmax[e] / s).astype(np.int64) - left[at], wide[at] - 1)
        j0 = np.maximum(np.ceil(g.eymin[e] / s).astype(np.int64) - 2 - low[at], 0)
        j1 = np.minimum(np.floor(g.eymax[e] / s).astype(np.int64) - low[at], high[at] - 1)
        tall = np.maximum(j1 - j0 + 1, 0)
        area = np.maximum(i1 - i0 + 1, 0) * tall
        for some in blocks(area):
            k, cell = ranges(np.zeros(some.stop - some.start, dtype=np.int64), area[some])
            k += some.start
            i, j = i0[k] + cell // tall[k], j0[k] + cell % tall[k]
            # the block lies to one side of the edge's line if its centre is farther away than its corners reach
            dx, dy = (g.ex1 - g.ex0)[e[k]], (g.ey1 - g.ey0)[e[k]]
            off_x = (left[at[k]] + i + 1) * s[k] - g.ex0[e[k]]
            off_y = (low[at[k]] + j + 1) * s[k] - g.ey0[e[k]]
            reach = (np.abs(dx) + np.abs(dy)) * s[k]
            meets = np.abs(dx * off_y - dy * off_x) <= reach * (1 + 1e-9) + 1e-9 * (np.abs(dx * off_y) + np.abs(dy * off_x))
            met[(first[own[k]] + i * high[at[k]] + j)[meets]] = True
        # how often the outline winds around each block's centre: signed edges above it
        c0 = np.maximum(np.ceil(g.exmin[e] / s).astype(np.int64) - 1 - left[at], 0)
        c1 = np.minimum(np.floor(g.exmax[e] / s).astype(np.int64) - 1 - left[at], wide[at] - 1)
        k, i = ranges(c0, np.maximum(c1 - c0 + 1, 0))
        x = (left[at[k]] + i + 1) * s[k]
        spans = (g.ex0[e[k]] <= x) != (g.ex1[e[k]] <= x)
        k, i, x = k[spans], i[spans], x[spans]
        y = line_at(g.ex0[e[k]], g.ey0[e[k]], g.ex1[e[k]], g.ey1[e[k]], x)
        j = np.minimum(np.ceil(y / s[k]).astype(np.int64) - 2 - low[at[k]], high[at[k]] - 1)
        below = j >= 0
        k, i, j = k[below], i[below], j[below]
        steps = np.bincount(first[own[k]] + i * high[at[k]] + j, weights=g.ew[e[k]], minlength=len(job))
        total = np.cumsum(steps)
        top = first[job - part.start] + (column + 1) * high[job] - 1
        turns = np.rint(total[top] - total + steps)
        keep = met | (turns != 0)
        out.append((job[keep], (left[job] + column)[keep], (low[job] + row)[keep], (~met & (turns == 1))[keep]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, dtype=np.int64),) * 4


def _covers(margin: int):
    def run(batches):
        for b in batches:
            g = Geoms.from_arrow(b.column("geom")).prepare()
            levels = b.column("_levels")
            count = np.diff(levels.offsets.to_numpy())
            owner = np.repeat(np.arange(b.num_rows), count)
            level = levels.flatten().to_numpy(zero_copy_only=False)
            job, ix, iy, inner = cover(g, owner, level, margin)
            ends = np.r_[0, np.cumsum(np.bincount(owner[job], minlength=b.num_rows))].astype(np.int32)
            cells = pa.StructArray.from_arrays(
                [pa.array(level[job], pa.int32()), pa.array(ix), pa.array(iy), pa.array(inner.astype(bool))],
                fields=[pa.field(n, t) for n, t in (("m", pa.int32()), ("ix", pa.int64()), ("iy", pa.int64()), ("inner", pa.bool_()))])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(pa.array(ends), cells)],
                                             names=[*b.schema.names, "_cells"])
    return run


def outline_facts(outlines: DataFrame, objects: DataFrame, by: Sequence[str] = ("case_id",),
                  keep: Sequence[str] = ("line_id", "id"), inside_only: bool = False) -> DataFrame:
    """Pairs of an outline (left) and an object (right) with the facts of ``relate_pairs``.

    Every pair that shares a point is among them once; with ``inside_only`` every
    pair whose object lies within the outline.  Both sides are parsed objects.
    """
    by, margin = list(by), 0 if inside_only else 1
    stats = grid_statistics(outlines, objects, by)
    own = F.greatest("log2cs", size_class(""))

    def cells_of(size):
        return F.greatest(F.col("log2cs"), size - FINENESS)

    larger = F.filter("right_levels", lambda m: (m > F.col("_fine")) & ((m <= F.col("_own")) | F.lit(not inside_only)))
    env = ["xmin", "ymin", "xmax", "ymax"]
    keys = list(dict.fromkeys([*by, *keep, *env, "area"]))
    left = (outlines.join(stats, by).withColumn("_own", own).withColumn("_fine", cells_of(F.col("_own")))
            .select(*keys, "geom", "edges", "edge_reach", "_fine", F.array_union(F.array("_fine"), larger).alias("_levels")))
    left = left.mapInArrow(_covers(margin), add_fields(left.schema, [T.StructField("_cells", CELLS)]))
    left = left.select(*[F.col(c).alias(f"l_{c}") for c in keys], "geom", "edges", "edge_reach", "_fine",
                       F.explode("_cells").alias("c"))
    # a border cell carries the edges that objects of its block can have above, below or beside them
    size = F.pow(F.lit(2.0), F.col("c.m"))
    start = F.col("c.ix") * size
    i0 = edge_search(F.col("edges"), start - F.col("edge_reach"), False)
    i1 = edge_search(F.col("edges"), start + size * 2, True)
    border = ~F.col("c.inner")
    left = left.select(*[f"l_{c}" for c in keys], "c.*", "_fine", "edge_reach",
                       F.when(border & F.col("edges").isNull(), F.col("geom")).alias("l_geom"),
                       F.when(border & F.col("edges").isNotNull(),
                              F.slice("edges", i0 + 1, F.greatest(i1 - i0, F.lit(0)))).alias("l_edges"))

    finer = F.filter(F.array_distinct(F.transform("left_levels", cells_of)), lambda m: m > F.col("_own"))
    right = (objects.join(stats, by).withColumn("_own", own)
             .withColumn("m", F.explode(F.array_union(F.array("_own"), finer))))
    cell = F.pow(F.lit(2.0), F.col("m"))
    right = right.select(*[F.col(c).alias(f"r_{c}") for c in keys], F.col("geom").alias("r_geom"), "m", "_own",
                         F.floor(F.col("xmin") / cell).alias("ix"), F.floor(F.col("ymin") / cell).alias("iy"))

    a, b = left.alias("a"), right.alias("b")
    same = [F.col(f"l_{c}") == F.col(f"r_{c}") for c in by] + [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("m", "ix", "iy")]
    near = F.col("a.m") == F.greatest("a._fine", "b._own")
    for low, high in (("xmin", "xmax"), ("ymin", "ymax")):
        near &= ((F.col(f"l_{low}") <= F.col(f"r_{low}")) & (F.col(f"r_{high}") <= F.col(f"l_{high}")) if inside_only
                 else (F.col(f"l_{low}") <= F.col(f"r_{high}")) & (F.col(f"r_{low}") <= F.col(f"l_{high}")))
    for c in same:
        near &= c
    cut = trim(F.lit("POLYGON"), F.col("l_edges"), F.col("edge_reach"), F.col("r_xmin"), F.col("r_xmax")).cast(GEOM)
    pairs = a.join(b, near).select(
        *[F.col(f"l_{c}").alias(c) for c in by],
        *[F.col(f"{p}_{c}").alias(f"{side}_{c}") for p, side in (("l", "left"), ("r", "right")) for c in keep],
        F.when(F.col("l_edges").isNull(), F.col("l_geom")).otherwise(cut).alias("l_geom"),
        F.when(~F.col("inner"), F.col("r_geom")).alias("r_geom"), "l_area", "r_area",
        F.when(F.col("inner"), F.least(F.array_max("r_geom.rcode"), F.lit(2))).alias("_inner_dim"))
    return relate_pairs(pairs)


def contained(outlines: DataFrame, objects: DataFrame, by: Sequence[str] = ("case_id",),
              keep: Sequence[str] = ("line_id", "id")) -> DataFrame:
    """Pairs of an outline (left) and an object (right) that it contains, with their areas."""
    facts = outline_facts(outlines, objects, by, keep, inside_only=True).where(predicate_column("contains"))
    return facts.select(*by, *[f"{side}_{c}" for side in ("left", "right") for c in keep],
                        "left_area", "right_area", "intersection_area")
