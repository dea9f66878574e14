"""Pair scores and per-tile heatmaps."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.functions.geometry import Geoms
from tilewise.functions.union import union_areas
from tilewise.operators.tiling import heatmap_tiles, tag_boxes

METRICS = ("jaccard", "dice", "tile_dice")
PART_POINTS = 1 << 18


def check_metric(metric: str) -> str:
    m = metric.strip().lower()
    if m not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return m


def pair_scores(pairs: DataFrame) -> DataFrame:
    """Add union area, Jaccard and (true) Dice to pairs with the three areas.

    Scores are NULL when undefined (zero union or zero area sum).
    """
    union = F.col("left_area") + F.col("right_area") - F.col("intersection_area")
    return pairs.select(
        "*", union.alias("union_area"),
        F.try_divide(F.col("intersection_area"), union).alias("jaccard"),
        F.try_divide(2 * F.col("intersection_area"),
                     F.col("left_area") + F.col("right_area")).alias("dice"))


def join_by_tile(pairs: DataFrame, params: DataFrame) -> DataFrame:
    """One row per pair and heatmap tile meeting both envelopes.

    Pairs carry ``left_xmin..left_ymax`` and ``right_xmin..right_ymax``; a
    tile meets both closed envelopes exactly when it meets their overlap.
    """
    ov = pairs.select(
        "*",
        F.greatest("left_xmin", "right_xmin").alias("_oxmin"),
        F.greatest("left_ymin", "right_ymin").alias("_oymin"),
        F.least("left_xmax", "right_xmax").alias("_oxmax"),
        F.least("left_ymax", "right_ymax").alias("_oymax"))
    return tag_boxes(ov, params, prefix="_o").drop("_oxmin", "_oymin", "_oxmax", "_oymax")


def heatmap_mean(tagged: DataFrame, score: str, by: Sequence[str] = ("case_id",)) -> DataFrame:
    """Unweighted mean of a pair score per tile (NULL scores skipped) and the row count."""
    return tagged.groupBy(*by, "tile_id").agg(
        F.avg(score).alias("value"), F.count(F.lit(1)).alias("n_pairs"))


def heatmap_fill(params: DataFrame, values: DataFrame, by: Sequence[str] = ("case_id",)) -> DataFrame:
    """Every tile of every grid with its bounds; 0.0 and 0 pairs where nothing fell."""
    tiles = heatmap_tiles(params)
    extra = [c for c in by if c != "case_id"]
    if extra:
        tiles = tiles.join(params.select(*by).distinct(), "case_id")
    out = tiles.join(values, [*by, "tile_id"], "left")
    return out.select(*by, "tile_id", "xmin", "ymin", "xmax", "ymax",
                      F.coalesce("value", F.lit(0.0)).alias("value"),
                      F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"))


def heatmap_ranked(filled: DataFrame, by: Sequence[str] = ("case_id",)) -> DataFrame:
    """Rank tiles per heatmap by value descending, then tile_id ascending."""
    w = Window.partitionBy(*by).orderBy(F.desc("value"), F.asc("tile_id"))
    return filled.select("*", F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Dice of the unions of each side's objects per tile
# ---------------------------------------------------------------------------

UNION_FIELDS = [
    T.StructField("case_id", T.StringType()),
    T.StructField("tile_id", T.LongType()),
    T.StructField("area_left", T.DoubleType()),
    T.StructField("area_right", T.DoubleType()),
    T.StructField("area_both", T.DoubleType()),
]


def _union_groups(batches):
    """Union areas per (case, tile, cell) group of rows sorted by those keys."""
    keys = ("case_id", "tile_id", "_cx", "_cy")
    pending = None
    for b in batches:
        tbl = pa.Table.from_batches([b]) if pending is None else pa.concat_tables(
            [pending, pa.Table.from_batches([b])])
        n = tbl.num_rows
        if n == 0:
            continue
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for k in keys:
            col = tbl.column(k).combine_chunks()
            change[1:] |= np.asarray(pc.not_equal(col.slice(1), col.slice(0, n - 1)).fill_null(True))
        starts = np.nonzero(change)[0]
        done = tbl.slice(0, int(starts[-1]))
        pending = tbl.slice(int(starts[-1]))
        if done.num_rows:
            for part, firsts in _small_parts(done, starts[:-1]):
                yield _union_rows(part, firsts)
    if pending is not None and pending.num_rows:
        yield _union_rows(pending, np.array([0]))


def _small_parts(tbl: pa.Table, starts: np.ndarray):
    """Whole groups in parts of about ``PART_POINTS`` points, so that few large outlines are unpacked at once."""
    points = pc.list_value_length(pc.struct_field(tbl.column("geom").combine_chunks(), "xs")).fill_null(0)
    part = np.r_[0, np.cumsum(points.to_numpy(zero_copy_only=False), dtype=np.int64)][starts] // PART_POINTS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(starts)]
    edges = np.r_[starts, tbl.num_rows]
    for s, e in zip(cuts[:-1], cuts[1:]):
        yield tbl.slice(int(edges[s]), int(edges[e] - edges[s])), starts[s:e] - starts[s]


def _union_rows(tbl: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
    g = Geoms.from_arrow(tbl.column("geom").combine_chunks()).prepare()
    left = np.asarray(pc.equal(tbl.column("side"), "left").combine_chunks())
    ends = np.r_[starts[1:], tbl.num_rows]
    box = [np.asarray(tbl.column(c).combine_chunks()) for c in ("_bx0", "_by0", "_bx1", "_by1")]
    al, ar, ab = [], [], []
    for s, e in zip(starts, ends):
        es, ee = g.eoff[s], g.eoff[e]
        own = g.e_geom[es:ee]
        is_left = left[own]
        a = union_areas(g.ex0[es:ee], g.ey0[es:ee], g.ex1[es:ee], g.ey1[es:ee], g.ew[es:ee], own,
                        [is_left, ~is_left, np.ones(len(own), dtype=bool)],
                        (box[0][s], box[1][s], box[2][s], box[3][s]))
        al.append(a[0])
        ar.append(a[1])
        ab.append(a[2])
    idx = pa.array(starts)
    return pa.RecordBatch.from_arrays(
        [tbl.column("case_id").take(idx).combine_chunks(), tbl.column("tile_id").take(idx).combine_chunks(),
         pa.array(al, pa.float64()), pa.array(ar, pa.float64()), pa.array(ab, pa.float64())],
        names=[f.name for f in UNION_FIELDS])


def tile_dice(left: DataFrame, right: DataFrame, params: DataFrame, extent: DataFrame,
              per_cell: int = 32) -> DataFrame:
    """Per heatmap tile: Dice of the union of left and right objects reaching it.

    With j = area(L and R) / area(L or R), value = 2j / (1 + j); 0.0 when a
    side has no object in the tile or the union has no area.  The union
    areas are summed over a fine grid of cells per case (sized for about
    ``per_cell`` objects each), so no task ever holds a whole tile of a
    dense slide; identical shapes of one side in a cell are collapsed
    before the shuffle.
    """
    cols = ["case_id", "line_id", "geom", "xmin", "ymin", "xmax", "ymax"]
    both = (left.select(*cols, F.lit("left").alias("side"))
            .unionByName(right.select(*cols, F.lit("right").alias("side"))))
    tagged = tag_boxes(both, params)
    counts = tagged.groupBy("case_id", "tile_id").agg(
        F.count_if(F.col("side") == "left").alias("n_left"),
        F.count_if(F.col("side") == "right").alias("n_right"))
    cell = extent.select(
        F.col("case_id").alias("_ccase"), F.col("xmin").alias("_ox"), F.col("ymin").alias("_oy"),
        F.greatest(F.sqrt(F.lit(float(per_cell)) * F.col("span_x") * F.col("span_y")
                          / F.col("n_objects")), F.col("span_x") / 1e6, F.col("span_y") / 1e6,
                   F.lit(1e-9)).alias("_g"))
    t = tagged.join(cell, tagged["case_id"] == cell["_ccase"])
    t = (t.withColumn("_cx", F.explode(F.sequence(F.floor((F.col("xmin") - F.col("_ox")) / F.col("_g")),
                                                  F.floor((F.col("xmax") - F.col("_ox")) / F.col("_g")))))
         .withColumn("_cy", F.explode(F.sequence(F.floor((F.col("ymin") - F.col("_oy")) / F.col("_g")),
                                                 F.floor((F.col("ymax") - F.col("_oy")) / F.col("_g"))))))
    t = t.select("case_id", "tile_id", "_cx", "_cy", "side", "geom",
                 (F.col("_ox") + F.col("_cx") * F.col("_g")).alias("_bx0"),
                 (F.col("_oy") + F.col("_cy") * F.col("_g")).alias("_by0"),
                 (F.col("_ox") + (F.col("_cx") + 1) * F.col("_g")).alias("_bx1"),
                 (F.col("_oy") + (F.col("_cy") + 1) * F.col("_g")).alias("_by1"))
    t = t.withColumn("_h", F.xxhash64("geom")).dropDuplicates(
        ["case_id", "tile_id", "_cx", "_cy", "side", "_h"])
    t = (t.repartition("case_id", "tile_id", "_cx", "_cy")
         .sortWithinPartitions("case_id", "tile_id", "_cx", "_cy"))
    areas = (t.mapInArrow(_union_groups, T.StructType(UNION_FIELDS))
             .groupBy("case_id", "tile_id")
             .agg(F.sum("area_left").alias("al"), F.sum("area_right").alias("ar"),
                  F.sum("area_both").alias("ab")))
    j = F.try_divide(F.col("al") + F.col("ar") - F.col("ab"), F.col("ab"))
    value = F.when((F.col("n_left") > 0) & (F.col("n_right") > 0) & (F.col("ab") > 0),
                   2 * j / (1 + j)).otherwise(F.lit(0.0))
    tiles = heatmap_tiles(params).select("case_id", "tile_id")
    out = tiles.join(counts, ["case_id", "tile_id"], "left").join(areas, ["case_id", "tile_id"], "left")
    return out.select("case_id", "tile_id", F.coalesce(value, F.lit(0.0)).alias("value"),
                      F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
                      F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"))
