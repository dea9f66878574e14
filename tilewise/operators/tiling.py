"""Tile grids over case extents and the tagging of objects with tiles.

Grids are tiny per case (about ``n * n`` tiles), so they are built with
column expressions on the one-row-per-case extent table; objects find
their tiles with per-row arithmetic and ``explode``, never by joining
every object with every tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _origins(lo: str, hi: str, step: str) -> Column:
    """Tile origins along one axis of the heatmap grid.

    o0 = trunc(lo); o(k+1) = trunc(o(k) + step), kept while o(k) <= ceil(hi).
    """
    return F.expr(
        f"filter(aggregate(sequence(1, cast(floor((ceil({hi}) - cast(cast({lo} as bigint) as double))"
        f" / floor({step})) as int) + 2), array(cast(cast({lo} as bigint) as double)),"
        f" (acc, i) -> concat(acc, array(cast(cast(element_at(acc, -1) + {step} as bigint) as double)))),"
        f" o -> o <= ceil({hi}))")


def heatmap_grid_params(extent: DataFrame, n: int = 32, skip_small: bool = False) -> DataFrame:
    """Per case: steps and tile origins of the ``n`` by ``n`` heatmap grid.

    The step is span / (n - 1) per axis and origins advance by whole pixels
    from trunc(min), so neighbouring tiles may overlap by the fraction of
    the step.  A case whose step is below 1 has no grid: it fails the job, or
    with ``skip_small`` is left out so that the other cases go on.
    """
    if n is None or int(n) < 2:
        raise ValueError("the heatmap grid needs n >= 2")
    n = int(n)
    sx = F.col("span_x") / F.lit(n - 1)
    sy = F.col("span_y") / F.lit(n - 1)
    checked = extent.select("case_id", "xmin", "ymin", "xmax", "ymax",
                            sx.alias("_sx"), sy.alias("_sy"))
    ok = (F.col("_sx") >= 1) & (F.col("_sy") >= 1)
    if skip_small:
        # null where too small, since the filter may run after the divisions by the step
        sx, sy = F.when(ok, F.col("_sx")), F.when(ok, F.col("_sy"))
        checked = checked.where(ok)
    else:
        # the steps themselves carry the check, so it cannot be pruned away
        error = F.raise_error(F.concat(F.lit("heatmap step below 1 pixel for case "), F.col("case_id")))
        sx, sy = (F.when(ok, F.col(c)).otherwise(error.cast("double")) for c in ("_sx", "_sy"))
    checked = checked.select("case_id", "xmin", "ymin", "xmax", "ymax", sx.alias("sx"), sy.alias("sy"))
    return checked.select(
        "case_id", "sx", "sy",
        _origins("xmin", "xmax", "sx").alias("ox"),
        _origins("ymin", "ymax", "sy").alias("oy"),
    ).select("*", F.size("ox").alias("nx"), F.size("oy").alias("ny"))


def too_small_for_grid(extent: DataFrame, n: int) -> DataFrame:
    """The rows of ``extent`` whose step in an ``n`` by ``n`` heatmap grid is below one pixel."""
    return extent.where(F.least("span_x", "span_y") < n - 1)


def heatmap_tiles(params: DataFrame) -> DataFrame:
    """One row per tile: ``case_id, tile_id, xmin, ymin, xmax, ymax``.

    tile_id counts from 1 with x origins outer and y origins inner.
    """
    return (params
            .select("case_id", "sx", "sy", "ny", F.posexplode("ox").alias("ix", "tx"), "oy")
            .select("case_id", "sx", "sy", "ny", "ix", "tx", F.posexplode("oy").alias("iy", "ty"))
            .select("case_id",
                    (F.col("ix") * F.col("ny") + F.col("iy") + 1).cast("long").alias("tile_id"),
                    F.col("tx").alias("xmin"), F.col("ty").alias("ymin"),
                    (F.col("tx") + F.col("sx")).alias("xmax"),
                    (F.col("ty") + F.col("sy")).alias("ymax")))


def tag_boxes(boxes: DataFrame, params: DataFrame, prefix: str = "") -> DataFrame:
    """Every heatmap tile whose closed bounds meet each row's box.

    ``boxes`` carries ``case_id`` and the box columns ``{prefix}xmin`` etc.
    Adds ``tile_id``.  The per-case grid parameters are joined on
    ``case_id`` (a small table that adaptive execution broadcasts when its
    measured size allows) and the few origins that may match are found by
    arithmetic, then checked.
    """
    p = prefix
    g = params.select(F.col("case_id").alias("_gcase"), F.col("sx").alias("_sx"),
                      F.col("sy").alias("_sy"), F.col("ox").alias("_ox"),
                      F.col("oy").alias("_oy"), F.col("ny").alias("_ny"))
    j = boxes.join(g, boxes["case_id"] == g["_gcase"], "inner")

    def near(axis: str) -> Column:
        # from one origin to the next it is the step, rounded down or up
        step, start = F.col(f"_s{axis}"), F.element_at(f"_o{axis}", 1)
        first = F.floor((F.col(f"{p}{axis}min") - step - start) / F.ceil(step))
        last = F.floor((F.col(f"{p}{axis}max") - start) / F.floor(step))
        first, last = (F.greatest(F.least(k, F.size(f"_o{axis}") - 1), F.lit(0)).cast("int") for k in (first, last))
        return F.explode(F.sequence(first, F.greatest(first, last)))

    def meets(axis: str) -> Column:
        origin = F.element_at(f"_o{axis}", F.col(f"_i{axis}") + 1)
        return (origin <= F.col(f"{p}{axis}max")) & (origin + F.col(f"_s{axis}") >= F.col(f"{p}{axis}min"))

    out = (j.withColumn("_ix", near("x")).where(meets("x"))
           .withColumn("_iy", near("y")).where(meets("y"))
           .withColumn("tile_id", (F.col("_ix") * F.col("_ny") + F.col("_iy") + 1).cast("long")))
    return out.drop("_gcase", "_sx", "_sy", "_ox", "_oy", "_ny", "_ix", "_iy")


def exact_grid_tiles(extent: DataFrame, n: int) -> DataFrame:
    """``case_id`` and bounds of ``n`` by ``n`` tiles with steps of span / (n - 1), of any size.

    An axis without span has one tile.
    """
    if n is None or int(n) < 2:
        raise ValueError("the grid needs n >= 2")

    def place(axis: str) -> Column:
        span = F.col(f"span_{axis}")
        return F.explode(F.sequence(F.lit(0), F.when(span > 0, int(n) - 1).otherwise(0)))

    cells = extent.withColumn("i", place("x")).withColumn("j", place("y"))
    return cells.select("case_id", *[
        (F.col(f"{axis}min") + (F.col(k) + step) * F.col(f"span_{axis}") / (int(n) - 1)).alias(f"{axis}{end}")
        for step, end in ((0, "min"), (1, "max")) for axis, k in (("x", "i"), ("y", "j"))])


def fixed_grid_shape(extent: DataFrame, size: int = 512) -> DataFrame:
    """Per case: origin, spans and the tile counts ``nx``, ``ny`` of the join grid.

    With r = n_objects / size, the longer axis (x on a tie) gets
    max(ceil(sqrt(r * long / short)), 1) splits and the other
    max(ceil(r / that), 1); a zero span gives its axis one split.
    """
    if size is None or int(size) < 1:
        raise ValueError("size must be >= 1")
    r = F.col("n_objects") / F.lit(float(size))
    sx, sy = F.col("span_x"), F.col("span_y")
    one = F.lit(1)
    ny_tall = F.greatest(F.ceil(F.sqrt(r * sy / sx)), one)
    nx_wide = F.greatest(F.ceil(F.sqrt(r * sx / sy)), one)
    nx = (F.when(sx == 0, one)
          .when(sy == 0, F.greatest(F.ceil(r), one))
          .when(sy > sx, F.greatest(F.ceil(r / ny_tall), one))
          .otherwise(nx_wide))
    ny = (F.when(sx == 0, F.greatest(F.ceil(r), one))
          .when(sy == 0, one)
          .when(sy > sx, ny_tall)
          .otherwise(F.greatest(F.ceil(r / nx_wide), one)))
    return extent.select("case_id", "xmin", "ymin", "span_x", "span_y",
                         nx.cast("int").alias("nx"), ny.cast("int").alias("ny"))


def _fixed_bounds(i: Column, j: Column, prefix: str = "") -> list[Column]:
    p = prefix
    return [
        (F.col(f"{p}xmin") + i * F.col(f"{p}span_x") / F.col(f"{p}nx")).alias("xmin"),
        (F.col(f"{p}ymin") + j * F.col(f"{p}span_y") / F.col(f"{p}ny")).alias("ymin"),
        (F.col(f"{p}xmin") + (i + 1) * F.col(f"{p}span_x") / F.col(f"{p}nx")).alias("xmax"),
        (F.col(f"{p}ymin") + (j + 1) * F.col(f"{p}span_y") / F.col(f"{p}ny")).alias("ymax"),
    ]


def fixed_grid_tiles(extent: DataFrame, size: int = 512) -> DataFrame:
    """One row per tile (i, j) of the fixed grid; tile_id = i * ny + j + 1."""
    g = fixed_grid_shape(extent, size)
    t = (g.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("nx") - 1)))
         .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("ny") - 1))))
    return t.select("case_id",
                    (F.col("i") * F.col("ny") + F.col("j") + 1).cast("long").alias("tile_id"),
                    *_fixed_bounds(F.col("i"), F.col("j")))


def tag_boxes_fixed(boxes: DataFrame, shape: DataFrame, prefix: str = "") -> DataFrame:
    """Tiles of the fixed grid whose closed bounds meet each row's box.

    Index ranges come from arithmetic on the per-case grid, widened by one
    each way, then checked against the exact tile bounds.
    """
    p = prefix
    g = shape.select(*[F.col(c).alias(f"_g{c}") for c in shape.columns])
    j = boxes.join(g, boxes["case_id"] == g["_gcase_id"], "inner")

    def rng(lo, hi, origin, span, count):
        width = F.col(span) / F.col(count)
        a = F.when(width > 0, F.floor((F.col(f"{p}{lo}") - F.col(origin)) / width) - 1).otherwise(0)
        b = F.when(width > 0, F.floor((F.col(f"{p}{hi}") - F.col(origin)) / width) + 1).otherwise(0)
        return F.sequence(F.greatest(a, F.lit(0)).cast("int"),
                          F.least(b, F.col(count) - 1).cast("int"))

    out = (j.withColumn("_i", F.explode(rng("xmin", "xmax", "_gxmin", "_gspan_x", "_gnx")))
           .withColumn("_j", F.explode(rng("ymin", "ymax", "_gymin", "_gspan_y", "_gny"))))
    b = _fixed_bounds(F.col("_i"), F.col("_j"), "_g")
    out = out.where((b[0] <= F.col(f"{p}xmax")) & (b[2] >= F.col(f"{p}xmin"))
                    & (b[1] <= F.col(f"{p}ymax")) & (b[3] >= F.col(f"{p}ymin")))
    out = out.withColumn("tile_id", (F.col("_i") * F.col("_gny") + F.col("_j") + 1).cast("long"))
    return out.drop(*g.columns, "_i", "_j")


def assign_tiles(left: DataFrame, right: DataFrame, params: DataFrame) -> DataFrame:
    """Each object of both sides with every heatmap tile its envelope meets."""
    both = (left.select("case_id", F.lit("left").alias("side"), "line_id", "xmin", "ymin", "xmax", "ymax")
            .unionByName(right.select("case_id", F.lit("right").alias("side"), "line_id",
                                      "xmin", "ymin", "xmax", "ymax")))
    return tag_boxes(both, params).select("case_id", "side", "line_id", "tile_id")


def tile_occupancy(tagged: DataFrame, params: DataFrame) -> DataFrame:
    """Per case: tiles, object-tile rows per side, occupied tiles, tiles with both."""
    per_tile = tagged.groupBy("case_id", "tile_id").agg(
        F.count_if(F.col("side") == "left").alias("l"),
        F.count_if(F.col("side") == "right").alias("r"))
    per_case = per_tile.groupBy("case_id").agg(
        F.sum("l").alias("n_left"), F.sum("r").alias("n_right"),
        F.count(F.lit(1)).alias("n_occupied"),
        F.count_if((F.col("l") > 0) & (F.col("r") > 0)).alias("n_both"))
    grid = params.select("case_id", (F.col("nx") * F.col("ny")).cast("long").alias("n_tiles"))
    return (grid.join(per_case, "case_id", "left")
            .select("case_id", "n_tiles",
                    F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
                    F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"),
                    F.coalesce("n_occupied", F.lit(0)).cast("long").alias("n_occupied"),
                    F.coalesce("n_both", F.lit(0)).cast("long").alias("n_both")))
