"""Adaptive tiles for skewed data: strips, sort-tile-recursive, quad tree,
binary space partition and Hilbert runs over envelope centres.

Exact cuts need exact ranks.  :func:`rank_within` ranks rows inside groups
with one range-partitioned sort: a group as large as a whole slide is
spread over many partitions, each partition numbers its rows in sorted
order, and a small per-partition count table turns those numbers into
ranks.  No task ever holds a whole group.  The approximate variants cut
histograms, which are counted map-side and stay tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewise.session import materialize


def centres(objects: DataFrame) -> DataFrame:
    """``case_id, line_id, cx, cy`` and the object envelope."""
    return objects.select("case_id", "line_id", "xmin", "ymin", "xmax", "ymax",
                          ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"),
                          ((F.col("ymin") + F.col("ymax")) / 2).alias("cy"))


def rank_within(df: DataFrame, groups: list[str], order: list[str], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order`` (a distributed sort)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (df.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = materialize(s, "ranks")
    first = s.groupBy("_pid", *groups).agg(F.min("_mid").alias("_m0"), F.count(F.lit(1)).alias("_n"))
    # one row per (partition, group): a window over partitions of a group is small
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = s.join(first, ["_pid", *groups])
    return out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long")) \
        .drop("_pid", "_mid", "_m0", "_n", "_off")


def _case_extent(objs: DataFrame) -> DataFrame:
    return objs.groupBy("case_id").agg(
        F.min("xmin").alias("exmin"), F.min("ymin").alias("eymin"),
        F.max("xmax").alias("exmax"), F.max("ymax").alias("eymax"),
        F.count(F.lit(1)).alias("n_case"))


# ---------------------------------------------------------------------------
# exact strips and sort-tile-recursive tiles
# ---------------------------------------------------------------------------

def _strips(c: DataFrame, ext: DataFrame, k: Column, groups: list[str], coord: str, name: str,
            count: str) -> DataFrame:
    """Cut each group into ``k`` equal-count runs along ``coord``; adds ``name``."""
    r = rank_within(c, groups, [coord, "line_id"], "_r")
    r = r.join(ext, groups)
    return r.withColumn(name, ((F.col("_r") * k + F.col(count) - 1) / F.col(count)).cast("long").cast("int"))


def _run_bounds(runs: DataFrame, groups: list[str], idx: str, coord: str, lo: str, hi: str) -> DataFrame:
    """Per run: count, and bounds from the first coordinate of this run to the next."""
    agg = runs.groupBy(*groups, idx).agg(F.count(F.lit(1)).alias("n_objects"),
                                         F.min_by(coord, "_r").alias("_first"),
                                         F.first(lo).alias("_lo"), F.first(hi).alias("_hi"))
    nxt = agg.select(*groups, (F.col(idx) - 1).alias(idx), F.col("_first").alias("_next"))
    out = agg.join(nxt, [*groups, idx], "left")
    return out.select(*groups, idx, "n_objects",
                      F.when(F.col(idx) == 1, F.col("_lo")).otherwise(F.col("_first")).alias("_b0"),
                      F.coalesce(F.col("_next"), F.col("_hi")).alias("_b1"))


def tiles_strip(objects: DataFrame, size: int = 512) -> DataFrame:
    """Equal-count vertical strips per case, cut at exact ranks of (cx, line_id)."""
    c = centres(objects)
    ext = _case_extent(objects).withColumn("_k", F.ceil(F.col("n_case") / F.lit(size)))
    s = _strips(c, ext, F.col("_k"), ["case_id"], "cx", "strip", "n_case")
    b = _run_bounds(s, ["case_id"], "strip", "cx", "exmin", "exmax")
    return (b.join(ext, "case_id")
            .select("case_id", F.col("strip").cast("long").alias("tile_id"),
                    F.col("_b0").alias("xmin"), F.col("eymin").alias("ymin"),
                    F.col("_b1").alias("xmax"), F.col("eymax").alias("ymax"),
                    F.col("n_objects").cast("long")))


def tiles_str(objects: DataFrame, size: int = 512) -> DataFrame:
    """Sort-tile-recursive tiles: exact equal-count x strips, then y runs in each."""
    c = centres(objects)
    ext = _case_extent(objects).withColumn(
        "_k", F.ceil(F.sqrt(F.ceil(F.col("n_case") / F.lit(size)).cast("double"))))
    s = _strips(c, ext, F.col("_k"), ["case_id"], "cx", "strip", "n_case")
    sb = _run_bounds(s, ["case_id"], "strip", "cx", "exmin", "exmax")
    m = s.groupBy("case_id", "strip").agg(F.count(F.lit(1)).alias("m"))
    m = m.withColumn("_runs", F.ceil(F.col("m") / F.lit(size)))
    inner = s.select("case_id", "strip", "line_id", "cx", "cy", "eymin", "eymax")
    runs = _strips(inner, m.join(ext.select("case_id", "eymin", "eymax"), "case_id")
                   .drop("eymin", "eymax"),
                   F.col("_runs"), ["case_id", "strip"], "cy", "run", "m")
    rb = _run_bounds(runs, ["case_id", "strip"], "run", "cy", "eymin", "eymax")
    return (rb.join(sb.select("case_id", "strip", F.col("_b0").alias("xmin"), F.col("_b1").alias("xmax")),
                    ["case_id", "strip"])
            .select("case_id", F.col("strip").cast("int"), F.col("run").cast("int"),
                    "xmin", F.col("_b0").alias("ymin"), "xmax", F.col("_b1").alias("ymax"),
                    F.col("n_objects").cast("long")))


# ---------------------------------------------------------------------------
# approximate strips (histograms)
# ---------------------------------------------------------------------------

# Bins for each run that a group is cut into, finer bins for one that is too full,
# and bins that are summed up together.
BINS_PER_RUN, FINER, BLOCK_BINS = 64, 4096, 1024


def _position(cuts: str, value: Column, steps: int = 32) -> Column:
    """Number of cuts <= value in a sorted array (binary search in ``steps`` halvings)."""
    init = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(cuts, mid + 1) <= value
        done = acc["lo"] >= acc["hi"]
        return F.struct(F.when(done, acc["lo"]).when(go_right, mid + 1).otherwise(acc["lo"]).alias("lo"),
                        F.when(done, acc["hi"]).when(go_right, acc["hi"]).otherwise(mid).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def _histogram(c: DataFrame, groups: list[str], coord: str, sizes: DataFrame) -> DataFrame:
    """Bins (``block``, ``n``, ``low``) of each group, none with more than a small part of a run.

    ``sizes`` has the group's count ``_cnt`` and number of runs ``_k``.  A bin that is too
    full is counted again in finer ones, unless all its values are equal; only
    rows of such bins are read again.
    """
    ends = c.groupBy(*groups).agg(F.min(coord).alias("_a"), F.max(coord).alias("_z"))
    width = (F.col("_z") - F.col("_a")) / (F.col("_k") * F.lit(BINS_PER_RUN))
    points = c.select(*groups, F.col(coord).alias("_v")).join(ends.join(sizes, groups), groups)
    points = points.select(*groups, "_v", F.greatest(F.col("_cnt") / F.col("_k") / 16, F.lit(1)).alias("_most"),
                           F.lit(0.0).alias("_in"),
                           F.when(width > 0, F.floor((F.col("_v") - F.col("_a")) / width)).otherwise(0).alias("_bin"))
    points = points.withColumn("block", F.floor(F.col("_bin") / BLOCK_BINS))
    keys, out = [*groups, "block", "_in", "_bin"], None
    while True:  # ends: every pass reads smaller ranges, down to single values
        bins = materialize(points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("low"),
                                                     F.max("_v").alias("high"), F.first("_most").alias("_most")), "bins")
        full = (F.col("n") > F.col("_most")) & (F.col("low") < F.col("high"))
        fine = bins.where(~full).select(*groups, "block", "n", "low")
        out = fine if out is None else out.unionByName(fine)
        if bins.where(full).isEmpty():
            return out
        points = points.join(bins.where(full).select(*keys, "low", "high"), keys)
        step = (F.col("high") - F.col("low")) / FINER
        # the highest value gets a bin of its own, so that a range always splits
        inner = F.when(F.col("_v") == F.col("high"), FINER + 1).otherwise(F.floor((F.col("_v") - F.col("low")) / step))
        points = points.select(*groups, "_v", "_most", F.col("low").alias("_in"), inner.alias("_bin"), "block")


def _equal_runs(c: DataFrame, groups: list[str], coord: str, k: Column, name: str) -> DataFrame:
    """Cut each group into ``k`` runs of about equal count along ``coord``.

    One row per run with ``n_objects`` and ``_from``, its lowest value, or the next
    run's if it is empty.  The cuts stay rows of a table, however many there are.
    """
    sizes = c.groupBy(*groups).agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_k", k)
    sizes = materialize(sizes, "run-sizes")
    bins = _histogram(c, groups, coord, sizes)
    blocks = bins.groupBy(*groups, "block").agg(F.sum("n").alias("_b"))
    over = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*groups, "block", F.coalesce(F.sum("_b").over(over), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "block").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bins.withColumn("_within", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(blocks, [*groups, "block"])
    middle = F.col("_before") + F.col("_within") + F.col("n") / 2
    ranked = ranked.join(sizes, groups).withColumn(
        name, F.least(F.floor(middle * F.col("_k") / F.col("_cnt")) + 1, F.col("_k")).cast("int"))
    runs = ranked.groupBy(*groups, name).agg(F.sum("n").alias("n_objects"), F.min("low").alias("_from"))
    every = sizes.select(*groups, "_k", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias(name))
    later = Window.partitionBy(*groups).orderBy(name).rowsBetween(0, Window.unboundedFollowing)
    return every.join(runs, [*groups, name], "left").select(
        *groups, name, "_k", F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
        F.min("_from").over(later).alias("_from"))


def _between(runs: DataFrame, groups: list[str], name: str, low: str, high: str) -> DataFrame:
    """Bounds ``_b0`` and ``_b1`` of each run: from its first value to the next run's, and the extent's at the ends."""
    after = F.lead("_from").over(Window.partitionBy(*groups).orderBy(name))
    return (runs.withColumn("_b1", F.coalesce(after, F.col(high)))
            .withColumn("_b0", F.when(F.col(name) == 1, F.col(low)).otherwise(F.coalesce("_from", F.col(high)))))


def tiles_strip_approx(objects: DataFrame, size: int = 512) -> DataFrame:
    """Approximately equal-count strips per case from histograms of cx."""
    runs = _equal_runs(centres(objects), ["case_id"], "cx", F.ceil(F.col("_cnt") / F.lit(size)).cast("int"), "strip")
    out = _between(runs.join(_case_extent(objects), "case_id"), ["case_id"], "strip", "exmin", "exmax")
    return out.select("case_id", F.col("strip").cast("long").alias("tile_id"), F.col("_b0").alias("xmin"),
                      F.col("eymin").alias("ymin"), F.col("_b1").alias("xmax"), F.col("eymax").alias("ymax"), "n_objects")


def tiles_str_approx(objects: DataFrame, size: int = 512) -> DataFrame:
    """Sort-tile-recursive tiles from histograms (x strips, then y runs).

    The strips of a case are few, the root of its tiles, so their cuts travel as an array.
    """
    c, ext = centres(objects), _case_extent(objects)
    k = F.ceil(F.sqrt(F.ceil(F.col("_cnt") / F.lit(size)).cast("double"))).cast("int")
    strips = _between(_equal_runs(c, ["case_id"], "cx", k, "strip").join(ext, "case_id"), ["case_id"], "strip", "exmin", "exmax")
    strips = materialize(strips.select("case_id", "strip", F.col("_b0").alias("xmin"), F.col("_b1").alias("xmax")), "strips")
    cuts = strips.groupBy("case_id").agg(F.sort_array(F.collect_list(F.when(F.col("strip") > 1, F.col("xmin")))).alias("_cuts"))
    tagged = c.join(cuts, "case_id").withColumn("strip", _position("_cuts", F.col("cx")) + 1).drop("_cuts")
    keys = ["case_id", "strip"]
    runs = _equal_runs(tagged, keys, "cy", F.ceil(F.col("_cnt") / F.lit(size)).cast("int"), "run")
    out = _between(runs.join(ext, "case_id"), keys, "run", "eymin", "eymax").join(strips, keys)
    return out.select("case_id", "strip", F.col("run").cast("int"), "xmin", F.col("_b0").alias("ymin"),
                      "xmax", F.col("_b1").alias("ymax"), "n_objects")


# ---------------------------------------------------------------------------
# quad tree
# ---------------------------------------------------------------------------

def _halvings(value: Column, low: Column, high: Column, depth: int) -> Column:
    """Cell number of ``value`` after halving the range ``depth`` times.

    Values are compared with the split lines themselves: one on a line goes to
    the upper half.
    """
    def halve(state, _):
        middle = (state["low"] + state["high"]) / 2
        upper = (value >= middle) & (state["high"] > state["low"])
        return F.struct(F.when(upper, middle).otherwise(state["low"]).alias("low"),
                        F.when(upper, state["high"]).otherwise(middle).alias("high"),
                        (state["cell"] * 2 + upper.cast("bigint")).alias("cell"))

    start = F.struct(low.alias("low"), high.alias("high"), F.lit(0).cast("bigint").alias("cell"))
    return F.aggregate(F.array(*[F.lit(0)] * depth), start, halve)["cell"]


def tiles_quad_tree(objects: DataFrame, size: int = 512, max_depth: int = 8) -> DataFrame:
    """Leaves of a quad tree per case: split tiles above ``size`` centres into
    quadrants, down to ``max_depth``; empty leaves included."""
    D = int(max_depth)
    c = centres(objects)
    ext = _case_extent(objects)
    cell = c.join(ext, "case_id").select(
        "case_id", _halvings(F.col("cx"), F.col("exmin"), F.col("exmax"), D).alias("qx"),
        _halvings(F.col("cy"), F.col("eymin"), F.col("eymax"), D).alias("qy"))
    # objects are counted once, in the deepest cells; all upper tiles are sums of these few counts
    cell = materialize(cell.fillna(0, ["qx", "qy"]).groupBy("case_id", "qx", "qy").agg(F.count(F.lit(1)).alias("n")),
                       "quad-cells")
    up = F.lit(D) - F.col("depth")
    counts = (cell.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(D))))
              .groupBy("case_id", "depth", F.call_function("shiftright", "qx", up).alias("qx"),
                       F.call_function("shiftright", "qy", up).alias("qy")).agg(F.sum("n").alias("n")))
    counts = materialize(counts, "quad-counts")
    split = counts.where((F.col("n") > size) & (F.col("depth") < D))
    kids = split.select("case_id", (F.col("depth") + 1).alias("depth"),
                        F.explode(F.array(*[F.struct((F.col("qx") * 2 + i).alias("qx"),
                                                     (F.col("qy") * 2 + j).alias("qy"))
                                            for i in (0, 1) for j in (0, 1)])).alias("q"))
    kids = kids.select("case_id", "depth", "q.qx", "q.qy").join(
        counts, ["case_id", "depth", "qx", "qy"], "left").fillna(0, ["n"])
    leaves = kids.where(~((F.col("n") > size) & (F.col("depth") < D)))
    root = counts.where((F.col("depth") == 0) & ~((F.col("n") > size) & (F.lit(D) > 0)))
    leaves = leaves.unionByName(root.select("case_id", "depth", "qx", "qy", "n"))
    w = (F.col("exmax") - F.col("exmin")) / F.pow(F.lit(2.0), F.col("depth"))
    h = (F.col("eymax") - F.col("eymin")) / F.pow(F.lit(2.0), F.col("depth"))
    return (leaves.join(ext, "case_id")
            .select("case_id",
                    (F.col("depth").cast("long") * (4 ** (D + 1)) + F.col("qx") * (2 ** D) + F.col("qy"))
                    .cast("long").alias("tile_id"),
                    F.col("depth").cast("int"),
                    (F.col("exmin") + F.col("qx") * w).alias("xmin"),
                    (F.col("eymin") + F.col("qy") * h).alias("ymin"),
                    (F.col("exmin") + (F.col("qx") + 1) * w).alias("xmax"),
                    (F.col("eymin") + (F.col("qy") + 1) * h).alias("ymax"),
                    F.col("n").cast("long").alias("n_objects")))


# ---------------------------------------------------------------------------
# binary space partition
# ---------------------------------------------------------------------------

# A tile with at most this many centres is split to its end by one task.
GATHERED = 1 << 18

_BSP_TILE = ["case_id", "tile", "bx0", "by0", "bx1", "by1"]


def tiles_binary_space(objects: DataFrame, size: int = 512, gathered: int = GATHERED) -> DataFrame:
    """Split every tile with more than ``size`` centres at the median of its
    longer side (x on a tie), until no tile splits.

    The median is the ceil(c/2)-th smallest centre coordinate; the lower child
    takes centres <= m.  A split that would leave a child empty is not made.
    Tiles with more than ``gathered`` centres are split level by level, their medians
    found with :func:`rank_within`.  Each smaller tile is then split to its end at once.
    """
    most = max(size, gathered)
    cur = centres(objects).join(_case_extent(objects), "case_id").select(
        "case_id", "line_id", "cx", "cy", F.lit("r").alias("tile"),
        F.col("exmin").alias("bx0"), F.col("eymin").alias("by0"),
        F.col("exmax").alias("bx1"), F.col("eymax").alias("by1"))
    cur = materialize(cur, "bsp")
    small, whole = [], []
    while True:  # ends: every split leaves both children smaller
        stats = cur.groupBy("case_id", "tile").agg(F.count(F.lit(1)).alias("c"))
        big = materialize(stats.where(F.col("c") > most), "bsp-large")
        if big.isEmpty():
            break
        small.append(cur.join(big, ["case_id", "tile"], "left_anti"))
        work = cur.join(big, ["case_id", "tile"]).withColumn(
            "_axis", F.when((F.col("by1") - F.col("by0")) > (F.col("bx1") - F.col("bx0")), F.lit("y"))
            .otherwise(F.lit("x")))
        work = work.withColumn("_v", F.when(F.col("_axis") == "x", F.col("cx")).otherwise(F.col("cy")))
        ranked = rank_within(work, ["case_id", "tile"], ["_v", "line_id"], "_r")
        med = (ranked.where(F.col("_r") == F.ceil(F.col("c") / 2))
               .select("case_id", "tile", F.col("_v").alias("_m")))
        w = ranked.join(med, ["case_id", "tile"])
        n_low = w.groupBy("case_id", "tile").agg(F.count_if(F.col("_v") <= F.col("_m")).alias("_lo"))
        w = w.join(n_low, ["case_id", "tile"])
        splittable = F.col("_lo") < F.col("c")
        low = F.col("_v") <= F.col("_m")
        isx = F.col("_axis") == "x"
        nxt = materialize(w.select(
            "case_id", "line_id", "cx", "cy",
            F.concat("tile", F.when(~splittable, "!").when(low, "0").otherwise("1")).alias("tile"),
            F.when(splittable & ~low & isx, F.col("_m")).otherwise(F.col("bx0")).alias("bx0"),
            F.when(splittable & ~low & ~isx, F.col("_m")).otherwise(F.col("by0")).alias("by0"),
            F.when(splittable & low & isx, F.col("_m")).otherwise(F.col("bx1")).alias("bx1"),
            F.when(splittable & low & ~isx, F.col("_m")).otherwise(F.col("by1")).alias("by1")), "bsp")
        # a tile that cannot split is finished, however many centres it has
        stuck = F.col("tile").endswith("!")
        whole.append(nxt.where(stuck))
        cur = nxt.where(~stuck)
    for part in small:
        cur = cur.unionByName(part)
    columns = "case_id string, tile string, bx0 double, by0 double, bx1 double, by1 double, n_objects bigint"
    out = cur.select(*_BSP_TILE, "cx", "cy").groupBy("case_id", "tile").applyInArrow(_split_to_end(size), columns)
    for part in whole:
        out = out.unionByName(part.groupBy(*_BSP_TILE).agg(F.count(F.lit(1)).alias("n_objects")))
    return out.select("case_id", F.xxhash64("tile").alias("tile_id"), F.col("bx0").alias("xmin"),
                      F.col("by0").alias("ymin"), F.col("bx1").alias("xmax"), F.col("by1").alias("ymax"), "n_objects")


def _split_to_end(size: int):
    """A function from the centres of one tile to the final tiles in it."""
    def run(table: pa.Table) -> pa.Table:
        case, *first = (table.column(c)[0].as_py() for c in _BSP_TILE)
        x, y = (table.column(c).to_numpy() for c in ("cx", "cy"))
        todo, done = [(*first, x, y)], []
        while todo:
            tile, x0, y0, x1, y1, x, y = todo.pop()
            if len(x) > size:
                tall = y1 - y0 > x1 - x0
                v, middle = (y if tall else x), (len(x) + 1) // 2 - 1
                m = float(np.partition(v, middle)[middle])
                low = v <= m
                if not low.all():
                    lower, upper = ((x0, y0, x1, m), (x0, m, x1, y1)) if tall else ((x0, y0, m, y1), (m, y0, x1, y1))
                    todo += [(f"{tile}0", *lower, x[low], y[low]), (f"{tile}1", *upper, x[~low], y[~low])]
                    continue
                tile += "!"
            done.append((case, tile, x0, y0, x1, y1, len(x)))
        return pa.table(dict(zip([*_BSP_TILE, "n_objects"], map(list, zip(*done)))))
    return run


# ---------------------------------------------------------------------------
# Hilbert runs
# ---------------------------------------------------------------------------

HILBERT_ORDER = 16


def _hilbert_steps() -> str:
    """Four levels of the curve at once, as numbers in text.

    The entry at ``turn * 256 + x * 16 + y`` holds the distance within these levels,
    times 4, plus the turn of the next ones.  A turn says whether the lower bits are
    exchanged (2) and complemented (1).
    """
    out = []
    for key in range(4 * 256):
        swap, flip, d = key >> 9, key >> 8 & 1, 0
        for bit in (3, 2, 1, 0):
            rx, ry = (key >> 4 + bit & 1) ^ flip, (key >> bit & 1) ^ flip
            if swap:
                rx, ry = ry, rx
            d = d * 4 + ((3 * rx) ^ ry)
            if ry == 0:
                swap, flip = 1 - swap, flip ^ rx
        out.append(str(d * 4 + swap * 2 + flip))
    return ",".join(out)


def hilbert_index(x: Column, y: Column, order: int = HILBERT_ORDER) -> Column:
    """Distance along a Hilbert curve of integer cell (x, y), 0 <= x, y < 2**order; ``order`` is a multiple of 4."""
    steps = F.split(F.lit(_hilbert_steps()), ",").cast("array<bigint>")
    turn, d = F.lit(0), F.lit(0).cast("long")
    for shift in range(order - 4, -1, -4):
        here = [F.shiftright(v.cast("long"), shift).bitwiseAND(15) for v in (x, y)]
        step = F.get(steps, (turn * 256 + here[0] * 16 + here[1]).cast("int"))
        d, turn = d * 256 + F.shiftright(step, 2), step.bitwiseAND(3)
    return d


def tiles_hilbert(objects: DataFrame, size: int = 512) -> DataFrame:
    """Equal-count runs of objects along a Hilbert curve over each case's extent;
    each tile is the envelope of its run's objects."""
    n = 2 ** HILBERT_ORDER
    c = centres(objects)
    ext = _case_extent(objects)
    span = F.greatest(F.col("exmax") - F.col("exmin"), F.col("eymax") - F.col("eymin"), F.lit(1e-12))
    gx = F.least(F.floor((F.col("cx") - F.col("exmin")) / span * n), F.lit(n - 1))
    gy = F.least(F.floor((F.col("cy") - F.col("eymin")) / span * n), F.lit(n - 1))
    h = c.join(ext, "case_id").withColumn("h", hilbert_index(gx, gy))
    ranked = rank_within(h, ["case_id"], ["h", "line_id"], "_r")
    k = F.ceil(F.col("n_case") / F.lit(size))
    run = ((F.col("_r") * k + F.col("n_case") - 1) / F.col("n_case")).cast("long")
    return (ranked.withColumn("tile_id", run)
            .groupBy("case_id", "tile_id")
            .agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                 F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
                 F.count(F.lit(1)).alias("n_objects"),
                 F.min("h").alias("h_from"), F.max("h").alias("h_to")))

