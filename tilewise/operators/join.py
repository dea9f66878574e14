"""Spatial joins as equi-joins on grid cells.

A theta join on "the envelopes meet" has no equi-key, and Spark would plan
it as a nested loop.  :func:`candidate_pairs` turns it into an equi-join:

* Every case gets its own smallest cell size (a power of two): the 90th
  percentile of its object sizes, but at least what holds a handful of
  objects per cell at its density.  A sparse case does not widen the cells
  of a dense one.
* Every object gets a level ``lvl`` so that it spans at most two cells per
  axis at cell size ``2**lvl``; outlines a thousand times larger than
  a nucleus sit a few levels up instead of being copied into a million
  cells.
* A pair whose levels are ``a`` and ``b`` meets at level ``max(a, b)``.
  Each object is therefore copied into its cells at its own level and at
  every higher level that the other side uses, and the join key is
  ``(case, level, cell_x, cell_y)``.
* A pair that shares several cells is kept only in the cell holding the
  lower-left corner of the overlap of the two envelopes, so every pair
  appears once without a ``distinct``.

The exact test then runs as an Arrow batch kernel on the candidate pairs
(:mod:`tilewise.functions.geometry`).  A hot cell (many objects on one
spot) is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.functions.columns import EDGE_TABLE, GEOM
from tilewise.functions.geometry import relate, satisfies
from tilewise.session import materialize

PREDICATES = ("intersects", "touches", "crosses", "contains", "adjacent", "disjoint",
              "equals", "dwithin", "within", "overlaps")

FACT_FIELDS = [
    T.StructField("_intersects", T.BooleanType()),
    T.StructField("_interiors", T.BooleanType()),
    T.StructField("_a_in_b", T.BooleanType()),
    T.StructField("_b_in_a", T.BooleanType()),
    T.StructField("_crosses", T.BooleanType()),
    T.StructField("_dim_a", T.IntegerType()),
    T.StructField("_dim_b", T.IntegerType()),
    T.StructField("left_area", T.DoubleType()),
    T.StructField("right_area", T.DoubleType()),
    T.StructField("intersection_area", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
]

# Columns that only the exact test reads.
PAIR_INPUTS = ("l_geom", "r_geom", "l_area", "r_area", "_maxd", "_inner_dim")


def check_predicate(predicate: str) -> str:
    p = predicate.strip().lower()
    if p not in PREDICATES:
        raise ValueError(f"unknown predicate {predicate!r}; expected one of {PREDICATES}")
    return p


def predicate_column(predicate: str) -> Column:
    """Boolean column over the fact columns for a named predicate (left first)."""
    p = check_predicate(predicate)
    if p == "dwithin":
        return F.col("distance").isNotNull()
    facts = ("intersects", "interiors", "a_in_b", "b_in_a", "crosses", "dim_a", "dim_b")
    return satisfies({f: F.col(f"_{f}") for f in facts}, p)


# ---------------------------------------------------------------------------
# candidate generation
# ---------------------------------------------------------------------------

def _size(p: str) -> Column:
    return F.greatest(F.col(f"{p}xmax") - F.col(f"{p}xmin"), F.col(f"{p}ymax") - F.col(f"{p}ymin"))


def size_class(p: str) -> Column:
    # ceil(log2(size)); log2 of 0 is NULL and such objects sit at level 0
    return F.coalesce(F.ceil(F.log2(_size(p))), F.lit(-1100)).cast("int")


def grid_statistics(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``log2cs``, the level of its smallest cells, and the levels used on each side.

    One row per group, written once and read by both sides of the join.
    """
    env = ["xmin", "ymin", "xmax", "ymax"]
    both = (left.select(*by, *env, F.lit(0).alias("_side"))
            .unionByName(right.select(*by, *env, F.lit(1).alias("_side"))))
    cls = size_class("")
    per_group = both.groupBy(*by).agg(
        ((F.max("xmax") - F.min("xmin")) * (F.max("ymax") - F.min("ymin")) / F.count(F.lit(1))).alias("room"),
        F.percentile_approx(_size(""), 0.9, 1000).alias("p90"),
        F.collect_set(F.when(F.col("_side") == 0, cls)).alias("lcls"),
        F.collect_set(F.when(F.col("_side") == 1, cls)).alias("rcls"))
    cell = F.greatest(F.col("p90"), F.sqrt("room") * 2.0, F.lit(1e-9))
    k = F.ceil(F.log2(cell)).cast("int")
    levels = [F.array_distinct(F.transform(c, lambda v: F.greatest(v, F.col("log2cs")))).alias(name)
              for c, name in (("lcls", "left_levels"), ("rcls", "right_levels"))]
    return materialize(per_group.withColumn("log2cs", k).select(*by, "log2cs", *levels), "grid")


def _cells(df: DataFrame, side: str, stats: DataFrame, by: Sequence[str], others: str) -> DataFrame:
    p = f"{side}_g"
    grid = stats.select(*[F.col(b).alias(f"{side}_{b}") for b in by], F.col("log2cs").alias("_k"),
                        F.col(others).alias("_others"))
    levels = F.array_union(F.array(F.col(f"{p}lvl")), F.filter("_others", lambda m: m > F.col(f"{p}lvl")))
    cell = F.pow(F.lit(2.0), F.col(f"{p}m"))
    return (df.join(grid, [f"{side}_{b}" for b in by])
            .withColumn(f"{p}lvl", F.greatest(F.col("_k"), size_class(p)))
            .withColumn(f"{p}m", F.explode(levels))
            .drop("_k", "_others")
            .withColumn(f"{p}ix", F.explode(F.sequence(F.floor(F.col(f"{p}xmin") / cell),
                                                       F.floor(F.col(f"{p}xmax") / cell))))
            .withColumn(f"{p}iy", F.explode(F.sequence(F.floor(F.col(f"{p}ymin") / cell),
                                                       F.floor(F.col(f"{p}ymax") / cell)))))


def candidate_pairs(left: DataFrame, right: DataFrame, by: Sequence[str] = ("case_id",),
                    distance: float | str | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Pairs whose closed envelopes meet (left grown by ``distance``), once each.

    ``left`` and ``right`` need ``xmin, ymin, xmax, ymax`` and the ``by``
    columns; every other column comes out with an ``l_`` or ``r_`` prefix.
    ``distance`` is a number or the name of a column of ``left``.
    """
    d = F.col(f"l_{distance}") if isinstance(distance, str) else F.lit(float(distance or 0.0))
    lcols = [c for c in left.columns]
    rcols = [c for c in right.columns]
    L = left.select(*[F.col(c).alias(f"l_{c}") for c in lcols])
    R = right.select(*[F.col(c).alias(f"r_{c}") for c in rcols])
    # the envelope the grid sees: the left one grown by the distance
    L = L.select("*", *[(F.col(f"l_{c}") + F.lit(s) * d).alias(f"l_g{c}")
                        for c, s in (("xmin", -1), ("ymin", -1), ("xmax", 1), ("ymax", 1))])
    R = R.select("*", *[F.col(f"r_{c}").alias(f"r_g{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    if stats is None:
        stats = grid_statistics(
            L.select(*[F.col(f"l_{b}").alias(b) for b in by],
                     *[F.col(f"l_g{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")]),
            R.select(*[F.col(f"r_{b}").alias(b) for b in by],
                     *[F.col(f"r_g{c}").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")]),
            by)
    Lc = _cells(L, "l", stats, by, "right_levels")
    Rc = _cells(R, "r", stats, by, "left_levels")
    cell = F.pow(F.lit(2.0), F.col("l_gm"))
    # rows are sorted by these in turn: numbers that differ come before long names that begin alike
    cond = [F.col(f"l_{c}") == F.col(f"r_{c}") for c in ("giy", "gix", "gm", *by)]
    residual = (
        (F.greatest(F.col("l_glvl"), F.col("r_glvl")) == F.col("l_gm"))
        & (F.col("l_gxmin") <= F.col("r_gxmax")) & (F.col("r_gxmin") <= F.col("l_gxmax"))
        & (F.col("l_gymin") <= F.col("r_gymax")) & (F.col("r_gymin") <= F.col("l_gymax"))
        & (F.floor(F.greatest(F.col("l_gxmin"), F.col("r_gxmin")) / cell) == F.col("l_gix"))
        & (F.floor(F.greatest(F.col("l_gymin"), F.col("r_gymin")) / cell) == F.col("l_giy"))
    )
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = Lc.join(Rc, cond_all & residual, "inner")
    return joined.select(*[f"l_{c}" for c in lcols], *[f"r_{c}" for c in rcols])


# ---------------------------------------------------------------------------
# exact test
# ---------------------------------------------------------------------------

def _area(b, name):
    if name not in b.schema.names:
        return None
    return b.column(name).to_numpy(zero_copy_only=False).astype(np.float64)


def _inside(b: pa.RecordBatch) -> pa.RecordBatch:
    """Facts of pairs whose right object, of dimension ``_inner_dim``, is known to lie inside the left outline."""
    n = b.num_rows
    yes, no = pa.array(np.ones(n, dtype=bool)), pa.array(np.zeros(n, dtype=bool))
    keep = [i for i, name in enumerate(b.schema.names) if name not in PAIR_INPUTS]
    arrays = [yes, yes, no, yes, no, pa.array(np.full(n, 2, dtype=np.int32)), b.column("_inner_dim"),
              b.column("l_area"), b.column("r_area"), b.column("r_area"), pa.nulls(n, pa.float64())]
    return pa.RecordBatch.from_arrays([*(b.column(i) for i in keep), *arrays],
                                      names=[*(b.schema.names[i] for i in keep), *(f.name for f in FACT_FIELDS)])


def _relate_fn(max_distance):
    def run(batches):
        for b in batches:
            if "_inner_dim" in b.schema.names:
                known = b.column("_inner_dim").is_valid()
                yield _inside(b.filter(known))
                b = b.filter(pc.invert(known))
            maxd = (b.column(max_distance).to_numpy(zero_copy_only=False).astype(np.float64)
                    if isinstance(max_distance, str) else max_distance)
            f = relate(b.column("l_geom"), b.column("r_geom"), maxd,
                       _area(b, "l_area"), _area(b, "r_area"))
            n = b.num_rows
            dist = f.get("distance")
            dist_arr = (pa.array(dist, pa.float64(), mask=~np.isfinite(dist))
                        if dist is not None else pa.nulls(n, pa.float64()))
            keep = [i for i, name in enumerate(b.schema.names)
                    if name not in PAIR_INPUTS]
            arrays = [b.column(i) for i in keep] + [
                pa.array(f["intersects"], pa.bool_()),
                pa.array(f["interiors"], pa.bool_()),
                pa.array(f["a_in_b"], pa.bool_()),
                pa.array(f["b_in_a"], pa.bool_()),
                pa.array(f["crosses"], pa.bool_()),
                pa.array(f["dim_a"].astype(np.int32), pa.int32()),
                pa.array(f["dim_b"].astype(np.int32), pa.int32()),
                pa.array(f["area_a"], pa.float64()),
                pa.array(f["area_b"], pa.float64()),
                pa.array(f["area_i"], pa.float64()),
                dist_arr,
            ]
            names = [b.schema.names[i] for i in keep] + [fld.name for fld in FACT_FIELDS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def relate_pairs(pairs: DataFrame, max_distance: float | str | None = None) -> DataFrame:
    """Add the spatial facts of each (l_geom, r_geom) pair; drop the geometries.

    ``max_distance`` is a number or ``"_maxd"``, a column with one per pair.
    Pairs with an ``_inner_dim`` are known to lie inside and are not tested.
    """
    schema = T.StructType([f for f in pairs.schema.fields if f.name not in PAIR_INPUTS] + FACT_FIELDS)
    return pairs.mapInArrow(_relate_fn(max_distance), schema)


def edge_search(edges: Column, value: Column, strict: bool) -> Column:
    """Number of edges with xlo < value (or <= value when ``strict``), by bisection."""
    init = F.struct(F.lit(0).alias("lo"), F.size(edges).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        x = F.element_at(edges, mid + 1)["xlo"]
        right = (x <= value) if strict else (x < value)
        done = acc["lo"] >= acc["hi"]
        return F.struct(F.when(done, acc["lo"]).when(right, mid + 1).otherwise(acc["lo"]).alias("lo"),
                        F.when(done, acc["hi"]).when(right, acc["hi"]).otherwise(mid).alias("hi"))

    steps = F.ceil(F.log2(F.size(edges) + 1)).cast("int") + 1
    return F.aggregate(F.sequence(F.lit(1), steps), init, step)["lo"]


def trim(kind: Column, edges: Column, reach: Column, lo: Column, hi: Column) -> Column:
    """The edges of an outline that can meet the x range [lo, hi], as two-vertex runs.

    ``edges`` is the object's edge table (made when it is parsed) and ``reach`` its longest
    edge extent in x: every edge meeting [lo, hi] starts within
    [lo - reach, hi], a contiguous run of the sorted table found by
    bisection, so a pair costs O(log n) here instead of O(n).  The exact
    test only ever uses edges overlapping the partner's x range, so the
    result is unchanged; the object's area travels in its own column.
    """
    i0 = edge_search(edges, lo - reach, False)
    i1 = edge_search(edges, hi, True)
    sl = F.when(i1 > i0, F.slice(edges, i0 + 1, i1 - i0)).otherwise(F.slice(edges, 1, 0))
    return F.struct(
        kind.alias("kind"),
        F.flatten(F.transform(sl, lambda e: F.array(e["x0"], e["x1"]))).alias("xs"),
        F.flatten(F.transform(sl, lambda e: F.array(e["y0"], e["y1"]))).alias("ys"),
        F.transform(sl, lambda e: F.lit(2)).alias("rlen"),
        F.transform(sl, lambda e: e["c"]).alias("rcode"))


def spatial_join(left: DataFrame, right: DataFrame, predicate: str | None = "intersects",
                 distance: float | None = None, by: Sequence[str] = ("case_id",),
                 keep: Sequence[str] = ("line_id", "id"), stats: DataFrame | None = None,
                 with_facts: bool = False) -> DataFrame:
    """Pairs of a left and a right object of the same ``by`` group that
    satisfy ``predicate`` (``left <predicate> right``), each pair once.

    Objects need ``geom`` and envelope columns.  Output: the ``by``
    columns, ``left_<c>`` and ``right_<c>`` for ``c`` in ``keep``, the
    three areas and, for ``dwithin``, the ``distance``.  ``disjoint`` only
    sees pairs whose envelopes meet.  With ``predicate=None`` every pair
    whose envelopes meet is returned with its fact columns, so that one
    join can serve several predicates.  ``stats`` (from
    :func:`grid_statistics`) may be passed to reuse one measurement; its
    level lists must hold every level present on each side.
    """
    p = check_predicate(predicate) if predicate is not None else None
    if p == "dwithin":
        if distance is None or (not isinstance(distance, str) and distance < 0):
            raise ValueError("dwithin needs a distance >= 0 (or a column of distances)")
    else:
        distance = None
    per_row = isinstance(distance, str)
    base = list(dict.fromkeys([*by, *keep, "geom", "xmin", "ymin", "xmax", "ymax"]))

    def side(df, extra=()):
        cols = base + [c for c in extra if c not in base]
        # a large outline carries its edge table instead of its geometry
        if "edges" not in df.columns or "area" not in df.columns:
            return df.select(*cols, (F.col("area") if "area" in df.columns
                                     else F.lit(None).cast("double")).alias("area"),
                             F.lit(None).cast(EDGE_TABLE).alias("_edges"),
                             F.lit(None).cast("double").alias("_reach"))
        return df.select(*[c for c in cols if c != "geom"],
                         F.when(F.col("edges").isNull(), F.col("geom")).alias("geom"),
                         "area", F.col("edges").alias("_edges"), F.col("edge_reach").alias("_reach"))

    cand = candidate_pairs(side(left, [distance] if per_row else []), side(right), by, distance, stats)
    d = F.col(f"l_{distance}") if per_row else F.lit(float(distance or 0.0))

    def reduced(p, o):
        g = F.col(f"{p}_geom")
        cut = trim(F.lit("POLYGON"), F.col(f"{p}__edges"), F.col(f"{p}__reach"),
                   F.col(f"{o}_xmin") - d, F.col(f"{o}_xmax") + d)
        return F.when(F.col(f"{p}__edges").isNull(), g).otherwise(cut.cast(GEOM)) \
            .alias(f"{p}_geom")

    pairs = cand.select(*[F.col(f"l_{b}").alias(b) for b in by],
                        *[F.col(f"l_{c}").alias(f"left_{c}") for c in keep],
                        *[F.col(f"r_{c}").alias(f"right_{c}") for c in keep],
                        reduced("l", "r"), reduced("r", "l"), "l_area", "r_area",
                        *([d.alias("_maxd")] if p == "dwithin" else []))
    facts = relate_pairs(pairs, "_maxd" if p == "dwithin" else None)
    if p is not None:
        facts = facts.where(predicate_column(p))
    if with_facts or p is None:
        return facts
    out = [*by, *[f"left_{c}" for c in keep], *[f"right_{c}" for c in keep],
           "left_area", "right_area", "intersection_area"]
    if p == "dwithin":
        out.append("distance")
    return facts.select(*out)
