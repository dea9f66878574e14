"""Parsing, validation and de-duplication of scanned objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewise.functions.columns import EDGE_TABLE, GEOM, add_fields
from tilewise.functions.geometry import EDGE_FLAT, EDGE_NEG, EDGE_POS, SHELL, Geoms

# Outlines with more vertices than this also get an edge table, so that joins
# can send a pair only the edges that can touch the partner.
EDGE_TABLE_VERTICES = 128
from tilewise.functions.wkt import check_batch, plain_kind, plain_shapes

PARSED_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("geom", GEOM),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("edges", EDGE_TABLE),
    T.StructField("edge_reach", T.DoubleType()),
]


def geom_arrays(kinds: list, g: Geoms, ok: np.ndarray) -> pa.StructArray:
    """Arrow ``geom`` structs of parsed geometries (NULL where not ``ok``)."""
    vertices, rings = (pa.array(o.astype(np.int32)) for o in (g.voff, g.roff))
    return pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()),
         *[pa.ListArray.from_arrays(vertices, pa.array(v, pa.float64())) for v in (g.x, g.y)],
         *[pa.ListArray.from_arrays(rings, pa.array(v.astype(np.int32))) for v in (g.rlen, g.rcode)]],
        names=["kind", "xs", "ys", "rlen", "rcode"], mask=pa.array(~ok))


def measured_columns(kinds: list, g: Geoms, ok: np.ndarray) -> dict:
    """The parsed columns of :data:`PARSED_FIELDS` except kind/reject_reason."""
    geom = geom_arrays(kinds, g, ok)
    g.prepare()

    def nul(v, typ):
        return pa.array(v, typ, mask=~ok)

    edges, reach = edge_tables(g, ok)
    return {
        "geom": geom,
        "edges": edges, "edge_reach": reach,
        "xmin": nul(g.xmin, pa.float64()), "ymin": nul(g.ymin, pa.float64()),
        "xmax": nul(g.xmax, pa.float64()), "ymax": nul(g.ymax, pa.float64()),
        "n_points": nul(g.nverts.astype(np.int64), pa.int64()),
        "area": nul(g.area, pa.float64()),
    }


def edge_tables(g: Geoms, ok: np.ndarray):
    """Edge tables (sorted by smallest x) of large outlines; NULL for other rows.

    Lines have none: whether one leaves its partner shows only in the whole line.
    Every edge keeps its ring's orientation in its code (4 positive, 5
    negative, 6 none).  ``edge_reach``
    is the longest x extent of an edge.
    """
    n = g.n
    codes_ok = np.ones(n, dtype=bool)
    if len(g.rcode):
        low = np.bincount(g.ring_geom, weights=(g.rcode < SHELL), minlength=n) > 0
        codes_ok = ~low
    big = ok & codes_ok & (g.nverts > EDGE_TABLE_VERTICES)
    sel = np.nonzero(big[g.e_geom])[0]
    owner = g.e_geom[sel]
    xlo = g.exmin[sel]
    order = np.lexsort((xlo, owner))
    sel, owner, xlo = sel[order], owner[order], xlo[order]
    m = g.emult[sel]
    code = np.where(m > 0, EDGE_POS, np.where(m < 0, EDGE_NEG, EDGE_FLAT))
    counts = np.bincount(owner, minlength=n)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    values = pa.StructArray.from_arrays(
        [pa.array(xlo, pa.float64()), pa.array(g.ex0[sel], pa.float64()), pa.array(g.ey0[sel], pa.float64()),
         pa.array(g.ex1[sel], pa.float64()), pa.array(g.ey1[sel], pa.float64()),
         pa.array(code.astype(np.int32), pa.int32())],
        names=["xlo", "x0", "y0", "x1", "y1", "c"])
    edges = pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~big))
    reach = np.zeros(n)
    if len(sel):
        starts = np.r_[0, np.nonzero(np.diff(owner))[0] + 1]
        reach[owner[starts]] = np.maximum.reduceat(g.exmax[sel] - g.exmin[sel], starts)
    return edges, pa.array(reach, pa.float64(), mask=~big)


def parse_fn(column: str, checker, plain=None):
    """An Arrow batch function parsing ``column`` with ``checker``.

    ``checker`` maps a list of values to (kinds, ring lists, reasons).  ``plain``,
    if given, reads the common shapes of a batch at once (see
    :func:`tilewise.functions.wkt.plain_shapes`) and leaves the others to ``checker``.
    """
    def run(batches):
        for batch in batches:
            if plain is not None:
                rows, codes, count, xs, ys = plain(batch.column(column))
                one = np.arange(len(rows) + 1)
                g = Geoms(len(rows), xs, ys, np.r_[0, np.cumsum(count)], count, codes, one)
                kinds = np.where(codes == SHELL, "POLYGON", "POINT").tolist()
                yield _parsed(batch.take(pa.array(rows)), kinds, [None] * len(rows), g, np.ones(len(rows), dtype=bool))
                batch = batch.take(pa.array(np.setdiff1d(np.arange(batch.num_rows), rows, assume_unique=True)))
            kinds, parsed, reasons = checker(batch.column(column).to_pylist())
            yield _parsed(batch, kinds, reasons, Geoms.from_rings(parsed), np.array([p is not None for p in parsed], dtype=bool))
    return run


def _parsed(batch: pa.RecordBatch, kinds: list, reasons: list, g: Geoms, ok: np.ndarray) -> pa.RecordBatch:
    cols = measured_columns(kinds, g, ok)
    arrays = [*batch.columns, pa.array([*map(plain_kind, kinds)], pa.string()), pa.array(reasons, pa.string()),
              *[cols[f.name] for f in PARSED_FIELDS[2:]]]
    return pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, *[f.name for f in PARSED_FIELDS]])


def parse_geometries(scanned: DataFrame) -> DataFrame:
    """Parse and validate the ``wkt`` column of every scanned row.

    Adds ``kind`` (upper-case type, NULL when unparsable), ``reject_reason``
    (the first of missing_geometry, unparsable, empty, invalid; NULL when
    accepted) and, for accepted rows, the ``geom`` struct, the envelope,
    ``n_points`` and the planar ``area``.
    """
    schema = add_fields(scanned.schema, PARSED_FIELDS)
    return spread(scanned).mapInArrow(parse_fn("wkt", check_batch, plain_shapes), schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    A small table read from one file arrives as one partition, and the
    per-row parsing that follows would run on one core; a large input
    already has many partitions and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def clean_geometries(scanned: DataFrame) -> DataFrame:
    """One row per scanned row with its kind and reject reason."""
    return parse_geometries(scanned).select(
        "line_id", "algo", "case_id", "id", "kind", "reject_reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """Objects: parsed rows that passed validation."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine: rows that failed, with their reason and raw text."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "algo", "case_id", "id", "wkt", "kind", "reject_reason")


def dedupe_objects(objects: DataFrame) -> DataFrame:
    """Collapse copies (equal algo, case_id, id and wkt) to their first line.

    An aggregate keyed on the object text: partial aggregation collapses
    copies before the shuffle, so even a heavily repeated line costs one
    row per map task.
    """
    return (objects.groupBy("algo", "case_id", "id", "wkt")
            .agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("n_copies"))
            .select("line_id", "algo", "case_id", "id", "n_copies"))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected rows per algo, case and reason."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("algo", "case_id", "reject_reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))
