"""Segmentation documents exported from an analysis database.

Each document holds one polygon of one analysis run (execution) on one
slide, as normalised ``x y x y ...`` text; the slide's pixel size comes from
the image table.  Everything here is column expressions: no Python runs
per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewise.functions.columns import GEOM

IMPORT_COLUMNS = ("doc_id", "execution_id", "case_id", "n_points",
                  "xmin", "ymin", "xmax", "ymax", "reject_reason")


def first_delivery(docs: DataFrame) -> DataFrame:
    """One row per doc_id: the earliest delivery (repeats and redeliveries dropped).

    A ``min`` over a struct led by ``loaded_at`` is a plain aggregate, so a
    document delivered many times is reduced before the shuffle.
    """
    first = F.min(F.struct(
        F.col("loaded_at").alias("loaded_at"), F.col("created_at").alias("created_at"),
        F.col("provenance").alias("provenance"), F.col("geometry").alias("geometry")))
    return (docs.groupBy("doc_id").agg(first.alias("d"))
            .select("doc_id", "d.loaded_at", "d.created_at", "d.provenance", "d.geometry"))


def image_sizes(images: DataFrame) -> DataFrame:
    """One width and height per case (duplicate image rows are identical)."""
    return images.groupBy("case_id").agg(F.max("width").alias("width"), F.max("height").alias("height"))


def _values(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^[\s,]+|[\s,]+$", "")
    return F.split(trimmed, r"[\s,]+")


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body names it.

    A filter on a computed column repeats the column's expression wherever it is
    named, also inside loops over arrays, where it would run for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _ring(nums: Column) -> Column:
    """``xs`` and ``ys`` in pixels with the first point repeated at the end; null unless all are pairs of numbers."""
    n = F.size(nums)
    parsable = nums.isNotNull() & (n % 2 == 0) & (n >= 2) & ~F.exists(nums, lambda v: v.isNull() | F.isnan(v))
    xs = F.transform(F.filter(nums, lambda _, i: i % 2 == 0), lambda v: v * F.col("width"))
    ys = F.transform(F.filter(nums, lambda _, i: i % 2 == 1), lambda v: v * F.col("height"))

    def closed(ring: Column) -> Column:
        xs, ys = ring["xs"], ring["ys"]
        is_open = (F.element_at(xs, 1) != F.element_at(xs, -1)) | (F.element_at(ys, 1) != F.element_at(ys, -1))
        return F.when(is_open, F.struct(F.concat(xs, F.array(F.element_at(xs, 1))).alias("xs"),
                                        F.concat(ys, F.array(F.element_at(ys, 1))).alias("ys"))).otherwise(ring)

    return F.when(parsable, _once(F.struct(xs.alias("xs"), ys.alias("ys")), closed))


def _three_differ(points: Column) -> Column:
    """Whether an array holds at least three distinct values."""
    return _once(F.filter(points, lambda p: p != F.element_at(points, 1)),
                 lambda rest: F.exists(rest, lambda p: p != F.element_at(rest, 1)))


def import_documents(docs: DataFrame, images: DataFrame, execution_id: str | None = None,
                     case_id: str | None = None) -> DataFrame:
    """Pixel polygons of the chosen documents, with a reject reason per document.

    Columns: doc_id, execution_id, case_id, n_points, the envelope,
    reject_reason, and for accepted documents ``xs``/``ys`` (closed ring,
    pixels) and ``geom``.  Rejections, in order: missing_geometry (no
    geometry or an empty string), no_image (no case or no image row),
    unparsable (odd count or a non-number), invalid (fewer than 3 distinct
    points).
    """
    d = docs.select("doc_id", "loaded_at", "created_at", "provenance", "geometry")
    if execution_id is not None:
        d = d.where(F.col("provenance.analysis_execution_id") == execution_id)
    if case_id is not None:
        d = d.where(F.col("provenance.image.case_id") == case_id)
    d = first_delivery(d)
    sizes = image_sizes(images)
    d = d.select("doc_id",
                 F.col("provenance.analysis_execution_id").alias("execution_id"),
                 F.col("provenance.image.case_id").alias("case_id"),
                 F.element_at(F.element_at(F.col("geometry.coordinates"), 1), 1).alias("text"))
    d = d.join(sizes, "case_id", "left")
    raw = F.when(F.regexp_replace(F.col("text"), r"[\s,]", "") != "", _values(F.col("text")))
    d = d.select("*", _once(F.transform(raw, lambda v: v.try_cast("double")), _ring).alias("_ring"))

    def reason(ring: Column) -> Column:
        return (F.when(F.col("text").isNull() | (F.regexp_replace(F.col("text"), r"\s", "") == ""),
                       F.lit("missing_geometry"))
                .when(F.col("case_id").isNull() | F.col("width").isNull(), F.lit("no_image"))
                .when(ring.isNull(), F.lit("unparsable"))
                .when(~_once(F.arrays_zip(ring["xs"], ring["ys"]), _three_differ), F.lit("invalid")))

    d = d.select("*", F.col("_ring.xs").alias("_xs"), F.col("_ring.ys").alias("_ys"),
                 _once(F.col("_ring"), reason).alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    geom = F.struct(F.lit("POLYGON").alias("kind"), F.col("_xs").alias("xs"), F.col("_ys").alias("ys"),
                    F.array(F.size("_xs")).alias("rlen"), F.array(F.lit(2)).alias("rcode")).cast(GEOM)
    return d.select(
        "doc_id", "execution_id", "case_id",
        F.when(ok, F.size("_xs")).cast("long").alias("n_points"),
        F.when(ok, F.array_min("_xs")).alias("xmin"), F.when(ok, F.array_min("_ys")).alias("ymin"),
        F.when(ok, F.array_max("_xs")).alias("xmax"), F.when(ok, F.array_max("_ys")).alias("ymax"),
        "reject_reason",
        F.when(ok, F.col("_xs")).alias("xs"), F.when(ok, F.col("_ys")).alias("ys"),
        F.when(ok, geom).alias("geom"))


def polygon_wkt(xs: Column, ys: Column) -> Column:
    """``POLYGON ((x y,...))`` text of one ring, doubles in full precision."""
    pts = F.transform(F.sequence(F.lit(1), F.size(xs)),
                      lambda i: F.concat_ws(" ", F.element_at(xs, i).cast("string"),
                                            F.element_at(ys, i).cast("string")))
    return F.concat(F.lit("POLYGON (("), F.array_join(pts, ","), F.lit("))"))


def as_objects(imported: DataFrame) -> DataFrame:
    """Accepted documents as objects (line_id is a stable hash of doc_id)."""
    return (imported.where(F.col("reject_reason").isNull())
            .select("case_id", F.col("execution_id").alias("algo"),
                    F.xxhash64("doc_id").alias("line_id"), F.col("doc_id").alias("id"),
                    "geom", "xmin", "ymin", "xmax", "ymax"))


# DuckDB statement stating what import_documents returns (no filters), over
# views ``seg_docs`` and ``images``.
IMPORT_SEGMENTATIONS_SQL = r"""
WITH firsts AS (
  SELECT doc_id, arg_min(provenance, loaded_at) AS provenance, arg_min(geometry, loaded_at) AS geometry
  FROM seg_docs GROUP BY doc_id),
sizes AS (SELECT case_id, max(width) AS width, max(height) AS height FROM images GROUP BY case_id),
d AS (
  SELECT f.doc_id, f.provenance.analysis_execution_id AS execution_id,
         f.provenance.image.case_id AS case_id, f.geometry.coordinates[1][1] AS txt,
         s.width, s.height
  FROM firsts f LEFT JOIN sizes s ON s.case_id = f.provenance.image.case_id),
p AS (
  SELECT *, CASE WHEN regexp_replace(txt, '[\s,]', '', 'g') <> ''
                 THEN string_split_regex(regexp_replace(txt, '^[\s,]+|[\s,]+$', '', 'g'), '[\s,]+') END AS raw
  FROM d),
q AS (
  SELECT *, list_transform(raw, lambda v: TRY_CAST(v AS DOUBLE)) AS nums FROM p),
r AS (
  SELECT *, raw IS NOT NULL AND len(nums) % 2 = 0 AND len(nums) >= 2
            AND NOT list_bool_or(list_transform(nums, lambda v: v IS NULL OR isnan(v))) AS parsable
  FROM q),
s AS (
  SELECT *, CASE WHEN parsable THEN list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 1] * width) END AS xs0,
            CASE WHEN parsable THEN list_transform(range(len(nums) // 2), lambda i: nums[2 * i + 2] * height) END AS ys0
  FROM r),
t AS (
  SELECT *, CASE WHEN xs0[1] <> xs0[-1] OR ys0[1] <> ys0[-1] THEN list_append(xs0, xs0[1]) ELSE xs0 END AS xs,
            CASE WHEN xs0[1] <> xs0[-1] OR ys0[1] <> ys0[-1] THEN list_append(ys0, ys0[1]) ELSE ys0 END AS ys
  FROM s),
u AS (
  SELECT *, CASE
      WHEN txt IS NULL OR regexp_replace(txt, '\s', '', 'g') = '' THEN 'missing_geometry'
      WHEN case_id IS NULL OR width IS NULL THEN 'no_image'
      WHEN NOT parsable THEN 'unparsable'
      WHEN len(list_distinct(list_transform(range(len(xs)), lambda i: xs[i + 1]::VARCHAR || ' ' || ys[i + 1]::VARCHAR))) < 3
        THEN 'invalid' END AS reject_reason
  FROM t)
SELECT doc_id, execution_id, case_id,
       CASE WHEN reject_reason IS NULL THEN len(xs) END::BIGINT AS n_points,
       CASE WHEN reject_reason IS NULL THEN list_min(xs) END AS xmin,
       CASE WHEN reject_reason IS NULL THEN list_min(ys) END AS ymin,
       CASE WHEN reject_reason IS NULL THEN list_max(xs) END AS xmax,
       CASE WHEN reject_reason IS NULL THEN list_max(ys) END AS ymax,
       reject_reason
FROM u
"""


def write_catalog(imported: DataFrame, root: str) -> DataFrame:
    """Write accepted polygons as ``id<TAB>WKT`` lines under ``root/execution_id/case_id``.

    Each case is a folder of part files, written by as many tasks as its rows
    need, in the layout that :func:`tilewise.sources.text.read_catalog_files`
    reads.  Rejected documents go to ``root/_rejected`` (Parquet, with their
    reason).  Files of an earlier import of the same run and case are set aside
    under ``root/_replaced-...``.  Returns the written (execution_id, case_id)
    pairs with their line counts.
    """
    spark = imported.sparkSession
    root = root.rstrip("/")
    ok = imported.where(F.col("reject_reason").isNull())
    lines = ok.select("execution_id", "case_id",
                      F.concat_ws("\t", F.col("doc_id"), polygon_wkt(F.col("xs"), F.col("ys"))).alias("value"))
    run = uuid.uuid4().hex
    staging, replaced = f"{root}/_staging-{run}", f"{root}/_replaced-{run}"
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def set_aside(name):
        if fs.exists(path(f"{root}/{name}")):
            fs.mkdirs(path(f"{replaced}/{name}").getParent())
            fs.rename(path(f"{root}/{name}"), path(f"{replaced}/{name}"))

    def folders(parent, key):
        return [(f.getPath(), f.getPath().getName()[len(key) + 1:]) for f in fs.listStatus(parent)
                if f.getPath().getName().startswith(f"{key}=")]

    lines.write.partitionBy("execution_id", "case_id").text(staging)
    set_aside("_rejected")
    imported.where(F.col("reject_reason").isNotNull()).drop("xs", "ys", "geom").write.parquet(f"{root}/_rejected")
    for run_dir, execution in folders(path(staging), "execution_id"):
        fs.mkdirs(path(f"{root}/{execution}"))
        for case_dir, case in folders(run_dir, "case_id"):
            set_aside(f"{execution}/{case}")
            fs.rename(case_dir, path(f"{root}/{execution}/{case}"))
    fs.delete(path(staging), True)
    return ok.groupBy("execution_id", "case_id").agg(F.count("*").alias("n_lines"))
