"""Jobs that turn documents and text files into datasets on disk.

A dataset folder holds ``objects`` (WKB with envelope columns, by algorithm) and
``rejected`` (rows that failed, with their reason), both from one parse.  A rerun
replaces both; the earlier ones are set aside as ``_replaced-...``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.operators import clean
from tilewise.plans import batch, jobs
from tilewise.session import checkpoint_root, discard, materialize
from tilewise.sources import documents, text, wkb
from tilewise.sources.tables import read_table

OBJECTS_SCHEMA = ("line_id bigint, case_id string, id string, wkb binary, n_points bigint, "
                  "xmin double, ymin double, xmax double, ymax double, algo string")


def write_dataset(lines: DataFrame, out: str) -> None:
    """Parse scanned lines once and write what is accepted and what is rejected."""
    spark, run = lines.sparkSession, uuid.uuid4().hex
    parsed = materialize(clean.parse_geometries(lines), "objects")
    for name in ("objects", "rejected"):
        batch.set_aside(spark, f"{out}/{name}", f"{out}/_replaced-{run}-{name}")
    wkb.write_wkb_dataset(wkb.encode_wkb(clean.accepted(parsed)), f"{out}/objects", "errorifexists")
    clean.rejected(parsed).write.parquet(f"{out}/rejected")
    discard(parsed)


def read_objects(spark: SparkSession, out: str) -> DataFrame:
    """The accepted objects of a dataset folder; ids that look like numbers stay text."""
    return spark.read.schema(OBJECTS_SCHEMA).parquet(f"{out.rstrip('/')}/objects")


def convert_lines(spark: SparkSession, root: str, out: str, catalog: str | None = None) -> DataFrame:
    """Write the text objects of ``seg_lines``, or of catalog files, as a dataset and return its objects."""
    lines = read_table(spark, root, "seg_lines") if catalog is None else text.read_catalog_files(spark, catalog)
    write_dataset(text.scan_wkt(lines), out.rstrip("/"))
    return read_objects(spark, out)


def run_catalog_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Import all segmentation documents; return what the binary dataset then holds.

    Accepted polygons become lines of ``out/catalog/execution_id/case_id``, rejected
    documents go to ``out/catalog/_rejected``.  The binary dataset under ``out`` is made
    from the text files, so both hold the same objects.
    """
    out = (out or f"{checkpoint_root(spark)}/catalog-import-{uuid.uuid4().hex}").rstrip("/")
    unnamed = F.col("reject_reason").isNull() & (F.coalesce("execution_id", F.lit("")) == "")
    imported = jobs.imported_documents(spark, root)
    imported = materialize(imported.withColumn(
        "reject_reason", F.when(unnamed, "no_execution").otherwise(F.col("reject_reason"))), "imported")
    documents.write_catalog(imported, f"{out}/catalog")
    discard(imported)
    lines = text.read_catalog_files(spark, f"{out}/catalog")
    # partition folders escape characters that a path cannot hold
    lines = lines.withColumns({c: text.unescaped(F.col(c)) for c in ("algo", "case_id")})
    write_dataset(text.scan_wkt(lines), out)
    return read_objects(spark, out).select(
        F.col("id").alias("doc_id"), F.col("algo").alias("execution_id"), "case_id", "n_points",
        "xmin", "ymin", "xmax", "ymax", "wkb")
