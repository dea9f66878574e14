"""Datasets written by the import and conversion jobs, read back."""

import struct

from pyspark.sql import functions as F

from tilewise.plans import datasets, jobs
from tilewise.streaming import documents as docstream


def _ring(wkb):
    order, kind, rings, n = struct.unpack_from("<BIII", wkb)
    assert (order, kind, rings) == (1, 3, 1)
    return struct.unpack_from(f"<{2 * n}d", wkb, 13)


def test_import_writes_files_and_the_same_objects_as_wkb(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        for _ in range(2):  # a rerun replaces, never doubles
            found = {r.doc_id: r for r in datasets.run_catalog_import(spark, root, f"{tmp_path}/{folder}").collect()}
        want = {r.doc_id: r for r in jobs.imported_documents(spark, root).where("reject_reason is null").collect()}
        rejected = {r.id for r in spark.read.parquet(f"{tmp_path}/{folder}/rejected").collect()}
        assert set(found) | rejected == set(want) and not set(found) & rejected
        for key, row in found.items():
            doc = want[key]
            assert (row.execution_id, row.case_id, row.n_points) == (doc.execution_id, doc.case_id, doc.n_points)
            assert _ring(row.wkb) == tuple(v for p in zip(doc.xs, doc.ys) for v in p)
            assert (row.xmin, row.ymax) == (min(doc.xs), max(doc.ys))


def test_ids_with_special_characters_and_numbers(spark, tmp_path):
    ids = ["slide 1#a", "100%", "007", "a+b=c:d"]
    point = F.array(F.array(F.lit("0.1 0.1 0.5 0.1 0.5 0.5")))
    docs = spark.createDataFrame([(f"d{i}", e, c) for i, (e, c) in enumerate((e, c) for e in ids for c in ids)] + [("x", "", ids[0])],
                                 "doc_id string, e string, c string")
    stamp = F.timestamp_seconds(F.lit(0))
    docs.select("doc_id", F.struct(F.col("e").alias("analysis_execution_id"), F.struct(
        F.col("c").alias("case_id"), F.lit("s").alias("subject_id")).alias("image")).alias("provenance"),
        F.struct(F.lit("Polygon").alias("type"), point.alias("coordinates")).alias("geometry"),
        stamp.alias("created_at"), stamp.alias("loaded_at")).write.parquet(f"{tmp_path}/in/seg_docs.parquet")
    spark.createDataFrame([(c, 100, 100) for c in ids], "case_id string, width long, height long").write.parquet(
        f"{tmp_path}/in/images.parquet")
    found = datasets.run_catalog_import(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert {(r.execution_id, r.case_id) for r in found} == {(e, c) for e in ids for c in ids}
    reasons = spark.read.parquet(f"{tmp_path}/out/catalog/_rejected").select("doc_id", "reject_reason").collect()
    assert [tuple(r) for r in reasons] == [("x", "no_execution")]


def test_convert_writes_accepted_and_rejected_lines(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    found = datasets.convert_lines(spark, root, str(tmp_path))
    want = {r.line_id: bytes(r.wkb) for r in jobs.convert_to_wkb(spark, root).collect()}
    assert {r.line_id: bytes(r.wkb) for r in found.collect()} == want
    rejects = jobs.clean_geometries(spark, root).where("reject_reason is not null")
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == rejects.count() > 0


def test_no_heatmaps_before_a_case_is_complete(spark, tmp_path):
    assert docstream.heatmap_table(spark, str(tmp_path)).count() == 0
