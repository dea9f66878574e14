"""Cleaning, binary round trips, catalog coverage and the document stream."""

import os
import tempfile
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import objects
from tilewise.plans import jobs
from tilewise.sources import documents, text
from tilewise.sources import wkb as wkbsrc
from tilewise.streaming import documents as docstream


def test_reasons_and_origin_box(spark):
    rows = [  # made-up lines covering every reject reason
        (1, "a", "c", "id1\tPOLYGON ((-1 -1,1 -1,1 1,-1 1,-1 -1))"),
        (2, "a", "c", "id2\tPOLYGON((0 0,1"),
        (3, "a", "c", "id3\tPOLYGON EMPTY"),
        (4, "a", "c", "id4\tPOLYGON ((0 0,2 2,2 0,0 2,0 0))"),
        (5, "a", "c", "no tab here"),
        (6, "a", "c", "   "),
        (7, "a", "c", "id7\tpolygon((0 0,1 0,1 1,0 0))\t0.9\r"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, algo string, case_id string, line string")
    from tilewise.operators import clean, extent
    from tilewise.sources import text

    parsed = clean.parse_geometries(text.scan_wkt(lines))
    got = {r.line_id: r.reject_reason for r in parsed.collect()}
    assert got == {1: None, 2: "unparsable", 3: "empty", 4: "invalid", 5: "missing_geometry", 7: None}
    ext = extent.dataset_extent(clean.accepted(parsed)).first()
    assert ext.n_objects == 2 and (ext.xmin, ext.ymin) == (-1.0, -1.0)


def test_wkb_dataset_round_trip(spark):
    objs = objects(spark, [(1, "a", "c", "POLYGON ((0 0,4 0,4 4,0 4,0 0))"), (2, "a", "c", "POINT (3 7)")])
    enc = wkbsrc.encode_wkb(objs)
    back = wkbsrc.parse_wkb_column(enc.select("line_id", "wkb")).select("line_id", "reject_reason", "xmin", "ymax").orderBy("line_id")
    assert [tuple(r) for r in back.collect()] == [(1, None, 0.0, 4.0), (2, None, 3.0, 7.0)]
    out = tempfile.mkdtemp(prefix="wkb-test-")
    wkbsrc.write_wkb_dataset(enc, out)
    assert spark.read.parquet(out).count() == 2


def test_catalog_coverage_lists_every_case_and_algo(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = jobs.catalog_coverage(spark, root).collect()
    cases = {r.case_id for r in rows}
    assert "case_id" not in cases and "" not in cases
    assert len(rows) == 2 * len(cases)
    assert all(c == c.strip() for c in cases)


def test_document_stream_restarts_without_loss_or_repeats(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    want = {tuple(r) for r in jobs.import_segmentations(spark, root).collect()}
    # split the export into delivery-ordered files to replay it as a stream
    docs = pq.read_table(os.path.join(root, "seg_docs.parquet")).sort_by("loaded_at")
    src = tempfile.mkdtemp(prefix="docs-in-")
    out = tempfile.mkdtemp(prefix="docs-out-")
    n = docs.num_rows
    for i in range(4):
        pq.write_table(docs.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4), f"{src}/part-{i}.parquet")
    images = spark.read.parquet(os.path.join(root, "images.parquet"))
    ckpt = f"{out}/_checkpoint"
    q = docstream.start_import(spark, src, images, out, ckpt, files_per_batch=1, available_now=True)
    q.awaitTermination()
    # a restart over the same files adds nothing
    q = docstream.start_import(spark, src, images, out, ckpt, files_per_batch=1, available_now=True)
    q.awaitTermination()
    got = [tuple(r) for r in docstream.imported_table(spark, out).collect()]
    assert len(got) == len(set(got))
    assert {g[0] for g in got} == {w[0] for w in want}
    assert set(got) == want


def test_catalog_files_round_trip(spark, data_dir):
    from tilewise.operators import clean
    from tilewise.sources import documents, text

    root = os.path.join(data_dir, "sf0.001")
    imported = jobs.imported_documents(spark, root)
    out = tempfile.mkdtemp(prefix="catalog-")
    written = {(r.execution_id, r.case_id): r.n_lines for r in documents.write_catalog(imported, out).collect()}
    assert written
    lines = text.read_catalog_files(spark, out, algos=sorted({e for e, _ in written}))
    parsed = clean.parse_geometries(text.scan_wkt(lines))
    got = {}
    for r in parsed.collect():
        assert r.reject_reason is None, (r.id, r.reject_reason)
        got[(r.algo, r.case_id)] = got.get((r.algo, r.case_id), 0) + 1
    assert got == written
    n_ok = imported.where("reject_reason IS NULL").count()
    assert sum(got.values()) == n_ok
    assert spark.read.parquet(os.path.join(out, "_rejected")).count() == imported.count() - n_ok


def test_long_outlines_are_read_once_when_rejects_are_filtered(spark):
    """Time grows with the points of an outline, not with their square."""
    points = 20_000
    spots = " ".join(f"{(i + 1) / (2 * points)} {(i * i % 997 + 1) / 1000}" for i in range(points))
    texts = [("long", spots), ("odd", "0.1 0.2 0.3"), ("closed", "0 0, 1 0, 1 1, 0 0")]
    docs = spark.createDataFrame(texts, "doc_id string, t string").selectExpr(
        "doc_id", "timestamp'2020-01-01' loaded_at", "timestamp'2020-01-01' created_at",
        "named_struct('analysis_execution_id', 'run', 'image', named_struct('case_id', 'c')) provenance",
        "named_struct('coordinates', array(array(t))) geometry")
    images = spark.sql("select 'c' case_id, 1000 width, 2000 height")
    start = time.monotonic()
    found = {r.id: r for r in documents.as_objects(documents.import_documents(docs, images)).collect()}
    assert time.monotonic() - start < 40
    assert set(found) == {"long", "closed"}
    assert [list(found["closed"].geom[k]) for k in (1, 2)] == [[0, 1000, 1000, 0], [0, 0, 2000, 0]]
    assert len(found["long"].geom[1]) == points + 1 and found["long"].ymax == 1994
