"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from tilewise.plans import jobs
from tilewise.sources import documents, text

CHECKS = [
    ("scan_wkt", text.SCAN_WKT_SQL),
    ("scan_wkt_no_id", text.SCAN_WKT_NO_ID_SQL),
    ("scan_catalog", text.SCAN_CATALOG_SQL),
    ("import_segmentations", documents.IMPORT_SEGMENTATIONS_SQL),
]


def _norm(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CHECKS)
def test_query_equals_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in ("seg_lines", "seg_docs", "images"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    want = _norm(con.sql(sql).fetchall())
    got = _norm(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
    assert got == want
