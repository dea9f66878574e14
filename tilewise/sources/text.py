"""Delimited-text spatial datasets.

A dataset is one text file per algorithm and case, laid out as
``root/algorithm/case_id``, with one object per line: an id, a delimiter
and the geometry as well-known text.  The same lines can also arrive as a
table with columns ``line_id, algo, case_id, line`` (one row per text line);
both paths end in the same scanned rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCAN_COLUMNS = ("line_id", "algo", "case_id", "id", "wkt")


def read_catalog_files(spark: SparkSession, root: str, algos: Iterable[str] | None = None,
                       case_ids: Iterable[str] | None = None) -> DataFrame:
    """Read ``root/algo/case_id`` text files into ``line_id, algo, case_id, line``.

    A case may also be a folder of ``part-`` files, as Spark writes them.  Only
    the chosen algorithms and cases are read, each once; missing ones are
    skipped.  ``line_id`` is unique and increases with the position in a file.
    """
    paths = _catalog_paths(spark, root, algos, case_ids)
    if not paths:
        return spark.createDataFrame([], "line_id long, algo string, case_id string, line string")
    # a trailing CR belongs to the line, so only LF ends one
    lines = spark.read.option("lineSep", "\n").text(paths)
    place = F.regexp_replace("_metadata.file_path", "/part-[^/]*$", "")
    names = F.transform(F.split(place, "/"), unescaped)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.element_at(names, -2).alias("algo"),
                        F.element_at(names, -1).alias("case_id"), F.col("value").alias("line"))


def unescaped(name: Column) -> Column:
    """A name without its ``%`` escapes, as in the paths of files and in partition folders."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _catalog_paths(spark: SparkSession, root: str, algos, case_ids) -> list[str]:
    """Existing case files, with one listing per algorithm folder; hidden names are left out."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(folder):
        found = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in found if n[0] not in "._")

    wanted = None if case_ids is None else set(case_ids)
    chosen = names(path(root)) if algos is None else dict.fromkeys(algos)
    # a glob would read brackets in names as patterns, so they are escaped
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", f"{root.rstrip('/')}/{a}/{c}")
            for a in chosen for c in names(path(path(root), a)) if wanted is None or c in wanted]


def scan_wkt(lines: DataFrame, delimiter: str = "\t", index: int = 1, keep_id: bool = True) -> DataFrame:
    """Split raw lines into ``line_id, algo, case_id, id, wkt``.

    A trailing CR is dropped and lines that are empty or white space are
    skipped.  The geometry is field ``index`` (0-based, ``delimiter`` is a
    regular expression) with surrounding white space removed, NULL when the
    line has too few fields; the id is the field before it, exactly as
    written, or NULL when ``keep_id`` is false.  Nothing is parsed here.
    """
    # most lines need no pattern: one without CR, and a geometry that already starts and ends without white space
    line = F.when(F.contains("line", F.lit("\r")), F.regexp_replace("line", "\r$", "")).otherwise(F.col("line"))
    fields = (lines.select("line_id", "algo", "case_id", line.alias("_line"))
              .where(~F.col("_line").rlike(r"^\s*$"))
              .withColumn("_fields", F.split("_line", delimiter))
              .withColumns({"_id": F.get("_fields", index - 1) if keep_id and index >= 1 else F.lit(None).cast("string"),
                            "_wkt": F.get("_fields", index)}))
    trimmed = F.col("_wkt").endswith(")") & ~F.substring("_wkt", 1, 1).isin(*" \t\n\x0b\f\r")
    wkt = F.when(trimmed, F.col("_wkt")).otherwise(F.regexp_replace("_wkt", r"^\s+|\s+$", ""))
    return fields.select("line_id", "algo", "case_id", F.col("_id").alias("id"), wkt.alias("wkt"))


def scan_catalog(lines: DataFrame, algos: Iterable[str], case_ids: Iterable[str] | None = None,
                 **scan_options) -> DataFrame:
    """Scanned rows of the chosen algorithms (and cases) only.

    The filters are on the partition-like columns ``algo`` and ``case_id``
    so that they reach the scan; names match exactly.
    """
    algos = list(dict.fromkeys(algos))
    df = lines.where(F.col("algo").isin(algos))
    if case_ids is not None:
        df = df.where(F.col("case_id").isin(list(dict.fromkeys(case_ids))))
    return scan_wkt(df, **scan_options)


def parse_case_list(case_list: DataFrame) -> DataFrame:
    """Distinct case ids of a case-list file (CSV, first field = case id).

    White space and CR are trimmed, blank lines and the ``case_id`` header
    are skipped, repeated cases count once.
    """
    first = F.regexp_replace(F.split(F.col("line"), ",").getItem(0), r"^\s+|\s+$", "")
    return (case_list
            .select(first.alias("case_id"))
            .where((F.col("case_id") != "") & (F.col("case_id") != "case_id"))
            .distinct())


# DuckDB statements stating what the scans return, over a view named
# ``seg_lines`` (used by the tests to check the Spark scans).
SCAN_WKT_SQL = r"""
SELECT line_id, algo, case_id,
       split_part(l, chr(9), 1) AS id,
       CASE WHEN strpos(l, chr(9)) = 0 THEN NULL
            ELSE regexp_replace(split_part(l, chr(9), 2), '^\s+|\s+$', '', 'g') END AS wkt
FROM (SELECT *, regexp_replace(line, '\r$', '') AS l FROM seg_lines)
WHERE NOT regexp_matches(l, '^\s*$')
"""

SCAN_WKT_NO_ID_SQL = r"""
SELECT line_id, algo, case_id, CAST(NULL AS VARCHAR) AS id,
       CASE WHEN strpos(l, chr(9)) = 0 THEN NULL
            ELSE regexp_replace(split_part(l, chr(9), 2), '^\s+|\s+$', '', 'g') END AS wkt
FROM (SELECT *, regexp_replace(line, '\r$', '') AS l FROM seg_lines)
WHERE NOT regexp_matches(l, '^\s*$')
"""

SCAN_CATALOG_SQL = r"""
SELECT line_id, algo, case_id,
       split_part(l, chr(9), 1) AS id,
       CASE WHEN strpos(l, chr(9)) = 0 THEN NULL
            ELSE regexp_replace(split_part(l, chr(9), 2), '^\s+|\s+$', '', 'g') END AS wkt
FROM (SELECT *, regexp_replace(line, '\r$', '') AS l FROM seg_lines
      WHERE algo IN ('wshed-v1', 'unet-v2'))
WHERE NOT regexp_matches(l, '^\s*$')
"""
