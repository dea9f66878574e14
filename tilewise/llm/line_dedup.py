"""Removal of repeated lines or paragraphs.

Texts are cut into units at a separator.  Each unit that is not blank is
normalised (lower case, single spaces) and hashed; Spark groups equal digests
over the whole corpus and the occurrence that ranks first (smallest document id,
then place in the text) stays.  All others are removed with their separator, and
where they stood in the original text is returned.  ``min_words`` can spare short
units; scripts without spaces have one word a line, so it spares all their lines.

Defined results: null texts are empty and keep a row; blank units always stay;
of whole repeated rows none is told from another, so each keeps what the first
would keep; a null id ranks last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm import tables
from tilewise.llm.repeats import with_row_name
from tilewise.session import discard, materialize

LINE, PARAGRAPH = "\n", "\n\n"

_ROW = ["row_a", "row_b"]
_REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def remove_repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text", separator: str = LINE,
                          min_words: int = 1) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_units`` and ``removed`` (start and length in characters)."""
    docs = docs.drop("kept_text", "n_units", "removed", "_cut", *_ROW)
    named = with_row_name(docs, key, text)
    units = materialize(_units(named.select(*_ROW, F.col(key).alias("id"), text), separator, min_words,
                               dict(docs.dtypes)[key]), "units")
    place = F.struct(F.col("id").isNull().alias("last"), "id", *_ROW, "unit")
    repeated = materialize(units.groupBy("digest_a", "digest_b").agg(
        F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n"), "repeated-units")
    later = units.join(repeated, ["digest_a", "digest_b"]).where(place != F.col("first"))
    lists = materialize(later.groupBy(*_ROW).agg(F.collect_set("unit").alias("_cut")), "removed-units")
    discard(units, repeated)
    joined = named.join(lists, _ROW, "left").drop(*_ROW)
    at, columns = docs.columns.index(text), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(value.as_py() or "", cut or (), separator)
                    for value, cut in zip(batch.column(at), batch.column(len(columns)).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([d[0] for d in done], pa.string()),
                 pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], _REMOVED)],
                [*columns, "kept_text", "n_units", "removed"])

    return tables.map_batches(joined, run, tables.extended(
        docs, "kept_text string, n_units bigint, removed array<struct<start: bigint, length: bigint>>"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document, or itself, already has."""
    found = remove_repeated_units(tables.read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("kept_text").alias("text"), "n_units",
                        F.size("removed").cast("bigint").alias("n_removed"), "removed")


def _units(named: DataFrame, separator: str, min_words: int, kind: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, unit, first, second = [], [], [], []
            for i, value in enumerate(batch.column(3)):
                for number, part in enumerate((value.as_py() or "").split(separator)):
                    words = part.lower().split()
                    if len(words) >= max(1, min_words):
                        digest = xxhash.xxh3_128_intdigest(" ".join(words).encode("utf-8", "surrogatepass"))
                        source.append(i)
                        unit.append(number)
                        first.append((digest >> 64) - (1 << 63))
                        second.append((digest & (1 << 64) - 1) - (1 << 63))
            rows = batch.select([0, 1, 2]).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(unit, pa.int32()), pa.array(first, pa.int64()), pa.array(second, pa.int64())],
                [*_ROW, "id", "unit", "digest_a", "digest_b"])

    return tables.map_batches(named, run, f"row_a bigint, row_b bigint, id {kind}, unit int, "
                                          "digest_a bigint, digest_b bigint")


def _without(text: str, cut: list[int], separator: str) -> tuple[str, int, list[dict]]:
    units = text.split(separator)
    gone, kept, removed, start = set(cut), [], [], 0
    for number, unit in enumerate(units):
        if number in gone:
            removed.append({"start": start, "length": len(unit)})
        else:
            kept.append(unit)
        start += len(unit) + len(separator)
    return separator.join(kept), len(units), removed
