"""Reading the corpus tables, and small pieces that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tilewise.session import ensure_workers

# Rows whose crc32(doc_id) falls in fold 0 of 5 are never used for training.
FOLDS = 5


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out fold; a null id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def extended(df: DataFrame, columns: str) -> StructType:
    """Schema of ``df`` followed by ``columns`` in DDL."""
    return StructType([*df.schema.fields, *DataType.fromDDL(columns).fields])


def apart(docs: DataFrame, *own: str) -> DataFrame:
    """``own`` columns beside one struct of all others, whose names then clash with nothing."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*own, *([F.struct(*rest).alias("_others")] if rest else []))


def rejoined(df: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``apart``: ``columns`` in their order, the own ones from ``df``."""
    return df.select(*together(df, columns))


def together(df: DataFrame, columns: list[str]) -> list[Column]:
    return [F.col(c) if c in df.columns and c not in _inner(df) else F.col(f"_others.`{c}`").alias(c) for c in columns]


def _inner(df: DataFrame) -> list[str]:
    return df.schema["_others"].dataType.names if "_others" in df.columns else []


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ensure_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``size`` bytes that never cut a group of equal first ``keys`` columns."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        more = pa.Table.from_batches([batch])
        held = more if held is None else pa.concat_tables([held, more])
        if held.nbytes < size:
            continue
        held = held.combine_chunks()
        last = np.ones(held.num_rows, dtype=bool)
        for column in held.columns[:keys]:
            values = column.to_numpy()
            last &= values == values[-1]
        cut = held.num_rows - int(last.sum())  # rows are sorted, so the last group is a suffix
        if cut:
            yield held.slice(0, cut).combine_chunks()
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held.combine_chunks()
