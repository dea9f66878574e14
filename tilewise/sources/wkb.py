"""Binary (WKB) spatial datasets: reading, validating and writing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tilewise.functions.columns import add_fields
from tilewise.functions.geometry import Geoms
from tilewise.functions.wkb import check_wkb_batch, to_wkb
from tilewise.operators.clean import PARSED_FIELDS, parse_fn, spread


DATASET_COLUMNS = ("line_id", "algo", "case_id", "id", "wkb", "n_points", "xmin", "ymin", "xmax", "ymax")


def parse_wkb_column(df: DataFrame, column: str = "wkb") -> DataFrame:
    """Parse and validate a WKB column (either byte order, two dimensions).

    Adds ``kind``, ``reject_reason`` (missing_geometry, unparsable, empty,
    invalid or NULL), and for accepted rows ``geom``, the envelope,
    ``n_points`` and ``area``, exactly like the text path.
    """
    return spread(df).mapInArrow(parse_fn(column, check_wkb_batch), add_fields(df.schema, PARSED_FIELDS))


def _encode_batches(batches):
    for batch in batches:
        g = Geoms.from_arrow(batch.column("geom"))
        kinds = batch.column("geom").field("kind").to_pylist()
        out = []
        for i in range(g.n):
            if kinds[i] is None:
                out.append(None)
                continue
            rings = []
            for r in range(g.roff[i], g.roff[i + 1]):
                s = g.voff[i] + int(g.rlen[g.roff[i]:r].sum())
                e = s + int(g.rlen[r])
                rings.append((int(g.rcode[r]), g.x[s:e], g.y[s:e]))
            out.append(to_wkb(kinds[i], rings))
        names = list(batch.schema.names) + ["wkb"]
        yield pa.RecordBatch.from_arrays(list(batch.columns) + [pa.array(out, pa.binary())], names=names)


def encode_wkb(objects: DataFrame) -> DataFrame:
    """Add ``wkb``: little-endian ISO WKB of ``geom``, parts, rings and vertex
    order as parsed (no reorientation, repeated vertices kept)."""
    return objects.mapInArrow(_encode_batches,
                              add_fields(objects.schema, [T.StructField("wkb", T.BinaryType())]))


def write_wkb_dataset(objects: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write WKB objects with envelope columns as Parquet, partitioned by algorithm.

    The envelope columns carry Parquet statistics, so window filters on
    them skip row groups when the dataset is read back.
    """
    (objects.select(*[c for c in DATASET_COLUMNS if c in objects.columns])
     .sortWithinPartitions("case_id", "xmin")
     .write.mode(mode).partitionBy("algo").parquet(path))
