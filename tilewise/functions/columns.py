"""Spark column types and expressions for geometry rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The geometry struct: all vertices in written order, the vertex count and
# the code of every ring (0 point, 1 line path, 2 polygon shell, 3 hole).
# The kind of a collection also names its members and their numbers of rings.
GEOM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("xs", T.ArrayType(T.DoubleType())),
    T.StructField("ys", T.ArrayType(T.DoubleType())),
    T.StructField("rlen", T.ArrayType(T.IntegerType())),
    T.StructField("rcode", T.ArrayType(T.IntegerType())),
])

# All edges of a large outline sorted by their smallest x: (xlo, x0, y0,
# x1, y1, code), the code carrying the ring's orientation.
EDGE_TABLE = T.ArrayType(T.StructType([
    T.StructField("xlo", T.DoubleType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("c", T.IntegerType()),
]))

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")


def envelopes_meet(a: str, b: str) -> Column:
    """Closed envelopes with column prefixes ``a`` and ``b`` share a point."""
    return (
        (F.col(f"{a}xmin") <= F.col(f"{b}xmax")) & (F.col(f"{b}xmin") <= F.col(f"{a}xmax"))
        & (F.col(f"{a}ymin") <= F.col(f"{b}ymax")) & (F.col(f"{b}ymin") <= F.col(f"{a}ymax"))
    )


def add_fields(schema: T.StructType, fields: list[T.StructField], drop=()) -> T.StructType:
    """Schema with ``drop`` removed and ``fields`` appended."""
    keep = [f for f in schema.fields if f.name not in set(drop)]
    return T.StructType(keep + list(fields))
