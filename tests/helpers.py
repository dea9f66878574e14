"""Builders shared by the tests."""

from pyspark.sql import functions as F

from tilewise.operators import clean


def objects(spark, rows):
    """Accepted objects from (line_id, algo, case_id, wkt) tuples."""
    df = spark.createDataFrame(rows, "line_id long, algo string, case_id string, wkt string")
    df = df.withColumn("id", F.col("line_id").cast("string"))
    return clean.accepted(clean.parse_geometries(df.select("line_id", "algo", "case_id", "id", "wkt")))


def box(a, b, c, d):
    return f"POLYGON (({a} {b},{c} {b},{c} {d},{a} {d},{a} {b}))"
