"""Spatial joins, tiling and similarity heatmaps for segmentation results, on Spark.

Objects (points, lines, polygons with holes and their multi forms) are read
from well-known text, WKB or segmentation documents into DataFrames with a
``geom`` struct and envelope columns.  Joins are grid equi-joins planned by
Spark with an exact geometry test in Arrow batches; heatmaps, tiles and
nearest-neighbour searches are DataFrame jobs on top.
"""

__all__ = ["session", "functions", "operators", "plans", "sources", "streaming"]
