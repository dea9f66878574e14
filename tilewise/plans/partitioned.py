"""Heatmaps on tilings that the user chooses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewise.operators import adaptive, tiling
from tilewise.operators.join import candidate_pairs
from tilewise.session import materialize

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
PARTITIONERS = ("exact_grid", "fixed_grid", "binary_space", "quad_tree", "strip", "str")


def check_partitioners(names: Sequence[str]) -> list[str]:
    unknown = [n for n in names if n not in PARTITIONERS]
    if unknown or not names:
        raise ValueError(f"unknown partitioners {unknown}; expected names of {PARTITIONERS}")
    return list(dict.fromkeys(names))


def tiles_of(name: str, objects: DataFrame, extent: DataFrame, size: int) -> DataFrame:
    """``case_id`` and bounds of the tiles that a partitioner cuts."""
    if name == "exact_grid":
        return tiling.exact_grid_tiles(extent, size)
    if name == "fixed_grid":
        return tiling.fixed_grid_tiles(extent, size)
    cut = {"binary_space": adaptive.tiles_binary_space, "quad_tree": adaptive.tiles_quad_tree,
           "strip": adaptive.tiles_strip, "str": adaptive.tiles_str}[name]
    return cut(objects, size)


def heatmaps(objects: DataFrame, extent: DataFrame, scored: DataFrame, partitioners: Sequence[str],
             size: int) -> DataFrame:
    """Mean Jaccard score per partitioner, case and tile; tiles without pairs have 0.0.

    ``extent`` has one row per case with objects on both sides and ``scored`` the
    pairs with both envelopes.  A pair counts in every tile that its two
    envelopes meet, which are the tiles that their overlap meets.
    """
    objects = objects.join(extent.select("case_id"), "case_id", "left_semi")
    tiles = reduce(DataFrame.unionByName, [
        tiles_of(p, objects, extent, size).select(F.lit(p).alias("partitioner"), "case_id",
                                                  *[F.round(b, 6).alias(b) for b in BOUNDS])
        for p in partitioners])
    tiles = materialize(tiles.withColumn("tile", F.monotonically_increasing_id()), "tiles")
    overlaps = materialize(scored.select(
        "case_id", "jaccard",
        *[F.greatest(f"left_{b}", f"right_{b}").alias(b) for b in BOUNDS[:2]],
        *[F.least(f"left_{b}", f"right_{b}").alias(b) for b in BOUNDS[2:]]), "overlaps")
    # strips are as tall as the slide: they are searched along x alone, or all of them would share a cell
    strip = F.col("partitioner") == "strip"
    hits = _met(tiles.where(~strip), overlaps).unionByName(_met(_flat(tiles.where(strip)), _flat(overlaps)))
    values = hits.groupBy("tile").agg(F.count("*").alias("n_pairs"), F.avg("jaccard").alias("value"))
    return (tiles.join(values, "tile", "left").fillna(0, ["n_pairs", "value"])
            .select("partitioner", "case_id", *BOUNDS, "n_pairs", "value"))


def _met(tiles: DataFrame, overlaps: DataFrame) -> DataFrame:
    return candidate_pairs(tiles.drop("partitioner"), overlaps).select(
        F.col("l_tile").alias("tile"), F.col("r_jaccard").alias("jaccard"))


def _flat(boxes: DataFrame) -> DataFrame:
    return boxes.withColumns({"ymin": F.lit(0.0), "ymax": F.lit(0.0)})
