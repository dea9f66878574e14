"""Ready-made jobs over a data folder.

Every job takes a session and the folder holding the input tables
(``seg_lines``, ``seg_blobs``, ``seg_docs``, ``images``, ``case_list``,
``rois``, one Parquet table each) and returns a DataFrame; parameters have
the defaults of the command-line heatmap job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.operators import adaptive, clean, clusters, cover, coverage, cutting, extent, heatmap, join, knn, tiling
from tilewise.operators import range as rng
from tilewise.plans import agreement, batch, partitioned
from tilewise.session import discard, materialize
from tilewise.sources import documents, text
from tilewise.sources import wkb as wkbsrc
from tilewise.sources.tables import read_table
from tilewise.streaming import documents as docstream

LEFT, RIGHT = "wshed-v1", "unet-v2"
PAIR_KEYS = ("line_id", "id", "xmin", "ymin", "xmax", "ymax")


# ---------------------------------------------------------------------------
# inputs
# ---------------------------------------------------------------------------

def scanned_lines(spark: SparkSession, root: str, algos: Sequence[str] | None = None,
                  case_ids: Sequence[str] | None = None) -> DataFrame:
    """Lines of the chosen algorithms and cases; both filters reach the file scan."""
    lines = read_table(spark, root, "seg_lines")
    for column, chosen in (("algo", algos), ("case_id", case_ids)):
        if chosen is not None:
            lines = lines.where(F.col(column).isin(list(dict.fromkeys(chosen))))
    return text.scan_wkt(lines)


def parsed_lines(spark: SparkSession, root: str, algos: Sequence[str] | None = None,
                 case_ids: Sequence[str] | None = None) -> DataFrame:
    return clean.parse_geometries(scanned_lines(spark, root, algos, case_ids))


def load_objects(spark: SparkSession, root: str, algos: Sequence[str] | None = None,
                 case_ids: Sequence[str] | None = None) -> DataFrame:
    """Accepted objects of the chosen algorithms and cases, parsed as they are read."""
    return clean.accepted(parsed_lines(spark, root, algos, case_ids))


def shared_objects(spark: SparkSession, root: str, algos: Sequence[str] | None = None,
                   case_ids: Sequence[str] | None = None) -> DataFrame:
    """Accepted objects written once as a table, for jobs that read them several times."""
    return materialize(load_objects(spark, root, algos, case_ids), "objects")


def _sides(spark, root, left_algo, right_algo):
    objs = shared_objects(spark, root, [left_algo, right_algo])
    return objs, objs.where(F.col("algo") == left_algo), objs.where(F.col("algo") == right_algo)


def _heatmap_params(objs, left_algo, right_algo, n):
    return tiling.heatmap_grid_params(extent.combined_extent(objs, left_algo, right_algo), n)


# ---------------------------------------------------------------------------
# scans and cleaning
# ---------------------------------------------------------------------------

def scan_wkt(spark: SparkSession, root: str) -> DataFrame:
    return scanned_lines(spark, root)


def scan_wkt_no_id(spark: SparkSession, root: str) -> DataFrame:
    return text.scan_wkt(read_table(spark, root, "seg_lines"), keep_id=False)


def scan_catalog(spark: SparkSession, root: str, algos=(LEFT, RIGHT), case_ids=None) -> DataFrame:
    return text.scan_catalog(read_table(spark, root, "seg_lines"), algos, case_ids)


def clean_geometries(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_geometries(scanned_lines(spark, root))


def dedupe_objects(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedupe_objects(load_objects(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return clean.reject_summary(clean.parse_geometries(scanned_lines(spark, root)))


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    return extent.envelopes(load_objects(spark, root))


def object_areas(spark: SparkSession, root: str) -> DataFrame:
    return load_objects(spark, root).select("line_id", "algo", "case_id", "kind", "area", "n_points")


def dataset_extent(spark: SparkSession, root: str) -> DataFrame:
    return extent.dataset_extent(load_objects(spark, root))


def combined_extent(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return extent.combined_extent(load_objects(spark, root, [left_algo, right_algo]), left_algo, right_algo)


# ---------------------------------------------------------------------------
# grids
# ---------------------------------------------------------------------------

def grid_heatmap(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    objs = load_objects(spark, root, [left_algo, right_algo])
    return tiling.heatmap_tiles(_heatmap_params(objs, left_algo, right_algo, n))


def grid_fixed(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, size=512) -> DataFrame:
    objs = load_objects(spark, root, [left_algo, right_algo])
    return tiling.fixed_grid_tiles(extent.combined_extent(objs, left_algo, right_algo), size)


def assign_tiles(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    return tiling.assign_tiles(L, R, _heatmap_params(objs, left_algo, right_algo, n))


def tile_occupancy(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    params = _heatmap_params(objs, left_algo, right_algo, n)
    return tiling.tile_occupancy(tiling.assign_tiles(L, R, params), params)


# ---------------------------------------------------------------------------
# joins
# ---------------------------------------------------------------------------

def _join(spark, root, left_algo, right_algo, predicate, distance=None, keep=("line_id", "id")):
    _, L, R = _sides(spark, root, left_algo, right_algo)
    return join.spatial_join(L, R, predicate, distance=distance, keep=keep)


def _pair_columns(df: DataFrame) -> DataFrame:
    return df.select("case_id", "left_line_id", "left_id", "right_line_id", "right_id")


def join_intersects(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "intersects"))


def join_adjacent(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "adjacent"))


def join_touches(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "touches"))


def join_crosses(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "crosses"))


def join_overlaps(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "overlaps"))


def join_disjoint(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "disjoint"))


def join_contains(spark: SparkSession, root: str, left_algo="tissue-v1", right_algo=RIGHT) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    return _pair_columns(cover.contained(L, R))


def join_within(spark: SparkSession, root: str, left_algo=RIGHT, right_algo="tissue-v1") -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    return cover.contained(R, L).select("case_id", *[F.col(f"{inner}_{c}").alias(f"{outer}_{c}") for inner, outer in
                                                     (("right", "left"), ("left", "right")) for c in ("line_id", "id")])


def join_equals(spark: SparkSession, root: str, left_algo="unet-v2", right_algo="unet-v3") -> DataFrame:
    return _pair_columns(_join(spark, root, left_algo, right_algo, "equals"))


def join_dwithin(spark: SparkSession, root: str, left_algo="nucdet-v1", right_algo=LEFT,
                 d: float = 10.0) -> DataFrame:
    out = _join(spark, root, left_algo, right_algo, "dwithin", distance=d)
    return out.select("case_id", "left_line_id", "left_id", "right_line_id", "right_id", "distance")


def join_self(spark: SparkSession, root: str, algo=LEFT) -> DataFrame:
    objs = shared_objects(spark, root, [algo])
    out = join.spatial_join(objs, objs, "intersects")
    return _pair_columns(out.where(F.col("left_line_id") != F.col("right_line_id")))


def _cuts(spark, root, algo):
    lines = cutting.planned_paths(read_table(spark, root, "cut_lines"))
    return lines, cutting.path_hits(lines, load_objects(spark, root, [algo]))


def join_crosses_lines(spark: SparkSession, root: str, algo=LEFT) -> DataFrame:
    """Pairs of a cutting path and a nucleus outline that it runs through and leaves."""
    _, hits = _cuts(spark, root, algo)
    return hits.where(F.col("contact") == "crossed").select("case_id", "cut_id", "line_id", "id")


def cut_line_damage(spark: SparkSession, root: str, algo=LEFT) -> DataFrame:
    """Length of every cutting path and how many nuclei it crosses, touches or lies within."""
    return cutting.damage(*_cuts(spark, root, algo))


# ---------------------------------------------------------------------------
# pair measures and heatmaps
# ---------------------------------------------------------------------------

def _scored_pairs(spark, root, left_algo, right_algo, predicate="intersects", keep=PAIR_KEYS):
    return heatmap.pair_scores(_join(spark, root, left_algo, right_algo, predicate, keep=keep))


def pair_areas(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _scored_pairs(spark, root, left_algo, right_algo, keep=("line_id",)).select(
        "case_id", "left_line_id", "right_line_id", "left_area", "right_area",
        "intersection_area", "union_area")


def pair_jaccard(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _scored_pairs(spark, root, left_algo, right_algo, keep=("line_id",)).select(
        "case_id", "left_line_id", "right_line_id", "jaccard")


def pair_dice(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    return _scored_pairs(spark, root, left_algo, right_algo, keep=("line_id",)).select(
        "case_id", "left_line_id", "right_line_id", "dice")


def _tagged_pairs(spark, root, left_algo, right_algo, n, predicate="intersects"):
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    params = _heatmap_params(objs, left_algo, right_algo, n)
    pairs = heatmap.pair_scores(join.spatial_join(L, R, predicate, keep=PAIR_KEYS))
    return heatmap.join_by_tile(pairs, params), params


def heatmap_tile_dice(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    ext = extent.combined_extent(objs, left_algo, right_algo)
    return heatmap.tile_dice(L, R, tiling.heatmap_grid_params(ext, n), ext)


def join_by_tile(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    tagged, _ = _tagged_pairs(spark, root, left_algo, right_algo, n)
    return tagged.select("case_id", "tile_id", "left_line_id", "right_line_id")


def heatmap_jaccard(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    tagged, _ = _tagged_pairs(spark, root, left_algo, right_algo, n)
    return heatmap.heatmap_mean(tagged, "jaccard")


def heatmap_dice(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    tagged, _ = _tagged_pairs(spark, root, left_algo, right_algo, n)
    return heatmap.heatmap_mean(tagged, "dice")


def heatmap_fill(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    tagged, params = _tagged_pairs(spark, root, left_algo, right_algo, n)
    return heatmap.heatmap_fill(params, heatmap.heatmap_mean(tagged, "jaccard"))


def heatmap_ranked(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, n=32) -> DataFrame:
    filled = heatmap_fill(spark, root, left_algo, right_algo, n)
    return (heatmap.heatmap_ranked(filled)
            .select("case_id", "rank", "tile_id", "xmin", "ymin", "xmax", "ymax", "value")
            .orderBy("case_id", "rank"))


def heatmap_partitioned(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, tilesize: int = 32,
                        partitioners: Sequence[str] = partitioned.PARTITIONERS) -> DataFrame:
    """Jaccard heatmaps on chosen tilings: finer tiles for crowded areas, a grid for small cases."""
    names = partitioned.check_partitioners(partitioners)
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    scored = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=PAIR_KEYS))
    return partitioned.heatmaps(objs, extent.combined_extent(objs, left_algo, right_algo), scored, names, tilesize)


# ---------------------------------------------------------------------------
# several predicates, projections and dataset pairs
# ---------------------------------------------------------------------------

PREPARED = ("intersects", "touches", "overlaps", "contains", "within", "equals")


def join_prepared(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                  predicates: Sequence[str] = PREPARED) -> DataFrame:
    """One scan, one grid and one exact test serve all the predicates."""
    preds = [join.check_predicate(p) for p in predicates]
    if "dwithin" in preds:
        raise ValueError("dwithin needs a distance; use join_dwithin")
    _, L, R = _sides(spark, root, left_algo, right_algo)
    facts = join.spatial_join(L, R, None, keep=("line_id",))
    hits = F.filter(F.array(*[F.when(join.predicate_column(p), F.lit(p)) for p in dict.fromkeys(preds)]),
                    lambda x: x.isNotNull())
    return facts.select(F.explode(hits).alias("predicate"), "case_id", "left_line_id", "right_line_id")


SCAN_FIELDS = text.SCAN_COLUMNS


def join_project(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                 left_fields: Sequence[str] = ("id", "wkt"), right_fields: Sequence[str] = ("id",)) -> DataFrame:
    """Intersecting pairs with only the chosen scanned fields of each side."""
    lf = list(left_fields) or list(SCAN_FIELDS)
    rf = list(right_fields) or list(SCAN_FIELDS)
    bad = [f for f in lf + rf if f not in SCAN_FIELDS]
    if bad:
        raise ValueError(f"unknown fields {bad}; expected names of {SCAN_FIELDS}")
    keep = list(dict.fromkeys(["line_id", *lf, *rf]))
    out = _join(spark, root, left_algo, right_algo, "intersects", keep=keep)
    # line ids lead every row already; a requested line_id field is not repeated
    return out.select("case_id", "left_line_id", "right_line_id",
                      *[f"left_{f}" for f in lf if f != "line_id"],
                      *[f"right_{f}" for f in rf if f != "line_id"])


def join_all_pairs(spark: SparkSession, root: str,
                   algos: Sequence[str] = ("wshed-v1", "unet-v2", "unet-v3")) -> DataFrame:
    """Intersecting pairs of every dataset pair i < j, labelled, concatenated."""
    names = list(dict.fromkeys(algos))
    objs = shared_objects(spark, root, names)
    parts = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            a, b = names[i], names[j]
            pj = join.spatial_join(objs.where(F.col("algo") == a), objs.where(F.col("algo") == b),
                                   "intersects", keep=("line_id",))
            parts.append(pj.select(F.lit(a).alias("left_algo"), F.lit(b).alias("right_algo"),
                                   "case_id", "left_line_id", "right_line_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# nearest neighbours and ranges
# ---------------------------------------------------------------------------

def knn_bounded(spark: SparkSession, root: str, left_algo="nucdet-v1", right_algo=LEFT,
                k: int = 3, limit: float = 20.0) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    return knn.knn_bounded(L, R, k, limit)


def knn_join(spark: SparkSession, root: str, left_algo="nucdet-v1", right_algo=LEFT, k: int = 5) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    return knn.knn_join(L, R, k)


def knn_self(spark: SparkSession, root: str, algo="nucdet-v1", k: int = 5) -> DataFrame:
    objs = shared_objects(spark, root, [algo])
    return knn.knn_join(objs, objs, k, exclude_self=True)


def range_query_window(spark: SparkSession, root: str, algo=RIGHT, case_id="SL-0000417-01-DX1",
                       window=(1000.0, 1000.0, 3000.0, 3000.0), predicate="intersects") -> DataFrame:
    objs = load_objects(spark, root, [algo], [case_id])
    return rng.range_query_window(objs, *window, predicate=predicate)


def range_query_rois(spark: SparkSession, root: str, algo=RIGHT) -> DataFrame:
    return rng.objects_in_rois(read_table(spark, root, "rois"), load_objects(spark, root, [algo]))


def nuclei_per_region(spark: SparkSession, root: str, region_algo="tissue-v1", algo=RIGHT) -> DataFrame:
    _, regions, nuclei = _sides(spark, root, region_algo, algo)
    facts = cover.outline_facts(regions, nuclei, keep=("line_id",))
    return agreement.per_region_counts(regions, facts)


# ---------------------------------------------------------------------------
# agreement of two segmentations
# ---------------------------------------------------------------------------

def best_match_jaccard(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    scored = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=("line_id",)))
    return agreement.best_match(L, scored)


def unmatched_objects(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    pairs = join.spatial_join(L, R, "intersects", keep=("line_id",))
    return agreement.unmatched(L, R, pairs)


def algo_agreement_summary(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    scored = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=("line_id",)))
    return agreement.agreement_summary(L, R, scored)


def roi_agreement(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT) -> DataFrame:
    _, L, R = _sides(spark, root, left_algo, right_algo)
    scored = heatmap.pair_scores(join.spatial_join(L, R, "intersects", keep=("line_id",)))
    return agreement.roi_agreement(read_table(spark, root, "rois"), L, scored)


def segmentation_score(spark: SparkSession, root: str, truth_algo=LEFT, found_algo=RIGHT,
                       threshold: float = 0.5) -> DataFrame:
    """Object-by-object score of one segmentation against a reference one, per case."""
    _, truth, found = _sides(spark, root, truth_algo, found_algo)
    scored = heatmap.pair_scores(join.spatial_join(truth, found, "intersects", keep=("line_id",)))
    return agreement.segmentation_score(truth, found, scored, threshold)


def consensus_nuclei(spark: SparkSession, root: str, algos: Sequence[str] = (LEFT, RIGHT, "unet-v3"),
                     threshold: float = 0.5) -> DataFrame:
    """Outlines of the same nucleus by several algorithms, grouped, with who found it."""
    objs = shared_objects(spark, root, algos)
    left, right = batch.pair_tagged(objs, algos)
    scored = heatmap.pair_scores(join.spatial_join(left, right, "intersects", keep=("line_id",)))
    return agreement.consensus(objs, scored, threshold)


def _points(spark, root, algo):
    return load_objects(spark, root, [algo]).where(F.col("kind") == "POINT").select(
        "line_id", "case_id", "xmin", "ymin", "xmax", "ymax")


def nucleus_clusters(spark: SparkSession, root: str, algo="nucdet-v1", radius: float = 40.0,
                     min_points: int = 8) -> DataFrame:
    """Dense clusters of detected nuclei, and the nuclei outside any."""
    return clusters.density_clusters(materialize(_points(spark, root, algo), "points"), radius, min_points)


def density_by_tissue(spark: SparkSession, root: str, algo="nucdet-v1") -> DataFrame:
    """Nuclei per square millimetre in each tissue class outlined on a slide."""
    return coverage.density_by_label(read_table(spark, root, "rois"), read_table(spark, root, "images"),
                                     materialize(_points(spark, root, algo), "points"))


def catalog_coverage(spark: SparkSession, root: str, algos: Sequence[str] = (LEFT, RIGHT)) -> DataFrame:
    names = list(dict.fromkeys(algos))
    cases = text.parse_case_list(read_table(spark, root, "case_list"))
    parsed = clean.parse_geometries(scanned_lines(spark, root, names))
    return agreement.catalog_coverage(cases, parsed, names)


# ---------------------------------------------------------------------------
# binary datasets
# ---------------------------------------------------------------------------

def convert_to_wkb(spark: SparkSession, root: str) -> DataFrame:
    """Accepted text objects as WKB with envelope columns (see write_wkb_dataset)."""
    objs = load_objects(spark, root)
    return wkbsrc.encode_wkb(objs).select("line_id", "algo", "case_id", "id", "wkb",
                                          "xmin", "ymin", "xmax", "ymax")


def parsed_blobs(spark: SparkSession, root: str, algos: Sequence[str] | None = None) -> DataFrame:
    blobs = read_table(spark, root, "seg_blobs")
    if algos is not None:
        blobs = blobs.where(F.col("algo").isin(list(dict.fromkeys(algos))))
    return wkbsrc.parse_wkb_column(blobs)


def scan_wkb(spark: SparkSession, root: str) -> DataFrame:
    return parsed_blobs(spark, root).select(
        "blob_id", "algo", "case_id", "kind", "n_points", "xmin", "ymin", "xmax", "ymax", "reject_reason")


def blob_objects(spark: SparkSession, root: str, algos: Sequence[str]) -> DataFrame:
    """Accepted WKB records as objects identified by blob_id (as line_id)."""
    return (clean.accepted(parsed_blobs(spark, root, algos))
            .withColumnRenamed("blob_id", "line_id")
            .withColumn("id", F.col("line_id").cast("string")))


def heatmap_from_wkb(spark: SparkSession, root: str, left_algo="blobseg-a", right_algo="blobseg-b",
                     n: int = 32) -> DataFrame:
    objs = materialize(blob_objects(spark, root, [left_algo, right_algo]), "objects")
    L = objs.where(F.col("algo") == left_algo)
    R = objs.where(F.col("algo") == right_algo)
    return heatmap_of(L, R, extent.combined_extent(objs, left_algo, right_algo), n)


def heatmap_of(L: DataFrame, R: DataFrame, ext: DataFrame, n: int = 32,
               predicate: str = "intersects") -> DataFrame:
    """Filled Jaccard heatmap of two object sets over their per-case grids."""
    params = tiling.heatmap_grid_params(ext, n)
    pairs = heatmap.pair_scores(join.spatial_join(L, R, predicate, keep=PAIR_KEYS))
    tagged = heatmap.join_by_tile(pairs, params)
    return heatmap.heatmap_fill(params, heatmap.heatmap_mean(tagged, "jaccard"))


# ---------------------------------------------------------------------------
# segmentation documents
# ---------------------------------------------------------------------------

def imported_documents(spark: SparkSession, root: str, execution_id=None, case_id=None) -> DataFrame:
    return documents.import_documents(read_table(spark, root, "seg_docs"), read_table(spark, root, "images"),
                                      execution_id, case_id)


def import_segmentations(spark: SparkSession, root: str, execution_id=None, case_id=None) -> DataFrame:
    """Imported documents (catalog files are written by documents.write_catalog)."""
    return imported_documents(spark, root, execution_id, case_id).select(*documents.IMPORT_COLUMNS)


def heatmap_from_documents(spark: SparkSession, root: str, left_execution="run-seg-alpha-0310",
                           right_execution="run-seg-beta-0422", n: int = 32) -> DataFrame:
    imp = imported_documents(spark, root).where(
        F.col("execution_id").isin(left_execution, right_execution))
    objs = materialize(documents.as_objects(imp), "objects")
    L = objs.where(F.col("algo") == left_execution)
    R = objs.where(F.col("algo") == right_execution)
    return heatmap_of(L, R, extent.combined_extent(objs, left_execution, right_execution), n)


# ---------------------------------------------------------------------------
# batch runs and written outputs
# ---------------------------------------------------------------------------

def listed_cases(spark: SparkSession, root: str) -> DataFrame:
    return text.parse_case_list(read_table(spark, root, "case_list"))


def heatmap_batch(spark: SparkSession, root: str, algos: Sequence[str] = (LEFT, RIGHT),
                  case_ids: Sequence[str] | None = None, metric: str = "jaccard",
                  predicate: str = "intersects", n: int = 32) -> DataFrame:
    """Ranked heatmaps for every listed case and algorithm pair (see run_heatmap_batch)."""
    heatmap.check_metric(metric)
    join.check_predicate(predicate)
    if n is None or int(n) < 2:
        raise ValueError("the heatmap grid needs n >= 2")
    return batch.batch_heatmaps(_batch_objects(spark, root, algos, case_ids), list(dict.fromkeys(algos)),
                                metric, predicate, n)


def _batch_lines(spark, root, algos, case_ids) -> DataFrame:
    lines = scanned_lines(spark, root, algos, case_ids)
    if case_ids is None:  # unlisted cases are dropped before their lines are parsed
        lines = lines.join(listed_cases(spark, root), "case_id", "left_semi")
    return lines


def _batch_objects(spark, root, algos, case_ids) -> DataFrame:
    return materialize(clean.accepted(clean.parse_geometries(_batch_lines(spark, root, algos, case_ids))), "objects")


def heatmap_batch_tile_dice(spark: SparkSession, root: str) -> DataFrame:
    """Heatmaps of every pair of three algorithms by the Dice score of each tile's united objects."""
    return heatmap_batch(spark, root, (LEFT, RIGHT, "unet-v3"), metric="tile_dice")


def run_heatmap_batch(spark: SparkSession, root: str, out_root: str, job_id: str | None = None,
                      algos: Sequence[str] = (LEFT, RIGHT), case_ids: Sequence[str] | None = None,
                      metric: str = "jaccard", predicate: str = "intersects", n: int = 32,
                      catalog: str | None = None, force: bool = False) -> str:
    """The command-line job: compute all heatmaps, write them, return the job folder.

    Lines come from the text files ``catalog/algo/case_id`` if given (missing
    ones are skipped), else from the ``seg_lines`` table; cases default to the
    case list in ``root``.  Rejected lines are quarantined as Parquet under
    ``job_folder/_rejected``; cases whose grid step would be below one pixel get
    no heatmap and are named in ``job_folder/_without_grid``.  The folder of a
    finished job is only replaced by ``force``, that of a stopped one always.
    """
    heatmap.check_metric(metric)
    join.check_predicate(predicate)
    if n is None or int(n) < 2:
        raise ValueError("the heatmap grid needs n >= 2")
    if job_id and not force and batch.finished(spark, f"{out_root.rstrip('/')}/{job_id}"):
        raise FileExistsError(f"job {job_id} has finished; force replaces its folder")
    names = list(dict.fromkeys(algos))
    if catalog is None:
        lines = _batch_lines(spark, root, names, case_ids)
    else:
        lines = text.scan_wkt(text.read_catalog_files(spark, catalog, names, case_ids))
        if case_ids is None:
            lines = lines.join(listed_cases(spark, root), "case_id", "left_semi")
    parsed = materialize(clean.parse_geometries(lines), "objects")
    objs = clean.accepted(parsed)
    job_dir = batch.write_heatmaps(batch.batch_heatmaps(objs, names, metric, predicate, n), out_root, job_id)
    clean.rejected(parsed).write.parquet(f"{job_dir}/_rejected")
    batch.cases_without_grid(objs, names, n).coalesce(1).write.option("sep", "\t").csv(
        f"{job_dir}/_without_grid")
    discard(parsed)
    return job_dir


def write_heatmap(spark: SparkSession, root: str, out_root: str | None = None, job_id: str | None = None,
                  left_algo=LEFT, right_algo=RIGHT, n: int = 32) -> DataFrame:
    """Write the ranked heatmaps as TSV files and return the written lines, typed."""
    ranked = heatmap_ranked(spark, root, left_algo, right_algo, n).select(
        "case_id", F.lit(left_algo).alias("left_algo"), F.lit(right_algo).alias("right_algo"),
        "rank", "tile_id", "xmin", "ymin", "xmax", "ymax", "value")
    job_dir = batch.write_heatmaps(ranked, out_root or batch.default_output_root(spark), job_id)
    return batch.read_heatmaps(spark, job_dir)


def export_pairs(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                 predicate: str = "intersects", size: int = 512) -> DataFrame:
    """Pairs of a predicate join per fixed-grid tile, with both objects, areas and scores.

    ``batch.export_lines`` renders these rows as the TSV records of the
    spatial join job.
    """
    p = join.check_predicate(predicate)
    objs, L, R = _sides(spark, root, left_algo, right_algo)
    keep = ("line_id", "id", "wkt", "algo", "xmin", "ymin", "xmax", "ymax")
    pairs = heatmap.pair_scores(join.spatial_join(L, R, p, keep=keep))
    tiled = batch.pairs_by_fixed_tile(pairs, extent.combined_extent(objs, left_algo, right_algo), size)
    return tiled.select(*batch.EXPORT_COLUMNS)


# ---------------------------------------------------------------------------
# streams
# ---------------------------------------------------------------------------

def _stream_folder(spark: SparkSession, name: str) -> str:
    import uuid

    return f"{batch.checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stream_import_segmentations(spark: SparkSession, root: str, out_root: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Run the document import stream over everything delivered so far; return the result table."""
    out = out_root or _stream_folder(spark, "import-stream")
    images = read_table(spark, root, "images")
    q = docstream.start_import(spark, f"{root.rstrip('/')}/seg_docs.parquet", images, out,
                               f"{out}/_checkpoint", files_per_batch)
    q.awaitTermination()
    return docstream.imported_table(spark, out)


def stream_heatmap_new_cases(spark: SparkSession, root: str, left_execution="run-seg-alpha-0310",
                             right_execution="run-seg-beta-0422", n: int = 32,
                             out_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Import documents as they arrive and refresh the heatmap of every case a batch touches."""
    out = out_root or _stream_folder(spark, "heatmap-stream")
    images = read_table(spark, root, "images")

    def refresh(imp, batch_id):
        touched = (imp.where(F.col("reject_reason").isNull()
                             & F.col("execution_id").isin(left_execution, right_execution))
                   .select("case_id").distinct())
        if not touched.isEmpty():
            docstream.refresh_heatmaps(spark, out, touched, left_execution, right_execution, n)

    q = docstream.start_import(spark, f"{root.rstrip('/')}/seg_docs.parquet", images, out,
                               f"{out}/_checkpoint", files_per_batch, on_batch=refresh)
    q.awaitTermination()
    return docstream.heatmap_table(spark, out)


# ---------------------------------------------------------------------------
# adaptive tiles over both datasets of each case
# ---------------------------------------------------------------------------

def _both(spark, root, left_algo, right_algo):
    """Envelopes of both datasets, written once; tiles need no shapes."""
    return materialize(load_objects(spark, root, [left_algo, right_algo]).select(
        "case_id", "line_id", "xmin", "ymin", "xmax", "ymax"), "envelopes")


def tiles_strip(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, size: int = 512) -> DataFrame:
    return adaptive.tiles_strip(_both(spark, root, left_algo, right_algo), size)


def tiles_strip_approx(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                       size: int = 512) -> DataFrame:
    return adaptive.tiles_strip_approx(_both(spark, root, left_algo, right_algo), size)


def tiles_str(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, size: int = 512) -> DataFrame:
    return adaptive.tiles_str(_both(spark, root, left_algo, right_algo), size)


def tiles_str_approx(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                     size: int = 512) -> DataFrame:
    return adaptive.tiles_str_approx(_both(spark, root, left_algo, right_algo), size)


def tiles_quad_tree(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, size: int = 512,
                    max_depth: int = 8) -> DataFrame:
    return adaptive.tiles_quad_tree(_both(spark, root, left_algo, right_algo), size, max_depth)


def tiles_binary_space(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT,
                       size: int = 512) -> DataFrame:
    return adaptive.tiles_binary_space(_both(spark, root, left_algo, right_algo), size)


def tiles_hilbert(spark: SparkSession, root: str, left_algo=LEFT, right_algo=RIGHT, size: int = 512) -> DataFrame:
    return adaptive.tiles_hilbert(_both(spark, root, left_algo, right_algo), size)


# ---------------------------------------------------------------------------
# object statistics
# ---------------------------------------------------------------------------

def nucleus_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per algorithm and case: object count, total and mean area, and area quartiles.

    The quartiles come from mergeable sketches (``percentile_approx``), so
    a case holding a large share of all objects is summarised map-side.
    """
    objs = load_objects(spark, root).where(F.col("area") > 0)
    return objs.groupBy("algo", "case_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("area").alias("total_area"),
        F.avg("area").alias("mean_area"),
        F.percentile_approx("area", [0.25, 0.5, 0.75], 10000).alias("_q"),
        F.avg("n_points").alias("mean_points"),
    ).select("algo", "case_id", "n_objects", "total_area", "mean_area",
             F.col("_q")[0].alias("p25_area"), F.col("_q")[1].alias("median_area"),
             F.col("_q")[2].alias("p75_area"), "mean_points")
