"""Continuous import of segmentation documents, and heatmaps kept current.

Documents are read as a file stream in delivery order.  Each micro-batch
is imported with the batch rules (first delivery per document, image
sizes looked up per case) and then reduced to documents not imported by an
earlier batch, with an anti-join against the output table itself rather
than with streaming state, so the dedup memory does not grow with the
stream.  A batch writes its rows under ``batch=<id>`` with overwrite, so a
batch replayed after a restart replaces its own partial output and never
adds rows twice; the source offsets live in the checkpoint folder.
Nothing is dropped for arriving late: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.operators import extent, heatmap, join, tiling
from tilewise.sources.documents import IMPORT_COLUMNS, as_objects, import_documents

HEATMAP_SCHEMA = ("case_id string, tile_id bigint, xmin double, ymin double, xmax double, ymax double, "
                  "value double, n_pairs bigint")


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    done = [st.getPath().getName() for st in fs.listStatus(p)
            if st.getPath().getName().startswith("batch=")
            and int(st.getPath().getName()[len("batch="):]) < batch_id]
    if not done:
        return None
    return spark.read.parquet(*[f"{path}/{d}" for d in done]).select("doc_id")


def import_batch(batch: DataFrame, batch_id: int, images: DataFrame, out_root: str) -> DataFrame:
    """Import one micro-batch; write new documents; return what was written."""
    spark = batch.sparkSession
    imp = import_documents(batch, images)
    seen = [_earlier(spark, f"{out_root}/{t}", batch_id) for t in ("imported", "rejected")]
    for s in seen:
        if s is not None:
            imp = imp.join(s, "doc_id", "left_anti")
    imp = imp.persist()
    (imp.where(F.col("reject_reason").isNull()).select(*IMPORT_COLUMNS, "geom")
     .write.mode("overwrite").parquet(f"{out_root}/imported/batch={batch_id}"))
    (imp.where(F.col("reject_reason").isNotNull()).select(*IMPORT_COLUMNS)
     .write.mode("overwrite").parquet(f"{out_root}/rejected/batch={batch_id}"))
    return imp


def start_import(spark: SparkSession, docs_path: str, images: DataFrame, out_root: str,
                 checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                 on_batch=None):
    """Start the import stream; returns the StreamingQuery.

    ``on_batch(imported_df, batch_id)`` runs after each batch is written.
    """
    schema = spark.read.parquet(docs_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(docs_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        # a single delivered file: stream its folder, restricted to that name
        reader = reader.option("pathGlobFilter", p.getName())
        docs_path = p.getParent().toString()
    stream = reader.parquet(docs_path)

    def process(batch_df, batch_id):
        imp = import_batch(batch_df, batch_id, images, out_root)
        if on_batch is not None:
            on_batch(imp, batch_id)
        imp.unpersist()

    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def imported_table(spark: SparkSession, out_root: str) -> DataFrame:
    """All imported documents so far (accepted and rejected), one row per doc_id."""
    parts = []
    for t in ("imported", "rejected"):
        try:
            parts.append(spark.read.parquet(f"{out_root}/{t}").select(*IMPORT_COLUMNS))
        except Exception as e:  # a table that has not been written yet
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
    if not parts:
        return spark.createDataFrame([], "doc_id string, execution_id string, case_id string, "
                                         "n_points bigint, xmin double, ymin double, xmax double, "
                                         "ymax double, reject_reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heatmap_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The heatmaps so far; no rows as long as no case has polygons of both runs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_root}/heatmaps")
    # the schema is given: case ids may look like numbers or dates
    table = spark.read.schema(HEATMAP_SCHEMA)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return table.parquet(path.toString())
    return spark.createDataFrame([], HEATMAP_SCHEMA)


def refresh_heatmaps(spark: SparkSession, out_root: str, touched: DataFrame, left_execution: str,
                     right_execution: str, n: int = 32) -> None:
    """Recompute the heatmaps of the touched cases where both runs have polygons.

    Only the touched cases are read and written (dynamic partition
    overwrite by case), so each new batch costs its cases, not the stream.
    """
    imported = spark.read.parquet(f"{out_root}/imported")
    objs = as_objects(imported.where(F.col("execution_id").isin(left_execution, right_execution))
                      .withColumn("reject_reason", F.lit(None).cast("string")))
    objs = objs.join(touched, "case_id", "left_semi")
    L = objs.where(F.col("algo") == left_execution)
    R = objs.where(F.col("algo") == right_execution)
    ext = extent.combined_extent(objs, left_execution, right_execution)
    params = tiling.heatmap_grid_params(ext, n, skip_small=True)
    pairs = heatmap.pair_scores(join.spatial_join(
        L, R, "intersects", keep=("line_id", "xmin", "ymin", "xmax", "ymax")))
    filled = heatmap.heatmap_fill(params, heatmap.heatmap_mean(heatmap.join_by_tile(pairs, params), "jaccard"))
    (filled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("case_id").parquet(f"{out_root}/heatmaps"))
