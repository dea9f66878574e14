"""Session defaults and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are tuned for; callers may override any of them.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # geometry rows can be large (outlines of thousands of vertices)
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "tilewise", **conf) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


_SHIPPED: set = set()


def ensure_workers(spark: SparkSession) -> None:
    """Once per Spark context, ship this package unless it is installed.

    A package imported from a source tree (not an installed distribution)
    is zipped and added to the session so that executors can import it.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    import importlib.metadata

    try:
        importlib.metadata.distribution("tilewise")
    except importlib.metadata.PackageNotFoundError:
        ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that lack it.

    On a cluster the package is normally installed on every node or passed
    with ``--py-files``; this adds a zip of the installed package to the
    session when the workers cannot see it.
    """
    import os
    import shutil
    import tempfile

    import tilewise

    pkg = os.path.dirname(os.path.abspath(tilewise.__file__))
    out = tempfile.mkdtemp(prefix="tilewise-pkg-")
    zpath = shutil.make_archive(os.path.join(out, "tilewise"), "zip",
                                root_dir=os.path.dirname(pkg), base_dir="tilewise")
    spark.sparkContext.addPyFile(zpath)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by writing tables under this folder, which on a
    cluster must be shared storage, so a cluster session without it is an
    error.  A local session without it gets a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master.startswith("local-cluster") or not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tilewise-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage (iterative jobs) and survives the loss of executors,
    unlike a cache.  The folder is removed by ``discard``, or when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tilewise-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    hadoop_path, fs = _hadoop(spark, path)
    fs.deleteOnExit(hadoop_path)
    out = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[id(out)] = (weakref.ref(out), path)
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the files behind tables that ``materialize`` returned in this run.

    Only for tables that nothing reads any more; other DataFrames are ignored.
    """
    for df in tables:
        ref, path = _WRITTEN.pop(id(df), (None, None))
        if ref is not None and ref() is df:
            hadoop_path, fs = _hadoop(df.sparkSession, path)
            fs.delete(hadoop_path, True)


# folders that materialize made, by the identity of the DataFrame it returned
_WRITTEN: dict = {}


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
