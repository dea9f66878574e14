"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_decides_on_what_the_last_one_kept(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("kept", F.lit(1))
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, root).cache()
            if name != corpus_pipeline.STAGES[-1][0]:
                assert found.columns == docs.columns, name
                assert 0 < found.count() <= docs.count()
            docs = found
        assert docs.columns[-1] == "copy" and docs.count() > 0
