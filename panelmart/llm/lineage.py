"""Keeping a result that several later steps read."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def use_shared_folder(spark: SparkSession) -> None:
    """Store results in the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all nodes")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)


def keep_result(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared folder.

    Later steps read the stored rows, also after the loss of executors.
    """
    use_shared_folder(df.sparkSession)
    return df.checkpoint()
