"""Intermediate results on storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It is the one in ``spark.checkpoint.dir``; a session without one (a local
    test) gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and go on from the written rows."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
