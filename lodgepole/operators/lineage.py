"""Cutting lineage where an intermediate result feeds two branches of one plan.

When a DataFrame is consumed twice (an aggregate joined back to its own rows), Spark plans
its whole upstream twice unless both branches happen to be identical.  Checkpointing it
once writes it to the cluster's checkpoint folder and lets both branches read the stored
result; it also bounds the work redone if an executor is lost later in the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses `spark.checkpoint.dir` when the cluster names one; only when it is unset does it
    fall back to a folder inside the warehouse, which is shared storage on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def reuse(df: DataFrame) -> DataFrame:
    """Compute `df` once into the checkpoint folder and return a DataFrame reading it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
