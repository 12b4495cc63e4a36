"""Shared-storage helpers: folders of one run, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.operators.lineage import checkpoint_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A path for files of one run, new at every call, in the cluster's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows, else unchanged.

    Beyond the limit Spark joins by shuffling, with the same result.  `df` should be stored
    already (checkpointed or read from a table), since its rows are counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
