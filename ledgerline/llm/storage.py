"""Materialised intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def settle(df: DataFrame) -> DataFrame:
    """Compute df once and keep it in the cluster's shared checkpoint folder.

    The folder comes from the session (`spark.checkpoint.dir`, or an earlier
    `setCheckpointDir`); without one there is no place that every executor can
    read, so the call fails.
    """
    return df.checkpoint()


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
