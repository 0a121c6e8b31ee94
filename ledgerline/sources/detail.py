"""The detail layer as given: one Parquet file or folder per table, named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLES


def read_detail(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with the declared columns and types."""
    spec = TABLES[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw extract table: text columns named as in the file header, plus LINE_NO."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Detail:
    """Lazy accessors for the five detail tables the marts read."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES and TABLES[name].layer == "ds":
            return read_detail(self.spark, self.source_dir, name)
        raise AttributeError(name)
