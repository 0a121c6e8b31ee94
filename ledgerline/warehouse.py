"""Parquet-backed warehouse: the ``ds`` detail layer, the ``dm`` marts and the
``logs`` audit table under one root folder.

Writes follow the marts' grain:

* ``overwrite``: a whole table (loads). The new contents go to a staging
  folder first, because the merge reads the table it replaces.
* ``replace_partitions``: recompute a set of days or one report period.
  Partitions with new rows are swapped in by dynamic partition overwrite;
  partitions in scope that got no rows are emptied together in one
  statement, so that a rerun with fewer postings leaves no stale day behind.
* ``append``: the audit log.

One writer per table is assumed; the final swap of a whole-table overwrite
is not atomic.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import TABLES, TableSpec
from ledgerline.sources.detail import read_detail

TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Shuffled bytes that one task of a write takes. It sorts its rows by partition, and they are over ten times
# as large in memory.
WRITE_TASK_SIZE = "16m"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs keep their tables under: the session's checkpoint
    folder (``spark.checkpoint.dir``), else its SQL warehouse folder."""
    root = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not root:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir names a shared folder")
    return root.rstrip("/")


def new_warehouse_root(spark: SparkSession, label: str) -> str:
    return f"{work_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change one setting of the session for the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def small_write_tasks(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution make write tasks of WRITE_TASK_SIZE, unless the session names a size itself."""
    if spark.conf.get(TASK_SIZE_SETTING, None) is not None:
        yield
        return
    with session_setting(spark, TASK_SIZE_SETTING, WRITE_TASK_SIZE):
        yield


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


class Warehouse:
    """Tables of one deployment, stored as Parquet folders under ``root``.

    With a ``source_dir``, detail tables that nothing has written yet are read
    where they were delivered, so nothing is copied before a load replaces them.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_dir = source_dir
        self._made: list[str] = []

    # ------------------------------------------------------------------ paths
    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def path(self, name: str) -> str:
        spec = self.spec(name)
        return f"{self.root}/{spec.layer}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    # ------------------------------------------------------------------ reads
    def read(self, name: str) -> DataFrame:
        spec = self.spec(name)
        if not self.exists(name):
            if self.source_dir and spec.layer == "ds" and path_exists(self.spark, f"{self.source_dir}/{name}.parquet"):
                return read_detail(self.spark, self.source_dir, name)
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.schema(spec.schema).parquet(self.path(name))
        return df.select(*spec.column_names)

    # ----------------------------------------------------------------- writes
    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.spec(name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def _clustered(self, name: str, df: DataFrame) -> DataFrame:
        """Gather each partition's rows into few files before a partitioned write.
        The rebalance hint lets adaptive execution split a heavy day across tasks
        and merge light ones, so a day-partitioned table gets neither tasks x days
        small files nor one oversized task for a busy day."""
        parts = self.spec(name).partition_by
        return df.hint("rebalance", *parts) if parts else df

    def stage(self, df: DataFrame) -> DataFrame:
        """Write df to a staging folder made by this run and read it back, cutting lineage."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, path: str) -> None:
        """Remove one staging folder that this object wrote."""
        self._made.remove(path)
        p, fs = _hadoop_path(self.spark, path)
        fs.delete(p, True)

    def cleanup(self) -> None:
        """Remove the staging folders this object wrote."""
        for path in list(self._made):
            self._remove(path)

    def overwrite(self, name: str, df: DataFrame, reads_target: bool = True) -> int:
        """Replace a whole table; returns the number of rows written. A frame that
        reads the table it replaces is staged first."""
        conformed = self._clustered(name, self._conform(name, df))
        staged = self.stage(conformed) if reads_target else conformed
        own = self._made[-1] if reads_target else None  # other staged frames may still be read
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        # Static mode whatever the session says: a whole-table overwrite drops every old partition.
        writer = (
            staged.observe(obs, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        spec = self.spec(name)
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        with small_write_tasks(self.spark):
            writer.parquet(self.path(name))
        if reads_target:
            self._remove(own)
        return int(obs.get["n"])

    def append(self, name: str, df: DataFrame) -> None:
        df = self._conform(name, df)
        spec = self.spec(name)
        writer = df.write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, scope: Column) -> int:
        """Make the partitions selected by ``scope`` hold exactly ``df``'s rows.

        ``scope`` is a predicate on the partition columns; every row of ``df``
        must satisfy it. Returns the number of rows written.
        """
        spec = self.spec(name)
        parts = list(spec.partition_by)
        before = self.partitions(name, scope)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        out = self._clustered(name, self._conform(name, df)).observe(
            obs,
            F.count(F.lit(1)).alias("n"),
            F.collect_set(F.struct(*parts)).alias("parts"),
        )
        with small_write_tasks(self.spark):
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*parts)
                .parquet(self.path(name))
            )
        metrics = obs.get
        written = {tuple(r) for r in metrics["parts"]}
        stale = sorted(before - written)
        if stale:
            self._clear_partitions(name, stale)
        return int(metrics["n"])

    def partitions(self, name: str, scope: Column | None = None) -> set[tuple]:
        """Partition values in ``scope`` that hold rows; partitions outside it are not opened."""
        if not self.exists(name):
            return set()
        rows = self.read(name) if scope is None else self.read(name).where(scope)
        return {tuple(r) for r in rows.select(*self.spec(name).partition_by).distinct().collect()}

    def _clear_partitions(self, name: str, values: list[tuple]) -> None:
        """Empty the given partitions in one statement: a scratch table that lists exactly these
        partitions, where they are stored, is overwritten with nothing."""
        spec = self.spec(name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        table = f"ledgerline_{name}_{uuid.uuid4().hex[:8]}"
        data = [f.name for f in spec.schema.fields if f.name not in spec.partition_by]
        nothing = self.spark.createDataFrame([], spec.schema).select(*data, *spec.partition_by)
        self.stage(nothing)
        home = self._made[-1]
        self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY ({', '.join(spec.partition_by)}) LOCATION '{home}'")
        try:
            listed = []
            for value in values:
                pairs = list(zip(spec.partition_by, value))
                folder = "/".join(f"{c}={v}" for c, v in pairs)
                listed.append(f"PARTITION ({', '.join(f'{c} = {_literal(v)}' for c, v in pairs)}) LOCATION '{self.path(name)}/{folder}'")
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(listed)}")
            with session_setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "static"):
                nothing.write.mode("overwrite").insertInto(table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self._remove(home)

    def register_tables(self, prefix: str = "") -> list[str]:
        """Declare every table in the session catalog: one database per layer
        (``ds``, ``dm``, ``logs``, each with ``prefix``) holding external Parquet
        tables over this warehouse's folders, partitioned as stored. Returns the
        qualified table names."""
        names = []
        for spec in TABLES.values():
            db = f"{prefix}{spec.layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{spec.layer}'")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
            parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
            qualified = f"{db}.{spec.name}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{parts} LOCATION '{self.path(spec.name)}'"
            )
            if spec.partition_by and self.exists(spec.name):
                self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            names.append(qualified)
        return names

    def reset(self) -> None:
        """Start the detail, mart and log layers afresh: every table becomes empty."""
        for name, spec in TABLES.items():
            self.copy_from(name, self.spark.createDataFrame([], spec.schema))

    def copy_from(self, name: str, df: DataFrame) -> None:
        """Initialise a table from another source (no self-read, so no staging)."""
        spec = self.spec(name)
        writer = (
            self._clustered(name, self._conform(name, df)).write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        with small_write_tasks(self.spark):
            writer.parquet(self.path(name))
