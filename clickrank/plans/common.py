"""Shared plumbing for the jobs: reading the input folder and storing tables.

A job takes the folder holding the raw tables (``<name>.parquet`` each) and
returns a DataFrame.  Jobs that must persist results write below the shared work
folder (``spark.checkpoint.dir``); each write goes to a fresh folder, and a
stored table is reused only once Spark has committed it (``_SUCCESS``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickrank.context import input_fingerprint, job_path
from clickrank.operators.catalog import load_catalog
from clickrank.sources.tables import find_table, load_table


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "train_sessions")


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "test_sessions")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "item_catalog")


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog items with their language."""
    return load_catalog(catalog(spark, data_dir))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "word_vectors")


def session_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "session_risk")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp, hp.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, base: str) -> list[str]:
    """Sub-folders of ``base`` that hold a committed Spark write, oldest first."""
    hp, fs = _fs(spark, base)
    if not fs.exists(hp):
        return []
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(base.rstrip("/") + "/*/_SUCCESS")) or []
    return [path for _, path in sorted((st.getModificationTime(), str(st.getPath().getParent().toString())) for st in found)]


def stored_table(
    spark: SparkSession,
    name: str,
    data_dir: str,
    inputs: list[str],
    build: Callable[[], DataFrame],
    partition_by: str | None = None,
    force: bool = False,
) -> str:
    """Path of a committed copy of ``build()``, written once per input version.

    The key combines the input tables' paths, sizes and modification times.  A
    stopped write leaves an uncommitted folder that is never read; the next run
    writes a new folder, so a reader always sees exactly one complete table.
    """
    key = input_fingerprint(spark, *[find_table(spark, data_dir, t) for t in inputs])
    base = job_path(spark, "tables", f"{name}-{key}")
    runs = [] if force else committed_runs(spark, base)
    if runs:
        return runs[-1]
    path = f"{base}/{uuid.uuid4().hex[:12]}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def write_run(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet", partition_by: str | None = None, **options) -> str:
    """Write ``df`` to a new folder for this run and return its path."""
    path = job_path(spark, "runs", name, uuid.uuid4().hex[:12])
    writer = df.write.mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format(fmt).save(path)
    return path
