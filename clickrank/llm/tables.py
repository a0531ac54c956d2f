"""Reading the corpus tables and cutting the lineage of intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.context import run_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor never repeats the work before this point.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
