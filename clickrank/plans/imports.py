"""Jobs that bring data in from the text formats in which it usually arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.context import run_path
from clickrank.plans import common
from clickrank.sources.tables import read_sessions, read_word_vectors, write_session_lines, write_word_vectors


def import_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sessions exported to gzipped JSON Lines and imported again, numbered by line; the imported table is stored."""
    folder = run_path(spark, "session-files") + ".jl"
    write_session_lines(common.train(spark, data_dir), folder)
    return spark.read.parquet(common.write_run(read_sessions(spark, folder), spark, "imports/sessions"))


IMPORT_SESSION_FILES_SQL = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS seq, user_history, item_bought FROM train_sessions
"""


def import_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors exported to one text file for each language and imported again; the imported table is stored."""
    folder = run_path(spark, "vector-files")
    write_word_vectors(common.word_vectors(spark, data_dir), folder)
    return spark.read.parquet(common.write_run(read_word_vectors(spark, folder + "#"), spark, "imports/word_vectors"))


IMPORT_WORD_VECTORS_SQL = """
SELECT lang, token, vector FROM word_vectors WHERE NOT regexp_matches(token, '[\\n\\r]')
"""
