"""Readers of the raw tables, always with an explicit schema.

Inputs may be Parquet (one file or folder per table) or JSON Lines, optionally
gzipped.  For JSON Lines the session
number ``seq`` is the 0-based line number; it is assigned once, right after the
scan, before any shuffle can reorder rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.context import path_exists

TABLE_SCHEMAS = {
    "train_sessions": schemas.TRAIN_SESSIONS,
    "test_sessions": schemas.TEST_SESSIONS,
    "item_catalog": schemas.CATALOG,
    "word_vectors": schemas.WORD_VECTORS,
    "session_risk": schemas.SESSION_RISK,
}

#: Sessions that one exported file holds.
SESSIONS_IN_FILE = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """The table's Parquet path, or that of its JSON Lines file or folder if only this exists."""
    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        for ending in (".jl.gz", ".jsonl.gz", ".json.gz", ".jl", ".jsonl", ".json"):
            other = path.removesuffix(".parquet") + ending
            if path_exists(spark, other):
                return other
    return path


def number_lines(df: DataFrame, name: str = "seq") -> DataFrame:
    """``df``, read from text files, with each row's 0-based line number over all files in order of path.

    Spark reads a file in splits.  Rows are counted by split, and each split starts
    where those before it end, so only one count for each split is gathered.
    """
    split = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    sizes = split.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return split.join(F.broadcast(offsets), ["_file", "_start"]).select((F.col("_id") + F.col("_offset")).alias(name), *df.columns)


def _is_json(path: str) -> bool:
    p = path.lower()
    return p.endswith((".jl", ".jl.gz", ".jsonl", ".jsonl.gz", ".json", ".json.gz"))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if _is_json(path):
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(path)


def read_sessions(spark: SparkSession, path: str, labelled: bool = True, nrows: int | None = None) -> DataFrame:
    """Session histories: ``seq, user_history[, item_bought]``.

    A Parquet input carries ``seq``.  A JSON Lines input has no id column, so
    ``seq`` becomes the line number, counted over all files of a folder.
    ``nrows`` keeps the first ``nrows`` sessions.
    """
    schema = schemas.TRAIN_SESSIONS if labelled else schemas.TEST_SESSIONS
    if _is_json(path):
        raw_schema = schemas.StructType([f for f in schema.fields if f.name != "seq"])
        df = spark.read.schema(raw_schema).json(path)
        df = number_lines(df)
    else:
        df = spark.read.schema(schema).parquet(path)
    if nrows is not None:
        df = df.where(F.col("seq") < nrows)
    return df


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalog listings (may contain identical duplicate rows)."""
    return _read(spark, path, schemas.CATALOG)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Word vectors as ``lang, token, vector``.

    Parquet or JSON tables are read directly.  Text files in the word2vec layout (see
    :func:`write_word_vectors`) need their language, given as ``path#lang`` or by
    folders named ``lang=<language>`` below ``path#``.
    """
    if "#" not in path:
        return _read(spark, path, schemas.WORD_VECTORS)
    folder, lang = path.rsplit("#", 1)
    lines = spark.read.text(folder)
    return _parsed_vectors(lines.withColumn("lang", F.lit(lang)) if lang else lines.withColumn("lang", F.col("lang").cast("string")))


def _parsed_vectors(lines: DataFrame) -> DataFrame:
    """lang, token, vector of the lines (lang, value) of word2vec text files.

    Each file's first line says how many values a vector has.  Lines are cut from the
    right, so a token may hold spaces or look like a number.
    """
    row = F.monotonically_increasing_id().alias("_id")
    rows = lines.select("lang", F.split(F.rtrim("value"), " ").alias("_parts"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), row)
    heads = rows.where("_start = 0").groupBy("_file").agg(F.min(F.struct("_id", "_parts")).alias("_head"))
    heads = heads.select("_file", F.col("_head._id").alias("_first"), F.col("_head._parts")[1].cast("int").alias("_d"))
    body = rows.join(F.broadcast(heads), "_file").where("_id <> _first")
    size = F.size("_parts") - F.col("_d")
    return body.select(
        "lang", F.array_join(F.slice("_parts", F.lit(1), size), " ").alias("token"),
        F.transform(F.slice("_parts", size + 1, F.col("_d")), lambda x: x.cast("float")).alias("vector"),
    )


def write_word_vectors(vectors: DataFrame, path: str) -> None:
    """Write ``vectors`` as word2vec text, one file for each language in a folder ``lang=<language>``.

    The first line holds the number of vectors and of values in each; every other
    line a token and its values, separated by single spaces.  Tokens with a line break
    have no place in this format and are left out.
    """
    rows = vectors.where(~F.col("token").rlike("[\\n\\r]"))
    values = F.array_join(F.transform("vector", lambda x: x.cast("string")), " ")
    heads = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("d"))
    lines = heads.select("lang", F.lit(0).alias("_part"), F.concat_ws(" ", "n", "d").alias("value"))
    lines = lines.unionByName(rows.select("lang", F.lit(1).alias("_part"), F.concat_ws(" ", "token", values).alias("value")))
    lines.repartition("lang").sortWithinPartitions("lang", "_part").select("lang", "value").write.partitionBy("lang").text(path)


def write_session_lines(sessions: DataFrame, path: str, files: int | None = None, compression: str = "gzip") -> None:
    """Write labelled sessions as JSON Lines without ``seq``, in its order over all files by name.

    One task sorts and writes each file, so by default their number grows with the sessions.

    A view whose ``event_info`` is a plain whole number holds it as a JSON number, as raw
    session logs do; everything else is text.  ``path`` should end in ``.jl``, so that
    :func:`read_sessions` knows it.
    """

    def event(e: Column) -> Column:
        number = (e["event_type"] == "view") & e["event_info"].rlike("^(0|[1-9][0-9]{0,37})$")
        rest = [e["event_timestamp"].alias("event_timestamp"), e["event_type"].alias("event_type")]
        as_number = F.to_json(F.struct(F.when(number, e["event_info"]).try_cast("decimal(38,0)").alias("event_info"), *rest))
        return F.when(e.isNull(), "null").when(number, as_number).otherwise(F.to_json(F.struct(e["event_info"].alias("event_info"), *rest)))

    events = F.array_join(F.transform("user_history", event), ",")
    line = F.concat(F.lit('{"user_history":['), events, F.lit('],"item_bought":'), F.col("item_bought").cast("string"), F.lit("}"))
    files = files or max(8, -(-sessions.count() // SESSIONS_IN_FILE))
    ordered = sessions.repartitionByRange(files, "seq").sortWithinPartitions("seq")
    ordered.select(line.alias("value")).write.option("compression", compression).text(path)


def read_session_risk(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SESSION_RISK)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema."""
    path = find_table(spark, data_dir, name)
    if name == "train_sessions":
        return read_sessions(spark, path, labelled=True)
    if name == "test_sessions":
        return read_sessions(spark, path, labelled=False)
    if not os.path.splitext(path)[1]:
        path += ".parquet"
    return _read(spark, path, TABLE_SCHEMAS[name])
