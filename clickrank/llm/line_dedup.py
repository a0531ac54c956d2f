"""Removal of lines that many documents share.

Lines are normalised, hashed and counted by document; a line found in enough
documents stays only in the newest one (the largest id).  Only hashes are
shuffled for counting, with partial sums before the shuffle, so a line that a
third of all documents hold is no hot group.  Texts move once, to meet the list
of lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import read_table

SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def _keyed_lines(text: Column, least_chars: int) -> Column:
    """(position, 128-bit hash) of the lines long enough to count."""

    def entry(line: Column, at: Column) -> Column:
        return F.transform(F.array(line_key(line)), lambda key: F.when(F.length(key) >= least_chars, F.struct(at.alias("at"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))))[0]

    return F.filter(F.transform(F.split(text, "\n"), entry), lambda x: x.isNotNull())


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_documents: int = 3, least_chars: int = 20) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line counts once for each row that holds it.  If at least
    ``least_documents`` rows hold it, all its occurrences go except those in the
    row with the largest ``key``.  A null or empty text is one empty line and
    comes back as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(F.col(key).alias("_id"), _keyed_lines(whole, least_chars).alias("_lines"))
    once = held.select("_id", F.explode(F.array_distinct(F.transform("_lines", lambda x: F.struct(x["a"].alias("a"), x["b"].alias("b"))))).alias("_k"))
    shared = once.groupBy("_k.a", "_k.b").agg(F.count("*").alias("n"), F.max("_id").alias("_last")).where(F.col("n") >= least_documents).select("a", "b", "_last")
    lines = held.select("_id", F.explode("_lines").alias("_k")).select("_id", "_k.*")
    lost = lines.join(shared, ["a", "b"]).where(F.col("_id") < F.col("_last")).groupBy("_id").agg(F.collect_set("at").alias("_lost"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_id")).join(lost, "_id", "left")
    whole = F.coalesce(F.col(f"_row.`{text}`"), F.lit(""))

    def rebuild(lines: Column) -> Column:
        marks = F.transform(F.array(F.coalesce("_lost", F.array().cast("array<int>"))), lambda lost: F.filter(lines, lambda _, i: ~F.array_contains(lost, i)))[0]
        return F.struct(F.size(lines).cast("long").alias("n_lines"), F.when(F.col("_lost").isNull(), whole).otherwise(F.array_join(marks, "\n")).alias("text"))

    done = rows.select("_row", F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"), F.transform(F.array(F.split(whole, "\n")), rebuild)[0].alias("_new"))
    columns = [F.col("_new.text").alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return done.select(*columns, "_new.n_lines", "n_dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it had and lost, and the digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def keep_unshared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines they share with newer ones; their character count follows the text.

    Documents that lose lines and have no word left are dropped.
    """
    worded = F.length(F.btrim("text", F.lit(SPACE))) > 0
    kept = drop_shared_lines(docs).where((F.col("n_dropped") == 0) | worded).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept
