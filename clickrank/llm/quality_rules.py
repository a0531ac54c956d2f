"""Quality rules evaluated once into a ledger of failure bits.

Each document is measured once; every rule sets one bit if the document fails
it.  A policy is a version name and a mask of rules, so changing a policy, or
asking what a rule contributes, reads only the ledger's bits and never a text.

All measurements are array expressions inside the row: nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]"

#: Rule names with the condition on the measurements that fails a document; a rule's bit is its place here.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_word_runs": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_few_words", "repeated_word_runs")


def mask_of(*rules: str) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


@dataclass(frozen=True)
class Policy:
    """A named version of which rules decide."""

    version: str
    mask: int


POLICIES = {
    "v1": Policy("v1", mask_of(*BASE_RULES)),
    "v2": Policy("v2", mask_of(*RULES)),
}


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, also when ``use`` needs it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a run of three words that occurs at least twice."""

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def covered(at: Column) -> Column:
            return F.aggregate(
                at,
                F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                lambda s, x: F.struct((s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last")),
                lambda s: s["n"],
            )

        def repeated(rows: Column) -> Column:
            run = lambda i: F.get(rows, i)["run"]
            marked = F.filter(rows, lambda r, i: F.coalesce(r["run"] == run(i - 1), F.lit(False)) | F.coalesce(r["run"] == run(i + 1), F.lit(False)))
            return _bind(F.sort_array(F.transform(marked, lambda r: r["at"])), covered)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_bind(placed, repeated))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(_bind(runs, count))


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``key``, the measurements and ``failures``, a bit for each failed rule.

    A null text counts as empty: it has no words and fails ``too_few_words``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    words = F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.col(key).alias(key),
        _bind(words, of_words).alias("_words"),
        _bind(lines, of_lines).alias("_lines"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    ).select(key, "_words.*", "n_symbols", "_lines.*")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(entries: DataFrame, policy: Policy) -> DataFrame:
    """Add ``policy``, ``kept`` and ``decided_by``: the rule that alone rejects a document, if there is one."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    only = F.create_map(*[F.lit(x) for bit, name in enumerate(RULES) for x in (1 << bit, name)])
    return entries.withColumns({"policy": F.lit(policy.version), "kept": failed == 0, "decided_by": F.when(F.bit_count(failed) == 1, only[failed.cast("int")])})


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that would be kept without it.

    Documents are first counted by their failure bits, of which there are at
    most two to the number of rules.
    """
    names = [(1 << bit, name) for bit, name in enumerate(RULES) if policy.mask >> bit & 1]
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(b).cast("long").alias("bit"), F.lit(n).alias("rule")) for b, n in names])).alias("r")
    return (
        patterns.select("failed", "count", rule)
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_kept_without"),
        )
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements and the verdict of the current policy."""
    entries = apply_policy(ledger(read_table(spark, data_dir, "documents")), POLICIES["v2"])
    base = F.col("failures").bitwiseAND(F.lit(mask_of(*BASE_RULES))) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failures", "decided_by", "policy")
