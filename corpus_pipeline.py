"""The corpus pipeline: from raw documents to a mixed, deduplicated, clean training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrank.llm.decontamination import drop_contaminated
from clickrank.llm.language_id import keep_identified
from clickrank.llm.line_dedup import keep_unshared_lines
from clickrank.llm.mixing import mix_sources
from clickrank.llm.near_duplicates import keep_one_of_each_group
from clickrank.llm.tables import read_table, stored

#: Each takes (spark, docs, data_dir) and returns the documents that the next one reads.
STAGES = [
    ("language", keep_identified),
    ("shared lines", keep_unshared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
