"""Raw JSON Lines input gives the same sessions as Parquet, numbered by line."""

import gzip

import pyarrow.parquet as pq

from clickrank.plans import baselines
from clickrank.sources.tables import load_table, read_sessions
from tests.oracle import data_dir


def lines_of(spark, folder):
    rows = spark.read.parquet(f"{folder}/train_sessions.parquet").orderBy("seq").limit(900).selectExpr("seq", "to_json(struct(user_history, item_bought)) j").collect()
    return [r["j"] for r in sorted(rows, key=lambda r: r["seq"])]


def test_line_numbers_span_files_and_splits(spark, tmp_path):
    lines = lines_of(spark, data_dir("sf0.01"))
    folder = tmp_path / "train_sessions.jl"
    folder.mkdir()
    (folder / "part-0.jl").write_text("\n".join(lines[:500]) + "\n")
    with gzip.open(folder / "part-1.jl.gz", "wt") as out:
        out.write("\n".join(lines[500:]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        found = load_table(spark, str(tmp_path), "train_sessions").selectExpr("seq", "to_json(struct(user_history, item_bought)) j").collect()
        assert [r["j"] for r in sorted(found, key=lambda r: r["seq"])] == lines
        assert sorted(r["seq"] for r in found) == list(range(len(lines)))
        assert read_sessions(spark, str(folder), nrows=600).count() == 600
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_jobs_read_json_lines(spark, tmp_path):
    lines = lines_of(spark, data_dir("sf0.01"))
    (tmp_path / "train_sessions.jl").write_text("\n".join(lines))
    pq.write_table(pq.read_table(f"{data_dir('sf0.01')}/item_catalog.parquet"), tmp_path / "item_catalog.parquet")
    assert baselines.view_counts(spark, str(tmp_path)).count() > 0
