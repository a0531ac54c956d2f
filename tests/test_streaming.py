"""Streaming jobs equal their batch counterparts and survive a rerun without duplicates."""

from collections import Counter

import pyarrow.parquet as pq

from clickrank.plans import baselines, events, streams
from tests.oracle import assert_same, data_dir


def test_stream_events_rerun_is_idempotent(spark):
    folder = data_dir("odd")
    first = streams.stream_session_events(spark, folder)
    second = streams.stream_session_events(spark, folder)
    assert first.count() == second.count()
    assert_same(second, events.PREPARE_TRAIN_EVENTS_SQL, folder)


def test_stream_recommendations_and_sellers(spark):
    folder = data_dir("sf0.01")
    assert_same(streams.stream_session_recommendations(spark, folder), baselines.FILL_TOP_SELLERS_SQL, folder)
    top = streams.stream_top_sellers(spark, folder).orderBy("rank").collect()
    labels = pq.read_table(f"{folder}/train_sessions.parquet", columns=["item_bought"]).column(0).to_pylist()
    counts = {}
    for i in labels:
        counts[i] = counts.get(i, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r["item_id"], r["n_buys"]) for r in top] == want


def test_stream_reads_only_new_files_after_a_restart(spark, tmp_path):
    source = tmp_path / "in" / "train_sessions.parquet"
    source.mkdir(parents=True)
    table = pq.read_table(f"{data_dir('sf0.01')}/train_sessions.parquet")
    pq.write_table(table.slice(0, 500), source / "a.parquet")
    first = {r["item_id"]: r["n_buys"] for r in streams.stream_top_sellers(spark, str(source.parent)).collect()}
    pq.write_table(table.slice(500, 700), source / "b.parquet")
    second = streams.stream_top_sellers(spark, str(source.parent)).collect()
    counts = Counter(table.slice(0, 1200).column("item_bought").to_pylist())
    assert [(r["item_id"], r["n_buys"]) for r in second] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert sum(first.values()) < sum(r["n_buys"] for r in second)


def test_events_of_several_batches_are_read_together(spark, tmp_path):
    source = tmp_path / "train_sessions.parquet"
    source.mkdir()
    folder = data_dir("sf0.001")
    (tmp_path / "item_catalog.parquet").symlink_to(f"{folder}/item_catalog.parquet")
    table = pq.read_table(f"{folder}/train_sessions.parquet")
    for name, start, rows in (("a", 0, 40), ("b", 40, len(table))):
        pq.write_table(table.slice(start, rows), source / f"{name}.parquet")
        found = streams.stream_session_events(spark, str(tmp_path))
    assert_same(found, events.PREPARE_TRAIN_EVENTS_SQL, folder)
