"""Text formats come back as they were written, and scores of a small catalog are as computed by hand."""

import pytest
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.operators.events import session_visits
from clickrank.sources import tables
from clickrank.sources.tables import read_sessions, read_word_vectors, write_session_lines, write_word_vectors


def test_vectors_of_odd_tokens_come_back(spark, tmp_path):
    tokens = ["azul", "Azul", "dos palabras", " ", "", "3.5", "1 2", " x ", "café", "café", '"', "\\", "a\tb"]
    rows = [(lang, t, [i + 0.1, -1e-7, 3e20 if i % 2 else 0.0]) for lang in ("pt", "es") for i, t in enumerate(tokens)]
    vectors = spark.createDataFrame(rows, schemas.WORD_VECTORS)
    broken = spark.createDataFrame([("pt", "two\nlines", [1.0, 2.0, 3.0]), ("pt", "\r", [1.0, 2.0, 3.0])], schemas.WORD_VECTORS)
    write_word_vectors(vectors.unionByName(broken).repartition(5), f"{tmp_path}/vectors")
    found = read_word_vectors(spark, f"{tmp_path}/vectors#")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, vectors.collect()))
    one = read_word_vectors(spark, f"{tmp_path}/vectors/lang=pt#pt")
    assert one.count() == len(tokens) and {r.lang for r in one.collect()} == {"pt"}


@pytest.mark.parametrize("files, compression", [(1, "none"), (3, "gzip"), (9, "gzip")])
def test_sessions_come_back_from_any_number_of_files(spark, tmp_path, files, compression):
    # Made-up events that are hard to write as text.
    infos = ["12", "012", "0", "-1", "1.50", "9" * 37, "9" * 60, "two\nlines", " ", 'a"b\\', " x ", "", None, "1e5"]
    events = [(x, None if i % 5 == 0 else "2020-03-07T14:05:09.120-0400", kind) for kind in ("view", "search", None) for i, x in enumerate(infos)]
    rows = [(7 * i, events[i:] + events[i : i + 1] * 2 if i % 3 else [], 2**40 + i) for i in range(20)]
    sessions = spark.createDataFrame(rows, schemas.TRAIN_SESSIONS).repartition(4)
    write_session_lines(sessions, f"{tmp_path}/sessions.jl", files, compression)
    found = {r.seq: (r.item_bought, [tuple(e) for e in r.user_history]) for r in read_sessions(spark, f"{tmp_path}/sessions.jl").collect()}
    assert found == {i: (bought, history) for i, (_, history, bought) in enumerate(rows)}
    assert spark.read.text(f"{tmp_path}/sessions.jl").where(F.col("value").contains('"event_info":0,')).count() > 0


def test_larger_tables_are_written_to_more_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SESSIONS_IN_FILE", 10)
    sessions = spark.range(200).selectExpr("id AS seq", "CAST(array() AS array<struct<event_info:string,event_timestamp:string,event_type:string>>) AS user_history", "id AS item_bought")
    write_session_lines(sessions, f"{tmp_path}/sessions.jl")
    assert 15 <= len(list((tmp_path / "sessions.jl").glob("*.gz"))) <= 20
    assert read_sessions(spark, f"{tmp_path}/sessions.jl").where("seq = item_bought").count() == 200


def test_only_longer_pauses_end_a_visit(spark):
    at = lambda time, kind="view", info="5": (info, f"2020-03-01T{time}.000-0400", kind)
    rows = [(1, [at("10:30:01"), at("09:30:00", "search"), at("10:00:00", info="x"), ("5", "soon", "view"), at("10:30:01", None)], 5), (2, [("5", None, "view")], 5), (3, [], 5)]
    visits = session_visits(spark.createDataFrame(rows, schemas.TRAIN_SESSIONS)).orderBy("seq", "visit").collect()
    assert [(v.seq, v.visit, v.first_ts.strftime("%H:%M:%S"), v.last_ts.strftime("%H:%M:%S"), *v[4:]) for v in visits] == [
        (1, 1, "09:30:00", "10:00:00", 2, 1, 1, False), (1, 2, "10:30:01", "10:30:01", 2, 1, 0, True)
    ]
