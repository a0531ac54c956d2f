"""Hand-computed results on the four-session example."""

import pytest
from pyspark.sql import functions as F

from clickrank.functions.columns import ndcg
from clickrank.operators import baselines as bl
from clickrank.plans import baselines, common, events, profiles
from tests.fixtures import write_example


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_example(spark, str(tmp_path_factory.mktemp("example") / "data"))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_flatten_history_counts(spark, example):
    rows = events.flatten_history(spark, example).groupBy("seq").count().collect()
    assert {r["seq"]: r["count"] for r in rows} == {0: 5, 1: 3, 2: 3, 3: 1}


def test_event_gaps_wrap_days(spark, example):
    gaps = by_key(events.event_gaps(spark, example).where("seq = 0"), "pos")
    assert [gaps[(p,)]["time_diff"] for p in range(4)] == [None, 10, 30, 43200]
    assert gaps[(2,)]["raw_diff"] == 86430


def test_in_navigation_flags(spark, example):
    flagged = events.flag_in_navigation(spark, example).where("in_nav").select("seq", "pos").collect()
    assert sorted((r["seq"], r["pos"]) for r in flagged) == [(0, 3), (1, 0)]


def test_session_language_ties_and_unknowns(spark, example):
    langs = by_key(events.session_language(spark, example), "seq")
    assert [langs[(s,)]["lang_seq"] for s in range(4)] == ["pt", "es", None, None]


def test_padded_lists_and_fallback(spark, example):
    train = common.train(spark, example)
    lists = bl.most_viewed_lists(train, 3)
    filled = {r["seq"]: r["items"] for r in bl.fill_most_frequent(lists, train, 3).collect()}
    assert filled == {0: [2, 1, 1], 1: [3, 4, 4], 2: [1, 1, 1], 3: [1, 1, 1]}
    first = {r["seq"]: r["items"] for r in bl.fill_most_frequent(bl.most_viewed_lists(train, 3, pad="first"), train, 3).collect()}
    assert first == {0: [2, 1, 2], 1: [3, 4, 3], 2: [2, 2, 2], 3: [2, 2, 2]}
    assert bl.top_sellers(train, 3) == [3, 1, 5]


@pytest.mark.parametrize(
    "rels, expected",
    [([13, 1, 0], 1.0), ([1, 13, 0], 0.675089), ([0, 0, 13], 0.5), ([1, 0, 0], 1.0), ([0, 13, 13], 0.693426), ([0, 12, 0], 0.630930), ([0, 0, 0], 0.0)],
)
def test_ndcg_cases(spark, rels, expected):
    value = spark.range(1).select(ndcg(F.array(*[F.lit(r) for r in rels])).alias("v")).first()["v"]
    assert round(value, 6) == expected


def test_price_stats(spark, example):
    stats = by_key(profiles.session_price_stats(spark, example), "seq")
    s0 = stats[(0,)]
    assert [round(s0[c], 6) for c in ("mean_price", "sd_price", "buy_price", "delta")] == [233.333333, 115.470054, 100.0, 133.333333]
    s1 = stats[(1,)]
    assert [round(s1[c], 6) for c in ("mean_price", "sd_price", "buy_price", "delta")] == [65.0, 21.213203, 50.0, 30.0]


def test_confidence_matrix(spark, example):
    cells = {(r["seq"], r["item_id"]): r["confidence"] for r in baselines.confidence_matrix(spark, example).collect()}
    assert cells == {(0, 1): 20100.0, (0, 2): 200.0, (1, 3): 20100.0, (1, 4): 100.0, (2, 3): 20000.0, (3, 5): 20000.0}
