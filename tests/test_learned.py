"""Quality laws of approximate and learned jobs on the sf0.01 tables."""

import threading

import numpy as np
from clickrank.operators.text import train_word_vectors
from clickrank.plans import factors
from tests.oracle import data_dir


def test_the_corpus_of_word_vectors_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    corpus = spark.range(40).selectExpr("IF(id % 2 = 0, 'pt', 'es') AS lang", "array('azul', 'rojo') AS tokens").mapInArrow(counted, "lang string, tokens array<string>")
    assert train_word_vectors(corpus, dim=3, max_iter=1).count() == 4
    assert computed.value == 40


def test_grid_settings_are_trained_at_the_same_time(spark, monkeypatch):
    two = threading.Barrier(2, timeout=60)

    def validate(spark, train, held, items, setting, cache):
        two.wait()  # goes on only if another setting is being validated
        names = ", ".join(f"{value} AS {key}" for key, value in setting.items())
        return spark.sql(f"SELECT {names}, 1 AS n_scored, {setting['factors'] + setting['alpha_val']} AS mean_ndcg, 0.5 AS ndcg_gt_0")

    monkeypatch.setattr(factors, "_validate", validate)
    runs = factors.als_grid_search(spark, data_dir("sf0.001")).orderBy("best_rank").collect()
    assert [r["best_rank"] for r in runs] == list(range(1, 17))
    assert [(r["factors"], r["alpha_val"]) for r in runs[::4]] == [(64, 100), (32, 100), (64, 30), (32, 30)]


def test_factor_scores_are_inner_products(spark):
    folder = data_dir("sf0.001")
    vectors = {r["id"]: np.array(r["features"]) for r in factors.fit_als(spark, folder).where("kind = 'item'").collect()}
    lines = factors.export_item_factors(spark, folder)
    assert lines.count() == len(vectors)
    items = factors._title_factors(spark, folder)
    known = {r["item_id"]: np.array(r["vector"]) for r in items.collect()}
    solved = {r["seq"]: np.array(r["features"]) for r in factors.fold_in(spark, folder).collect()}
    ranked = factors.factor_topk(spark, folder).collect()
    assert ranked and all(np.isclose(r["score"], solved[r["seq"]] @ known[r["item_id"]], atol=1e-5) for r in ranked)


def test_reloaded_model_recommends_the_same(spark):
    rows = factors.model_roundtrip(spark, data_dir("sf0.001"))
    assert rows.count() > 0 and rows.where("not same").count() == 0
