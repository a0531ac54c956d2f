"""Jobs for the factor-model recommender: training, recommending, fold-in, validation, submission."""

from __future__ import annotations

import functools
import itertools
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.context import job_path
from clickrank.operators import baselines as bl
from clickrank.operators import evaluation as evl
from clickrank.operators import factorization as fz
from clickrank.operators import interactions as ia
from clickrank.operators import text as tx
from clickrank.operators.events import combined_offset
from clickrank.operators.sampling import sample_sessions
from clickrank.plans import common
from clickrank.plans.baselines import write_submission

K = 10
SETTING = {"buy_weight": 200.0, "regularization": 0.01, "iterations": 15, "factors": 64, "alpha_val": 100.0}
REFRESH = {"buy_weight": 100.0, "regularization": 0.1, "iterations": 20, "factors": 32, "alpha_val": 100.0}
GRID = {
    "buy_weight": [100.0, 200.0],
    "regularization": [0.01, 0.1],
    "iterations": [15],
    "factors": [32, 64],
    "alpha_val": [30.0, 100.0],
}
#: Grid settings that are trained at the same time: the short stages of one leave cores to the others.
RUNS_AT_ONCE = 4


def _fit(interactions: DataFrame, setting: dict):
    return fz.fit_als(
        interactions,
        factors=setting["factors"],
        regularization=setting["regularization"],
        iterations=setting["iterations"],
        alpha_val=setting["alpha_val"],
        seed=42,
    )


def _trained(spark, data_dir, setting=SETTING):
    train = common.train(spark, data_dir)
    inter = ia.build_interactions(train, setting["buy_weight"])
    return _fit(inter, setting)


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and item factors of implicit ALS on the training confidence matrix."""
    model, seq_codes, item_codes = _trained(spark, data_dir)
    sessions = fz.session_factors(model, seq_codes).select(F.lit("seq").alias("kind"), F.col("seq").alias("id"), "features")
    items = fz.item_factors(model, item_codes).select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
    return sessions.unionByName(items)


def refresh_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and item factors refreshed from title vectors, with a penalty that is the same for every session and item."""
    train, test = common.train(spark, data_dir), common.test(spark, data_dir)
    rows = ia.model_input(train, test, combined_offset(train), REFRESH["buy_weight"]).where("item_id is not null")
    sessions, items = fz.refresh_factors(
        ia.confidence_matrix(rows, REFRESH["alpha_val"]), _title_factors(spark, data_dir), REFRESH["factors"], REFRESH["regularization"], REFRESH["iterations"]
    )
    return sessions.select(F.lit("seq").alias("kind"), F.col("seq").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
    )


def recommend_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten items per training session from the fitted factors, viewed items included."""
    model, seq_codes, item_codes = _trained(spark, data_dir)
    return fz.recommend(fz.session_factors(model, seq_codes), fz.item_factors(model, item_codes), K)


def _title_factors(spark, data_dir):
    items = common.items(spark, data_dir)
    vectors = common.word_vectors(spark, data_dir)
    return tx.embed_titles(items, vectors).select("item_id", "vector").persist()


def _test_counts(spark, data_dir):
    test = common.test(spark, data_dir)
    return ia.view_counts(test).select("seq", "item_id", F.col("views").alias("c"))


def fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of test sessions solved against catalog title vectors used as fixed item factors."""
    return fz.fold_in(_title_factors(spark, data_dir), _test_counts(spark, data_dir), regularization=0.01)


def factor_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact top ten catalog items by inner product for every folded-in test session."""
    items = _title_factors(spark, data_dir)
    sessions = fz.fold_in(items, _test_counts(spark, data_dir), regularization=0.01)
    return fz.recommend(sessions.withColumnRenamed("features", "vector"), items, K, vec="vector")


def top_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each folded-in test session's best score."""
    return fz.top_score_profile(factor_topk(spark, data_dir))


def export_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item factors as '%e' text lines in code order, also written as a text file."""
    model, _, item_codes = _trained(spark, data_dir)
    lines = fz.export_lines(fz.item_factors(model, item_codes)).persist()
    common.write_run(lines.orderBy("code").select("line"), spark, "exports/item_factors", fmt="text")
    return lines


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model and id maps, reload them, and check that recommendations are unchanged."""
    model, seq_codes, item_codes = _trained(spark, data_dir)
    before = fz.recommend(fz.session_factors(model, seq_codes), fz.item_factors(model, item_codes), K)
    path = job_path(spark, "models", f"als-{uuid.uuid4().hex[:12]}")
    fz.save_model(model, seq_codes, item_codes, path)
    model2, seq2, item2 = fz.load_model(spark, path)
    after = fz.recommend(fz.session_factors(model2, seq2), fz.item_factors(model2, item2), K)

    def lists(recs):
        return recs.groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_l")).select(
            "seq", F.transform("_l", lambda x: x["item_id"]).alias("items")
        )

    a, b = lists(after), lists(before).withColumnRenamed("items", "prev")
    return a.join(b, "seq", "left").select("seq", "items", F.coalesce(F.col("items") == F.col("prev"), F.lit(False)).alias("same"))


def recommend_held_out(train: DataFrame, held: DataFrame, setting: dict = SETTING, interactions: DataFrame | None = None) -> DataFrame:
    """seq, rank, item_id, score for the sessions in ``held``, whose purchases take no part in training.

    The model is trained on the other sessions (or on ``interactions``, if given), and
    held-out sessions are folded in from their views; those without a known item get no row.
    """
    if interactions is None:
        interactions = ia.build_interactions(train.join(held, "seq", "left_anti"), setting["buy_weight"])
    model, _, item_codes = _fit(interactions, setting)
    item_f = fz.item_factors(model, item_codes).select("item_id", "features").persist()
    counts = ia.view_counts(train.join(held, "seq", "left_semi").drop("item_bought")).select("seq", "item_id", F.col("views").alias("c"))
    folded = fz.fold_in(item_f, counts, setting["regularization"], alpha=setting["alpha_val"], scale_reg=True, vec="features")
    return fz.recommend(folded, item_f, K)


def _validate(spark, train, held, items, setting, inter_cache=None):
    """Mean NDCG of one setting: train on non-held sessions, fold in held sessions, grade their lists."""
    held_sessions = train.join(held, "seq", "left_semi")
    recs = recommend_held_out(train, held, setting, inter_cache and inter_cache[setting["buy_weight"]]).persist()
    graded = evl.grade_recommendations(recs, held_sessions.select("seq", "item_bought"), items)
    scores = evl.ndcg(graded).persist()
    tag = "_".join(f"{k}={v}" for k, v in setting.items())
    common.write_run(graded.join(recs.select("seq", "rank", "score"), ["seq", "rank"]).withColumn("setting", F.lit(tag)), spark, "validation/als_scores", partition_by="setting")
    summary = evl.evaluation_summary(scores).withColumnRenamed("share_positive", "ndcg_gt_0")
    out = summary.select(
        F.lit(float(setting["buy_weight"])).alias("buy_weight"),
        F.lit(float(setting["regularization"])).alias("regularization"),
        F.lit(int(setting["iterations"])).alias("iterations"),
        F.lit(int(setting["factors"])).alias("factors"),
        F.lit(float(setting["alpha_val"])).alias("alpha_val"),
        "n_scored",
        "mean_ndcg",
        "ndcg_gt_0",
    )
    return spark.createDataFrame(out.collect(), out.schema)


def _recorded(spark: SparkSession, run: DataFrame) -> DataFrame:
    """``run``, added to the table of all runs."""
    run.write.mode("append").parquet(job_path(spark, "runs_table", "als"))
    return run


def als_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out NDCG of the chosen factorisation setting."""
    train = common.train(spark, data_dir).persist()
    held = sample_sessions(train, 0.2, 42).persist()
    common.write_run(held, spark, "validation/als_holdout")
    return _recorded(spark, _validate(spark, train, held, common.items(spark, data_dir), SETTING))


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every setting of the grid on one shared hold-out, best mean NDCG first."""
    train = common.train(spark, data_dir).persist()
    held = sample_sessions(train, 0.2, 42).persist()
    common.write_run(held, spark, "validation/als_grid_holdout")
    items = common.items(spark, data_dir).persist()
    rest = train.join(held, "seq", "left_anti")
    cache = {bw: ia.build_interactions(rest, bw).persist() for bw in GRID["buy_weight"]}
    keys = list(GRID)
    settings = [dict(zip(keys, values)) for values in itertools.product(*GRID.values())]
    with ThreadPool(RUNS_AT_ONCE) as pool:
        found = pool.imap(lambda setting: _validate(spark, train, held, items, setting, cache), settings)
        runs = functools.reduce(DataFrame.unionByName, [_recorded(spark, run) for run in found])
    order = [F.desc_nulls_last("mean_ndcg"), *keys]
    ranked = runs.withColumn("best_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked


def als_submission_recs(spark: SparkSession, data_dir: str, save: bool = True, served: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(recs, test): factor recommendations for test sessions trained together with training sessions.

    Test ids are shifted by max(train.seq) + 1 for training and shifted back in ``recs``.
    Sessions in ``served`` (seq) take part in training but are not ranked.
    """
    train, test = common.train(spark, data_dir), common.test(spark, data_dir)
    offset = combined_offset(train)
    shifted = test.select((F.col("seq") + F.lit(offset)).alias("seq"), "user_history")
    inter = ia.build_interactions(train, SETTING["buy_weight"]).unionByName(ia.build_interactions(shifted, None))
    model, seq_codes, item_codes = _fit(inter, SETTING)
    if save:
        fz.save_model(model, seq_codes, item_codes, job_path(spark, "models", f"als-submission-{uuid.uuid4().hex[:12]}"))
    users = fz.session_factors(model, seq_codes).where(F.col("seq") >= offset).withColumn("seq", F.col("seq") - F.lit(offset))
    if served is not None:
        users = users.join(served.select("seq").distinct(), "seq", "left_anti")
    return fz.recommend(users, fz.item_factors(model, item_codes), K), test


def als_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor recommendations for test sessions with views, top sellers for the rest, written as CSV."""
    recs, test = als_submission_recs(spark, data_dir)
    lists = recs.groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_l")).select(
        "seq", F.transform("_l", lambda x: x["item_id"]).alias("items")
    )
    filled = bl.fill_top_sellers(lists, test, common.train(spark, data_dir), K)
    wide = bl.to_wide(filled, test, K).persist()
    write_submission(wide, spark, "submissions/als")
    return wide
