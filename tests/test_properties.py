"""Properties of the distributed building blocks, checked against plain numpy."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from clickrank.operators.factorization import fit_als, fold_in, gram_matrix, item_factors, refresh_factors, session_factors
from clickrank.operators.interactions import dense_codes
from clickrank.operators.quantiles import exact_quantiles


def brute_topk(q, qids, items, iids, k, groups_q=None, groups_i=None):
    out = {}
    for r, qid in enumerate(qids):
        scores = items @ q[r]
        cand = [j for j in range(len(iids)) if groups_q is None or groups_i[j] == groups_q[r]]
        cand.sort(key=lambda j: (-round(scores[j], 9), iids[j]))
        out[qid] = [(iids[j], scores[j]) for j in cand[:k]]
    return out


def test_fold_in_matches_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=(30, 4))
    items = spark.createDataFrame([(i, y[i].tolist()) for i in range(30)], "item_id long, vector array<double>")
    counts = [(1, 0, 3), (1, 5, 1), (2, 7, 2), (3, 99, 1)]
    cdf = spark.createDataFrame(counts, "seq long, item_id long, c long")
    got = {r["seq"]: np.array(r["features"]) for r in fold_in(items, cdf, 0.01).collect()}
    assert set(got) == {1, 2}
    g = y.T @ y
    for seq in (1, 2):
        rows = [(i, c) for s, i, c in counts if s == seq and i < 30]
        a = g + sum((c - 1) * np.outer(y[i], y[i]) for i, c in rows) + 0.01 * np.eye(4)
        b = sum(c * y[i] for i, c in rows)
        assert np.allclose(got[seq], np.linalg.solve(a, b))
    assert np.allclose(gram_matrix(items), g)


def test_dense_codes_are_sorted_and_gapless(spark):
    keys = [5, 2**40, -3, 7, 7, 2, 5]
    df = spark.createDataFrame([(k,) for k in keys], "key long").repartition(3)
    codes = {r["key"]: r["code"] for r in dense_codes(df, "key").collect()}
    assert codes == {k: i for i, k in enumerate(sorted(set(keys)))}


def test_exact_quantiles_interpolate(spark):
    rng = np.random.default_rng(1)
    vals = rng.normal(size=501).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double").repartition(5)
    got = exact_quantiles(df, "x", [0.0, 0.1, 0.5, 0.95, 1.0], 501)
    assert np.allclose(got, np.quantile(vals, [0.0, 0.1, 0.5, 0.95, 1.0]))


def test_exact_quantiles_of_a_value_that_most_rows_share(spark):
    vals = np.array([0.0] * 400 + [-0.0] * 50 + [-2.5, -1.0, 3.0, 3.0, 7.5])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    qs = [0.0, 0.002, 0.003, 0.5, 0.993, 0.999, 1.0]
    assert np.allclose(exact_quantiles(df, "x", qs, len(vals)), np.quantile(vals, qs))
    assert exact_quantiles(df.where("x > 100"), "x", [0.5], 0) == [None]


@pytest.mark.parametrize("sessions_in_task", [50_000, 4])
def test_refreshed_factors_equal_a_dense_solver(spark, sessions_in_task):
    rng = np.random.default_rng(5)
    d, penalty = 3, 0.1
    c = np.where(rng.random((12, 7)) < 0.4, rng.integers(2, 300, (12, 7)).astype(float), 0.0)
    c[:, 0] = 150.0  # an item that every session holds
    c[0, 1:], c[1, 6] = 0.0, 9.0
    p, full = (c > 0).astype(float), np.where(c > 0, c, 1.0)
    y = rng.normal(size=(7, d))
    y[6] = 0.0  # has no vector to start from
    cells = spark.createDataFrame([(s, 100 + i, float(c[s, i])) for s in range(12) for i in range(7) if c[s, i]], "seq long, item_id long, confidence double")
    vectors = spark.createDataFrame([(100 + i, y[i].tolist()) for i in range(6)] + [(999, [9.0] * d)], "item_id long, vector array<float>")
    y = y.astype(np.float32).astype(float)
    solve = lambda fixed, c, p: np.linalg.solve((fixed.T * c) @ fixed + penalty * np.eye(d), fixed.T @ (c * p))
    losses = []
    for _ in range(3):
        x = np.array([solve(y, full[s], p[s]) for s in range(12)])
        losses.append((full * (p - x @ y.T) ** 2).sum() + penalty * ((x**2).sum() + (y**2).sum()))
        y = np.array([solve(x, full[:, i], p[:, i]) for i in range(7)])
        losses.append((full * (p - x @ y.T) ** 2).sum() + penalty * ((x**2).sum() + (y**2).sum()))
    assert losses == sorted(losses, reverse=True)
    sessions, items = refresh_factors(cells, vectors, d, penalty, 3, sessions_in_task)
    assert np.allclose([r["features"] for r in sessions.orderBy("seq").collect()], x)
    assert np.allclose([r["features"] for r in items.orderBy("item_id").collect()], y)


def test_refreshed_factors_of_no_cells(spark):
    none = spark.createDataFrame([], "seq long, item_id long, confidence double")
    sessions, items = refresh_factors(none, spark.createDataFrame([], "item_id long, vector array<float>"), 3, iterations=1)
    assert sessions.count() == items.count() == 0


def test_fitted_session_factors_solve_their_equations(spark):
    rng = np.random.default_rng(3)
    weights = np.where(rng.random((60, 20)) < 0.2, rng.integers(1, 9, (60, 20)).astype(float), 0.0)
    weights[:, 0] = 2.0  # an item that every session holds
    rows = [(s, 500 + i, float(weights[s, i])) for s in range(60) for i in range(20) if weights[s, i]]
    model, seqs, ids = fit_als(spark.createDataFrame(rows, "seq long, item_id long, weight double"), 4, 0.1, 5, 10.0)
    y = np.array([r["features"] for r in item_factors(model, ids).orderBy("item_id").collect()], float)
    x = np.array([r["features"] for r in session_factors(model, seqs).orderBy("seq").collect()], float)
    assert x.shape == (60, 4) and y.shape == (20, 4)
    for s in range(60):
        c = np.where(weights[s] > 0, 10 * weights[s], 1.0)
        want = np.linalg.solve((y.T * c) @ y + 0.1 * (weights[s] > 0).sum() * np.eye(4), y.T @ (c * (weights[s] > 0)))
        assert np.allclose(x[s], want, atol=1e-3)
