"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

Training alternates between sessions and items (see :mod:`clickrank.operators.alternating`).
Ids are encoded to dense integers first, by which sessions and items are dealt into blocks.

Fold-in solves factors for sessions that were not trained, against fixed item
factors: ``x = (YᵀY + Σ (c − 1) y yᵀ + λ I)⁻¹ Σ c y``.  ``YᵀY`` is summed from
per-partition partial products (one d × d matrix per partition), and each
session's small system is solved in an Arrow-batched Python task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from clickrank.functions.columns import in_bin
from clickrank.functions.vectors import zeros
from clickrank.operators.alternating import alternate
from clickrank.operators.interactions import confidence_matrix, dense_codes
from clickrank.operators.topk import blocked_topk


def encode(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Session and item code maps (key, code) for the cells of an interaction table."""
    seq_codes = dense_codes(cells.select(F.col("seq").alias("key")), "key").persist()
    item_codes = dense_codes(cells.select(F.col("item_id").alias("key")), "key").persist()
    return seq_codes, item_codes


class FactorModel(NamedTuple):
    """The factors (code, features) of trained sessions and items."""

    sessions: DataFrame
    items: DataFrame


def _coded(cells: DataFrame, seq_codes: DataFrame, item_codes: DataFrame) -> DataFrame:
    """u, i, c: the codes and confidence of each cell."""
    coded = cells.join(seq_codes.select(F.col("key").alias("seq"), F.col("code").alias("u")), "seq")
    return coded.join(item_codes.select(F.col("key").alias("item_id"), F.col("code").alias("i")), "item_id").select("u", "i", F.col("confidence").alias("c"))


def fit_als(
    interactions: DataFrame,
    factors: int = 100,
    regularization: float = 0.1,
    iterations: int = 20,
    alpha_val: float = 30.0,
    seed: int = 42,
) -> tuple[FactorModel, DataFrame, DataFrame]:
    """Fit implicit ALS on ``seq, item_id, weight`` rows; returns the model and the session and item code maps.

    The penalty of a session or item is multiplied by its number of cells.
    """
    allowed = F.when(F.col("weight") > 1.0 / alpha_val, F.col("confidence")).otherwise(F.raise_error(F.lit("weights must be greater than 1 / alpha_val")))
    cells = confidence_matrix(interactions, alpha_val).withColumn("confidence", allowed).persist()
    seq_codes, item_codes = encode(cells)
    coded = _coded(cells, seq_codes, item_codes).select(F.col("u").alias("a"), F.col("i").alias("b"), "c")
    found = alternate(coded, factors, regularization, iterations, scaled=True, seed=seed, early_bits=8)
    sessions, items = (found.where(side).select("code", F.col("features").cast("array<float>").alias("features")) for side in ("started", "not started"))
    cells.unpersist()
    return FactorModel(sessions, items), seq_codes, item_codes


def session_factors(model: FactorModel, seq_codes: DataFrame) -> DataFrame:
    """seq, features of every trained session."""
    return model.sessions.join(seq_codes.where("key is not null"), "code").select(F.col("key").alias("seq"), "features")


def item_factors(model: FactorModel, item_codes: DataFrame) -> DataFrame:
    """item_id, code, features of every trained item."""
    return model.items.join(item_codes.where("key is not null"), "code").select(F.col("key").alias("item_id"), "code", "features")


def recommend(sessions: DataFrame, items: DataFrame, k: int = 10, vec: str = "features") -> DataFrame:
    """seq, rank, item_id, score: each session's k items by inner product (viewed items included)."""
    return blocked_topk(sessions, items, k=k, query_key="seq", item_key="item_id", query_vec=vec, item_vec=vec)


def _partial_gram(vec: str):
    def run(batches):
        for batch in batches:
            col = batch.column(vec)
            if len(col) == 0:
                continue
            flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            y = flat.reshape(len(col), flat.size // len(col))
            yield pa.RecordBatch.from_arrays([pa.array([(y.T @ y).reshape(-1)], type=pa.list_(pa.float64()))], names=["g"])

    return run


def gram_matrix(vectors: DataFrame, vec: str = "vector") -> np.ndarray:
    """YᵀY of the vectors in column ``vec``: one partial d × d sum per partition, added up by index."""
    src = vectors.select(F.transform(vec, lambda x: x.cast("double")).alias(vec))
    partial = src.mapInArrow(_partial_gram(vec), StructType([StructField("g", ArrayType(DoubleType()))]))
    cells = partial.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    if not cells:
        return np.zeros((0, 0))
    d = int(round(len(cells) ** 0.5))
    g = np.zeros(d * d)
    for r in cells:
        g[r["i"]] = r["v"]
    return g.reshape(d, d)


def _solver(gram: np.ndarray, regularization: float, alpha: float, scale_reg: bool):
    d = gram.shape[0]
    eye = np.eye(d)

    def run(batches):
        for batch in batches:
            seqs = batch.column("seq").to_numpy(zero_copy_only=False)
            rows = batch.column("_r")
            out = []
            for r in range(batch.num_rows):
                vals = rows[r].values
                c = alpha * vals.field("c").to_numpy(zero_copy_only=False).astype(np.float64)
                y = vals.field("y").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(c), d)
                lam = regularization * (len(c) if scale_reg else 1.0)
                a = gram + (y.T * (c - 1.0)) @ y + lam * eye
                b = y.T @ c
                out.append(np.linalg.solve(a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seqs, type=pa.int64()), pa.array([list(x) for x in out], type=pa.list_(pa.float64()))],
                names=["seq", "features"],
            )

    return run


def fold_in(
    item_vectors: DataFrame,
    counts: DataFrame,
    regularization: float,
    alpha: float = 1.0,
    scale_reg: bool = False,
    vec: str = "vector",
) -> DataFrame:
    """seq, features solved for sessions from ``counts`` (seq, item_id, c) against fixed item vectors.

    Confidence is ``alpha × c``; with ``scale_reg`` the penalty is multiplied by
    the session's number of items, as MLlib's ALS does.  Items without a vector
    are ignored; sessions left with none get no row.
    """
    gram = gram_matrix(item_vectors, vec)
    y = item_vectors.select("item_id", F.transform(vec, lambda x: x.cast("double")).alias("y"))
    rows = counts.join(y, "item_id").groupBy("seq").agg(F.collect_list(F.struct(F.col("c").cast("double").alias("c"), "y")).alias("_r"))
    schema = StructType([StructField("seq", LongType()), StructField("features", ArrayType(DoubleType()))])
    return rows.mapInArrow(_solver(gram, regularization, alpha, scale_reg), schema)


def refresh_factors(
    cells: DataFrame, item_vectors: DataFrame, factors: int, regularization: float = 0.1, iterations: int = 20, cells_in_block: int = 1_500_000
) -> tuple[DataFrame, DataFrame]:
    """(sessions, items): factors fitted from given item factors, with a penalty that does not grow with a row's cells.

    ``cells`` has one row (seq, item_id, confidence) for each pair that occurs, and
    ``item_vectors`` (item_id, vector) of length ``factors``; items without a vector start
    from zeros.  Over all pairs of these sessions and items this minimises
    ``Σ c (p − x·y)² + regularization (Σ|x|² + Σ|y|²)``, where pairs without a cell have
    p = 0 and c = 1: in turn all x for fixed y, then all y for fixed x, so it never rises.
    """
    cells = cells.select("seq", "item_id", "confidence").persist()
    seq_codes, item_codes = encode(cells)
    coded = _coded(cells, seq_codes, item_codes).select(F.col("i").alias("a"), F.col("u").alias("b"), "c")
    vector = F.coalesce(F.transform("vector", lambda x: x.cast("double")), zeros(factors)).alias("vector")
    start = item_codes.join(item_vectors.withColumnRenamed("item_id", "key"), "key", "left").select(F.col("code").alias("a"), vector)
    found = alternate(coded, factors, regularization, iterations, scaled=False, start=start, bits=32, cells_in_block=cells_in_block)
    cells.unpersist()
    model = FactorModel(found.where("not started").select("code", "features"), found.where("started").select("code", "features"))
    return session_factors(model, seq_codes), item_factors(model, item_codes).drop("code")


def top_score_profile(recs: DataFrame, width: float = 0.05, upper: float = 1.95) -> DataFrame:
    """bin, lower, n: histogram of each session's best score; the last bin is closed on the right."""
    bins = int(round(upper / width))
    best = recs.where(F.col("rank") == 1).select(in_bin(F.col("score"), 0.0, width, bins).alias("bin"))
    counts = best.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark: SparkSession = recs.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * F.lit(width)).alias("lower"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def export_lines(factors: DataFrame) -> DataFrame:
    """code, item_id, line: item factors printed as space-separated C-style '%e' values."""
    line = F.array_join(F.transform("features", lambda x: F.format_string("%e", x.cast("double"))), " ")
    return factors.select("code", "item_id", line.alias("line"))


def save_model(model: FactorModel, seq_codes: DataFrame, item_codes: DataFrame, path: str) -> None:
    """Write the model and both id maps below ``path`` (a new folder)."""
    model.sessions.write.parquet(f"{path}/model/sessions")
    model.items.write.parquet(f"{path}/model/items")
    seq_codes.write.parquet(f"{path}/seq_codes")
    item_codes.write.parquet(f"{path}/item_codes")


def load_model(spark: SparkSession, path: str) -> tuple[FactorModel, DataFrame, DataFrame]:
    return (
        FactorModel(spark.read.parquet(f"{path}/model/sessions"), spark.read.parquet(f"{path}/model/items")),
        spark.read.parquet(f"{path}/seq_codes"),
        spark.read.parquet(f"{path}/item_codes"),
    )
