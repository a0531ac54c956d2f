"""Exact quantiles without gathering a column into one task.

Equal values are counted first, so a value that many rows share is one row from
then on.  The distinct values are range-partitioned; each partition reports how
many rows it stands for (one small number per partition reaches the driver), which
tells the partitions that hold the requested positions.  Only those are ordered,
and linear interpolation between the values found there gives the quantiles.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_statistics(values: DataFrame, col: str, positions: list[int]) -> dict[int, float]:
    """Values at the given 0-based positions of ``col`` sorted ascending (nulls excluded)."""
    spark = values.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = (
        values.select(F.col(col).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange(parts, "v")
        .select("v", "n", F.spark_partition_id().alias("p"))
    ).persist()
    wanted, run = {}, 0
    for p, n in sorted(tuple(r) for r in counted.groupBy("p").agg(F.sum("n")).collect()):
        inside = [pos for pos in set(positions) if run <= pos < run + n]
        if inside:
            wanted[p] = run, inside
        run += n
    end = F.sum("n").over(Window.partitionBy("p").orderBy("v"))
    ends = counted.where(F.col("p").isin(list(wanted))).select("v", "n", "p", end.alias("end"))
    hit = F.lit(False)
    for p, (before, inside) in wanted.items():
        for pos in inside:
            hit = hit | ((F.col("p") == p) & (F.col("end") > pos - before) & (F.col("end") - F.col("n") <= pos - before))
    found = {}
    for r in ends.where(hit).collect():
        before, inside = wanted[r["p"]]
        found |= {pos: r["v"] for pos in inside if r["end"] - r["n"] <= pos - before < r["end"]}
    counted.unpersist()
    return found


def exact_quantiles(values: DataFrame, col: str, qs: list[float], n: int) -> list[float | None]:
    """Quantiles of ``col`` by linear interpolation at position q × (n − 1); ``n`` is its non-null count."""
    if n == 0:
        return [None for _ in qs]
    spots = {}
    for q in qs:
        pos = q * (n - 1)
        spots[q] = (math.floor(pos), math.ceil(pos), pos - math.floor(pos))
    stats = order_statistics(values, col, [i for lo, hi, _ in spots.values() for i in (lo, hi)])
    out = []
    for q in qs:
        lo, hi, frac = spots[q]
        a, b = stats[lo], stats[hi]
        out.append(a + (b - a) * frac)
    return out
