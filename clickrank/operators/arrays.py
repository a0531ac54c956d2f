"""In-row grouping of a session's events.

A session's history is one array, so per-session, per-item counts are computed
inside the row: sort the item ids, mark where each run of equal ids starts, and
measure each run.  This is O(n log n) per session and needs no shuffle, where an
explode followed by ``groupBy(seq, item_id)`` would move every event across the
network.

Neighbouring elements are paired with ``arrays_zip`` over shifted copies rather
than by index lookups inside lambdas, which keeps the work linear even when the
optimizer inlines an array expression into several places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def previous(values: Column, null_like: Column) -> Column:
    """Element i holds ``values[i - 1]``; the first holds ``null_like`` (a typed null)."""
    return F.slice(F.concat(F.array(null_like), values), 1, F.size(values))


def with_counts(df: DataFrame, keys: str, out: str, key: str = "item_id", count: str = "views") -> DataFrame:
    """Adds ``out``: array<struct<key, count>> counting equal values of the array column ``keys``,
    in ascending key order (nulls must be removed beforehand)."""
    df = df.withColumn("_s", F.array_sort(F.col(keys)))
    df = df.withColumn("_sp", previous(F.col("_s"), F.lit(None).cast("bigint")))
    starts = F.filter(
        F.transform(F.arrays_zip("_s", "_sp"), lambda z, i: F.struct(i.alias("i"), z["_s"].alias("k"), z["_sp"].alias("p"))),
        lambda x: (x["i"] == 0) | (x["k"] != x["p"]),
    )
    df = df.withColumn("_st", starts)
    df = df.withColumn(
        "_nx",
        F.concat(F.slice(F.transform("_st", lambda x: x["i"]), 2, F.greatest(F.size("_st") - 1, F.lit(0))), F.array(F.size("_s"))),
    )
    counted = F.transform(
        F.arrays_zip("_st", "_nx"),
        lambda z: F.struct(z["_st"]["k"].alias(key), (z["_nx"] - z["_st"]["i"]).cast("bigint").alias(count)),
    )
    empty = F.array().cast(f"array<struct<{key}:bigint,{count}:bigint>>")
    return df.withColumn(out, F.when(F.size("_s") == 0, empty).otherwise(counted)).drop("_s", "_sp", "_st", "_nx")
