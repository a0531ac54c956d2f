"""Session-item interaction weights: view counts, purchases, recency, confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import seconds_between, view_item, wallclock_time
from clickrank.operators.arrays import with_counts
from clickrank.operators.events import viewed_items


def with_view_counts(sessions: DataFrame, out: str = "view_counts") -> DataFrame:
    """Adds ``out``: array<struct<item_id, views>> of the session's readable views, by item id."""
    s = sessions.withColumn("_ids", viewed_items(F.col("user_history")))
    return with_counts(s, "_ids", out).drop("_ids")


def view_counts(sessions: DataFrame) -> DataFrame:
    """seq, item_id, views: how often each session viewed each item (repeats count)."""
    return with_view_counts(sessions).select("seq", F.inline_outer("view_counts")).where(F.col("item_id").isNotNull())


def purchase_weights(sessions: DataFrame, buy_weight: float | None) -> DataFrame:
    """seq, item_id, event_type 'buy', weight: one constant-weight row per purchase.

    A ``buy_weight`` of None or 0 leaves purchases out.
    """
    rows = sessions.select(
        "seq",
        F.col("item_bought").alias("item_id"),
        F.lit("buy").alias("event_type"),
        F.lit(float(buy_weight or 0.0)).alias("weight"),
    )
    return rows if buy_weight else rows.limit(0)


def build_interactions(sessions: DataFrame, buy_weight: float | None = None) -> DataFrame:
    """seq, item_id, event_type, weight: view counts plus weighted purchases."""
    views = view_counts(sessions).select(
        "seq", "item_id", F.lit("view").alias("event_type"), F.col("views").cast("double").alias("weight")
    )
    if not buy_weight:
        return views
    return views.unionByName(purchase_weights(sessions, buy_weight))


def recency_weights(sessions: DataFrame, alpha: float = 0.02, unit: str = "day") -> DataFrame:
    """seq, item_id, weight = Σ (1 − alpha)^age over the item's views.

    age runs from each view to the session's last view (highest position), in
    days rounded half to even, or in hours unrounded.  A view without a time, or
    any view of a session whose last view has no time, adds 0.
    """
    views = F.filter(
        F.transform(
            F.col("user_history"),
            lambda e: F.struct(view_item(e).alias("item_id"), wallclock_time(e["event_timestamp"]).alias("t")),
        ),
        lambda v: v["item_id"].isNotNull(),
    )
    s = sessions.select("seq", views.alias("_v")).withColumn("_last", F.try_element_at("_v", F.lit(-1))["t"])
    rows = s.select("seq", "_last", F.inline("_v"))
    seconds = seconds_between(F.col("t"), F.col("_last"))
    age = F.bround(seconds / 86400.0, 0) if unit == "day" else seconds / 3600.0
    contribution = F.when(F.col("t").isNull() | F.col("_last").isNull(), F.lit(0.0)).otherwise(
        F.pow(F.lit(1.0 - alpha), age)
    )
    return rows.groupBy("seq", "item_id").agg(F.sum(contribution).alias("weight"))


def normalize_weights(interactions: DataFrame) -> DataFrame:
    """Adds ``share``: each weight divided by its session's total weight."""
    total = F.sum("weight").over(Window.partitionBy("seq"))
    return interactions.withColumn("share", F.try_divide(F.col("weight"), total))


def dense_codes(keys: DataFrame, key: str) -> DataFrame:
    """key, code: 0-based positions of the distinct keys in ascending order.

    Keys are range-partitioned and sorted, each partition counts its rows, and a
    row's code is its partition's offset plus its position inside the
    partition, read from ``monotonically_increasing_id``.  Only one count per
    partition reaches the driver.
    """
    spark = keys.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        keys.select(key)
        .distinct()
        .repartitionByRange(parts, key)
        .sortWithinPartitions(key)
        .select(key, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    )
    ordered = ordered.select(key, "_p", (F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)).alias("_i"))
    ordered = ordered.persist()
    sizes = sorted((r[0], r[1]) for r in ordered.groupBy("_p").count().collect())
    offsets, run = [], 0
    for p, c in sizes:
        offsets.append((p, run))
        run += c
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_p int, _o bigint")
    return ordered.join(F.broadcast(offset_df), "_p").select(key, (F.col("_o") + F.col("_i")).cast("int").alias("code"))


def encode_ids(interactions: DataFrame) -> DataFrame:
    """kind ('seq' or 'item'), key, code: dense 0-based codes in ascending key order."""
    seqs = dense_codes(interactions.select(F.col("seq").alias("key")), "key").select(
        F.lit("seq").alias("kind"), "key", "code"
    )
    items = dense_codes(interactions.select(F.col("item_id").alias("key")), "key").select(
        F.lit("item").alias("kind"), "key", "code"
    )
    return seqs.unionByName(items)


def confidence_matrix(interactions: DataFrame, alpha_val: float = 30.0) -> DataFrame:
    """seq, item_id, weight (summed per cell), confidence = alpha_val × weight."""
    return (
        interactions.groupBy("seq", "item_id")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("confidence", F.col("weight") * F.lit(float(alpha_val)))
    )


def model_input(train: DataFrame, test: DataFrame, offset: int, buy_weight: float) -> DataFrame:
    """seq, is_test, event_type, item_id, query, weight: what both recommenders learn from, of both tables.

    Views are counted by session and item, purchases weigh ``buy_weight``, and every
    search keeps its text as it is.  Test sessions are numbered from ``offset``.
    """

    def rows(sessions: DataFrame, is_test: bool) -> DataFrame:
        found = build_interactions(sessions, None if is_test else buy_weight).withColumn("query", F.lit(None).cast("string"))
        searches = F.filter("user_history", lambda e: e["event_type"] == "search")
        texts = sessions.select("seq", F.explode_outer(F.transform(searches, lambda e: F.struct(e["event_info"].alias("query")))).alias("_s")).where("_s is not null")
        texts = texts.select("seq", F.lit(None).cast("bigint").alias("item_id"), F.lit("search").alias("event_type"), F.lit(None).cast("double").alias("weight"), "_s.query")
        return found.unionByName(texts).select("seq", F.lit(is_test).alias("is_test"), "event_type", "item_id", "query", "weight")

    return rows(train, False).unionByName(rows(test.withColumn("seq", F.col("seq") + F.lit(offset)), True))
