"""Most-viewed baselines: ranked lists, padding, fallbacks and list shapes.

Lists are built inside each session row (the history is one array), so ranking
and padding need no shuffle.  A list column is ``array<bigint>`` of item ids in
rank order; ``to_long`` turns it into ``seq, rank, item_id`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import view_item
from clickrank.operators.interactions import with_view_counts


def with_top_viewed(sessions: DataFrame, k: int = 10, out: str = "top") -> DataFrame:
    """Adds ``out``: the k most-viewed items as array<struct<item_id, views>>.

    Order: views descending, then item id ascending.
    """
    s = with_view_counts(sessions, "_vc")
    ordered = F.sort_array(
        F.transform(
            "_vc", lambda c: F.struct((-c["views"]).alias("nv"), c["item_id"].alias("item_id"), c["views"].alias("views"))
        )
    )
    top = F.transform(F.slice(ordered, 1, k), lambda c: F.struct(c["item_id"].alias("item_id"), c["views"].alias("views")))
    return s.withColumn(out, top).drop("_vc")


def top_viewed(sessions: DataFrame, k: int = 10) -> DataFrame:
    """seq, rank, item_id, views: each session's k most-viewed items."""
    s = with_top_viewed(sessions, k)
    return s.select("seq", F.posexplode_outer("top").alias("p", "t")).where(F.col("p").isNotNull()).select(
        "seq", (F.col("p") + 1).cast("int").alias("rank"), F.col("t.item_id").alias("item_id"), F.col("t.views").alias("views")
    )


def pad_last(items: Column, k: int) -> Column:
    """A list filled to k items by repeating its last item."""
    return F.slice(F.concat(items, F.array_repeat(F.try_element_at(items, F.lit(-1)), F.lit(k) - F.size(items))), 1, k)


def pad_first(items: Column, k: int) -> Column:
    """A list filled to k items by repeating its first item."""
    return F.slice(F.concat(items, F.array_repeat(F.try_element_at(items, F.lit(1)), F.lit(k) - F.size(items))), 1, k)


def most_viewed_lists(sessions: DataFrame, k: int = 10, pad: str = "last") -> DataFrame:
    """seq, items: padded most-viewed lists of sessions with readable views."""
    has_view = F.exists("user_history", lambda e: view_item(e).isNotNull())
    s = with_top_viewed(sessions.where(has_view), k)
    s = s.select("seq", F.transform("top", lambda t: t["item_id"]).alias("_ids"))
    padded = pad_last(F.col("_ids"), k) if pad == "last" else pad_first(F.col("_ids"), k)
    return s.select("seq", padded.alias("items"))


def to_long(lists: DataFrame, items: str = "items") -> DataFrame:
    """seq, rank, item_id rows of a list column."""
    return lists.select("seq", F.posexplode_outer(items).alias("p", "item_id")).where(F.col("p").isNotNull()).select(
        "seq", (F.col("p") + 1).cast("int").alias("rank"), "item_id"
    )


def most_frequent_item(lists: DataFrame) -> int | None:
    """The item filling most slots across all lists; ties go to the smallest id."""
    row = (
        lists.select(F.explode("items").alias("item_id"))
        .groupBy("item_id")
        .count()
        .orderBy(F.desc("count"), "item_id")
        .first()
    )
    return None if row is None else row["item_id"]


def fill_lists(lists: DataFrame, sessions: DataFrame, fallback: Column) -> DataFrame:
    """seq, items: every session of ``sessions``; those without a list get ``fallback``."""
    return (
        sessions.select("seq")
        .join(lists, "seq", "left")
        .select("seq", F.coalesce(F.col("items"), fallback).alias("items"))
    )


def fill_most_frequent(lists: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """Sessions without a list get k copies of the commonest item in the lists."""
    item = most_frequent_item(lists)
    return fill_lists(lists, sessions, F.array_repeat(F.lit(item).cast("bigint"), k))


def top_sellers(train: DataFrame, k: int = 10) -> list[int]:
    """The k items bought by most sessions (ties by smaller id): at most k values."""
    rows = train.groupBy("item_bought").count().orderBy(F.desc("count"), "item_bought").limit(k).collect()
    return [r["item_bought"] for r in rows]


def id_array(ids: list[int]) -> Column:
    return F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast("array<bigint>")


def fill_top_sellers(lists: DataFrame, sessions: DataFrame, train: DataFrame, k: int = 10) -> DataFrame:
    """Sessions without a list get the k best-selling training items."""
    return fill_lists(lists, sessions, id_array(top_sellers(train, k)))


def to_wide(lists: DataFrame, sessions: DataFrame, k: int = 10, items: str = "items") -> DataFrame:
    """seq, rank_1 .. rank_k: one row per session, null where it has no list."""
    joined = sessions.select("seq").join(lists.select("seq", items), "seq", "left")
    return joined.select("seq", *[F.get(items, r - 1).alias(f"rank_{r}") for r in range(1, k + 1)])


def long_to_wide(recs: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """seq, rank_1 .. rank_k from long ``seq, rank, item_id`` rows (a pivot on rank)."""
    wide = recs.groupBy("seq").pivot("rank", list(range(1, k + 1))).agg(F.first("item_id"))
    wide = wide.select("seq", *[F.col(str(r)).alias(f"rank_{r}") for r in range(1, k + 1)])
    return sessions.select("seq").join(wide, "seq", "left")


def slot_coverage(sessions: DataFrame, k: int = 10) -> DataFrame:
    """slot, empty_share: share of sessions with no item at each rank before padding.

    Slot 0 is the share of all k × sessions slots that are empty.
    """
    s = with_top_viewed(sessions, k).select(F.size("top").alias("n"))
    aggs = [F.avg(F.when(F.col("n") < r, 1.0).otherwise(0.0)).alias(f"s{r}") for r in range(1, k + 1)]
    aggs.append(F.avg((F.lit(k) - F.col("n")) / F.lit(float(k))).alias("s0"))
    row = s.agg(*aggs)
    stack = ", ".join(f"{r}, s{r}" for r in range(0, k + 1))
    return row.selectExpr(f"stack({k + 1}, {stack}) as (slot, empty_share)").select(
        F.col("slot").cast("int"), F.col("empty_share").cast("double")
    )
