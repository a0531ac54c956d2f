"""The item catalog: de-duplication, languages and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import MARKET_LANGUAGES, market_language

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def distinct_items(catalog: DataFrame) -> DataFrame:
    """One row per item_id; listings of one id are identical copies, so any copy is kept."""
    return catalog.dropDuplicates(["item_id"])


def load_catalog(catalog: DataFrame) -> DataFrame:
    """The item table used by later jobs: distinct items plus ``lang`` from the category."""
    return distinct_items(catalog).withColumn("lang", market_language(F.col("category_id")))


def market_counts(items: DataFrame) -> DataFrame:
    """prefix, n_items: distinct items per domain market prefix (null domains skipped)."""
    return (
        items.where(F.col("domain_id").isNotNull())
        .groupBy(F.substring("domain_id", 1, 3).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def duplicate_titles(items: DataFrame) -> DataFrame:
    """item_id, title, n_same: items whose exact title belongs to two or more items."""
    n_same = F.count(F.lit(1)).over(Window.partitionBy("title"))
    return items.select("item_id", "title", n_same.alias("n_same")).where(F.col("n_same") >= 2)


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """One row of counts: duplicates, missing fields, bad prices, unknown markets, wide ids, shared titles.

    One grouping by item id collapses copies (remembering how many there were),
    one window by title finds shared titles, and a single global aggregate
    produces every count.
    """
    fields = ["title", "domain_id", "category_id", "price", "condition"]
    items = catalog.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in fields]
    )
    items = items.withColumn("n_title", F.count(F.lit(1)).over(Window.partitionBy("title")))
    known = list(MARKET_LANGUAGES)
    return items.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_items"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("n_duplicate_rows"),
        F.count_if(F.col("domain_id").isNull()).alias("n_null_domain"),
        F.count_if(F.col("price").isNull()).alias("n_null_price"),
        F.count_if(F.col("price") == 0).alias("n_zero_price"),
        F.count_if(F.col("condition").isNull()).alias("n_null_condition"),
        F.count_if(~F.coalesce(F.substring("category_id", 1, 3).isin(known), F.lit(False))).alias("n_unknown_market"),
        F.count_if((F.col("item_id") > INT32_MAX) | (F.col("item_id") < INT32_MIN)).alias("n_wide_ids"),
        F.count_if(F.col("n_title") >= 2).alias("n_shared_titles"),
    )


__all__ = ["load_catalog", "distinct_items", "market_counts", "duplicate_titles", "catalog_quality_report", "market_language"]
