"""Behaviour profiles: what sessions view against what they buy.

Most profiles look at a session's view events next to its purchase.  They share
one shape: the view rows and the single buy row of every session are stacked,
joined once to the item table, and aggregated per session or per domain, so
each profile costs one join and one or two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import epoch_seconds, view_item, wallclock_time
from clickrank.functions.text import normalized_text
from clickrank.operators.arrays import previous
from clickrank.operators.events import viewed_items
from clickrank.operators.interactions import dense_codes, with_view_counts
from clickrank.operators.quantiles import exact_quantiles


def view_and_buy_rows(sessions: DataFrame, items: DataFrame, fields: list[str]) -> DataFrame:
    """seq, item_id, is_buy and item ``fields``: one row per readable view (repeats kept) and per purchase."""
    views = sessions.select(
        "seq", F.explode_outer(viewed_items(F.col("user_history"))).alias("item_id"), F.lit(False).alias("is_buy")
    ).where(F.col("item_id").isNotNull())
    buys = sessions.select("seq", F.col("item_bought").alias("item_id"), F.lit(True).alias("is_buy"))
    return views.unionByName(buys).join(items.select("item_id", *fields), "item_id", "left")


def condition_mix(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """scope, condition, n, share: conditions of catalog items, viewed items and purchases."""
    rows = view_and_buy_rows(sessions, items, ["condition"])
    scoped = rows.select(F.when(F.col("is_buy"), "purchases").otherwise("views").alias("scope"), "condition").unionByName(
        items.select(F.lit("catalog").alias("scope"), "condition")
    )
    counts = scoped.where(F.col("condition").isNotNull()).groupBy("scope", "condition").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("scope")))


def session_condition_mix(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """seq, share_new, share_used among a session's viewed and bought items with a known condition."""
    rows = view_and_buy_rows(sessions, items, ["condition"]).where(F.col("condition").isNotNull())
    per = rows.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("condition") == "new").alias("n_new"),
        F.count_if(F.col("condition") == "used").alias("n_used"),
    )
    return per.select(
        "seq",
        F.when(F.col("n_new") > 0, F.col("n_new") / F.col("n")).alias("share_new"),
        F.when(F.col("n_used") > 0, F.col("n_used") / F.col("n")).alias("share_used"),
    )


def session_price_stats(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """seq, mean_price, sd_price (viewed, repeats counted), buy_price and delta in percent."""
    rows = view_and_buy_rows(sessions, items, ["price"])
    per = rows.groupBy("seq").agg(
        F.avg(F.when(~F.col("is_buy"), F.col("price"))).alias("mean_price"),
        F.stddev_samp(F.when(~F.col("is_buy"), F.col("price"))).alias("sd_price"),
        F.max(F.when(F.col("is_buy"), F.col("price"))).alias("buy_price"),
    )
    delta = F.when(F.col("buy_price") != 0, F.lit(100.0) * (F.col("mean_price") - F.col("buy_price")) / F.col("buy_price"))
    return per.withColumn("delta", delta)


def _summary(values: DataFrame, col: str, qs: list[float], names: list[str], extra: list[str]) -> DataFrame:
    """One row: n, mean, sd and min/max (as requested in ``extra``), and exact quantiles as ``names``."""
    v = values.where(F.col(col).isNotNull()).select(col).persist()
    stats = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("sd"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    n = stats.first()["n"]
    quants = exact_quantiles(v, col, qs, n)
    cols = [F.col("n"), F.col("mean"), F.col("sd")]
    cols += [F.col(c) for c in extra]
    cols += [F.lit(x).cast("double").alias(name) for x, name in zip(quants, names)]
    return stats.select(*cols)


def price_delta_summary(stats: DataFrame) -> DataFrame:
    """n, mean, sd, min, max, p0, p10, p50, p90, p95 of delta, rounded half to even to 2 decimals."""
    s = _summary(stats, "delta", [0.0, 0.1, 0.5, 0.9, 0.95], ["p0", "p10", "p50", "p90", "p95"], ["min", "max"])
    return s.select("n", *[F.bround(c, 2).alias(c) for c in s.columns if c != "n"])


def upsell_ratio(stats: DataFrame) -> DataFrame:
    """n, mean, sd, min, p50, p90, max of buy_price / mean_price where the mean did not exceed the buy price."""
    kept = stats.where(
        (F.col("mean_price") > 0) & F.col("buy_price").isNotNull() & (F.col("mean_price") <= F.col("buy_price"))
    ).select((F.col("buy_price") / F.col("mean_price")).alias("ratio"))
    s = _summary(kept, "ratio", [0.5, 0.9], ["p50", "p90"], ["min", "max"])
    return s.select("n", "mean", "sd", "min", "p50", "p90", "max")


def approx_quantiles(stats: DataFrame, col: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """q, value: one-pass approximate quantiles (rank error at most n / accuracy)."""
    arr = F.percentile_approx(col, qs, accuracy)
    row = stats.where(F.col(col).isNotNull()).agg(arr.alias("vals"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return row.where(F.col("n") > 0).select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("double"))


def trimmed_price_delta(stats: DataFrame, lo: float = -50.17, hi: float = 1555.93, bins: int = 10) -> DataFrame:
    """bin, lower, upper, n, mean: equal-width histogram of delta strictly inside (lo, hi)."""
    kept = stats.where((F.col("delta") > lo) & (F.col("delta") < hi)).select("delta")
    bounds = kept.agg(F.min("delta").alias("mn"), F.max("delta").alias("mx"), F.avg("delta").alias("mean"), F.count(F.lit(1)).alias("n"))
    width = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("delta") - F.col("mn")) / width), F.lit(bins - 1))).cast("int")
    counts = kept.join(F.broadcast(bounds), how="inner").groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.where(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "mn", "mx", "mean"
    )
    w = (F.col("mx") - F.col("mn")) / F.lit(float(bins))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.col("mn") + F.col("bin") * w).alias("lower"),
        (F.col("mn") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
    )


def price_ratio_flags(stats: DataFrame) -> DataFrame:
    """above_1x, above_2x, above_half: shares of sessions whose mean viewed price exceeds those multiples."""

    def share(factor: float):
        return F.avg(F.when(F.coalesce(F.col("mean_price") > F.col("buy_price") * factor, F.lit(False)), 1.0).otherwise(0.0))

    return stats.agg(share(1.0).alias("above_1x"), share(2.0).alias("above_2x"), share(0.5).alias("above_half"))


def in_navigation_rates(sessions: DataFrame) -> DataFrame:
    """row_share of event rows (history plus buy row) on the bought item; session_share with any."""
    hits = F.size(F.filter(F.col("user_history"), lambda e: F.coalesce(view_item(e) == F.col("item_bought"), F.lit(False))))
    per = sessions.select((F.size("user_history") + 1).alias("rows"), hits.alias("hits"))
    return per.agg(
        (F.sum("hits") / F.sum("rows")).alias("row_share"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias("session_share"),
    )


def domain_flags(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """seq, domain_id, viewed, bought: one row per session and non-null domain it viewed or bought in."""
    rows = view_and_buy_rows(sessions, items, ["domain_id"]).where(F.col("domain_id").isNotNull())
    return rows.groupBy("seq", "domain_id").agg(
        F.bool_or(~F.col("is_buy")).alias("viewed"), F.bool_or(F.col("is_buy")).alias("bought")
    )


def domain_hit_rate(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """n_sessions, n_hit, hit_rate: sessions that viewed the bought item's (non-null) domain."""
    hits = domain_flags(sessions, items).where(F.col("viewed") & F.col("bought")).select("seq").distinct()
    flagged = sessions.select("seq").join(hits.withColumn("hit", F.lit(True)), "seq", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("hit").isNotNull()).alias("n_hit"),
        F.try_divide(F.count_if(F.col("hit").isNotNull()).cast("double"), F.count(F.lit(1)).cast("double")).alias("hit_rate"),
    )


def domain_conversion(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """domain_id, n_view_sessions, n_buy_sessions, n_both, conversion = n_both / n_view_sessions."""
    per = domain_flags(sessions, items).groupBy("domain_id").agg(
        F.count_if("viewed").alias("n_view_sessions"),
        F.count_if("bought").alias("n_buy_sessions"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("n_both"),
    )
    return per.withColumn("conversion", F.when(F.col("n_view_sessions") > 0, F.col("n_both") / F.col("n_view_sessions")))


def domain_overlap(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """n_viewed_only, n_bought_only, n_both: distinct domains by how they were reached."""
    per = domain_flags(sessions, items).groupBy("domain_id").agg(
        F.bool_or("viewed").alias("v"), F.bool_or("bought").alias("b")
    )
    return per.agg(
        F.count_if(F.col("v") & ~F.col("b")).alias("n_viewed_only"),
        F.count_if(~F.col("v") & F.col("b")).alias("n_bought_only"),
        F.count_if(F.col("v") & F.col("b")).alias("n_both"),
    )


def bought_domain_counts(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """domain_id, n_sessions: sessions per non-null domain of their purchase."""
    bought = sessions.select("seq", F.col("item_bought").alias("item_id")).join(items.select("item_id", "domain_id"), "item_id")
    return bought.where(F.col("domain_id").isNotNull()).groupBy("domain_id").agg(F.count(F.lit(1)).alias("n_sessions"))


def top_bought_domains(sessions: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """rank, domain_id, n_sessions: the k domains bought by most sessions (ties by domain)."""
    top = bought_domain_counts(sessions, items).orderBy(F.desc("n_sessions"), "domain_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_sessions"), "domain_id"))
    return top.select(rank.cast("int").alias("rank"), "domain_id", "n_sessions")


def top_domain_inventory(items: DataFrame, top_domains: DataFrame) -> DataFrame:
    """domain_id, n_items: catalog size of each listed domain (the list holds at most k rows)."""
    return (
        items.join(F.broadcast(top_domains.select("domain_id")), "domain_id")
        .groupBy("domain_id")
        .agg(F.countDistinct("item_id").alias("n_items"))
    )


def purchase_country(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """seq, pos, event_type, country: search rows and the buy row, tagged with the bought item's market."""
    tagged = F.filter(
        F.transform(
            F.col("user_history"), lambda e, i: F.struct(i.alias("pos"), e["event_type"].alias("event_type"))
        ),
        lambda x: x["event_type"] == "search",
    )
    rows = F.concat(
        tagged, F.array(F.struct(F.size("user_history").alias("pos"), F.lit("buy").alias("event_type")))
    )
    # Only the rows to return meet the items, not whole histories.
    s = sessions.select("seq", "item_bought", rows.alias("rows")).join(
        items.select(F.col("item_id").alias("item_bought"), F.substring("domain_id", 1, 3).alias("country")),
        "item_bought",
        "left",
    )
    return s.select("seq", "country", F.inline_outer("rows")).where(F.col("pos").isNotNull()).select(
        "seq", F.col("pos").cast("int"), "event_type", "country"
    )


def item_popularity(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, n_views, n_view_sessions, n_buys, in_catalog.

    Views are counted per session inside each row first, so the per-item
    aggregation sees one row per (session, item) and distinct sessions are a
    plain count.
    """
    per_session = with_view_counts(sessions).select("seq", F.inline_outer("view_counts")).where(F.col("item_id").isNotNull())
    views = per_session.groupBy("item_id").agg(F.sum("views").alias("n_views"), F.count(F.lit(1)).alias("n_view_sessions"))
    buys = sessions.groupBy(F.col("item_bought").alias("item_id")).agg(F.count(F.lit(1)).alias("n_buys"))
    both = views.join(buys, "item_id", "full_outer")
    known = items.select("item_id", F.lit(True).alias("in_catalog"))
    return both.join(known, "item_id", "left").select(
        "item_id",
        F.coalesce("n_views", F.lit(0)).cast("bigint").alias("n_views"),
        F.coalesce("n_view_sessions", F.lit(0)).cast("bigint").alias("n_view_sessions"),
        F.coalesce("n_buys", F.lit(0)).cast("bigint").alias("n_buys"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def approx_item_reach(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """item_id, approx_sessions: HyperLogLog++ estimate of distinct viewing sessions per item."""
    views = sessions.select("seq", F.explode(viewed_items(F.col("user_history"))).alias("item_id"))
    return views.groupBy("item_id").agg(F.approx_count_distinct("seq", rsd).cast("double").alias("approx_sessions"))


def session_activity(sessions: DataFrame) -> DataFrame:
    """seq, n_events, n_views, n_searches, n_items, first_ts, last_ts, span_s, all computed inside each row."""
    s = sessions.select(
        "seq",
        "user_history",
        F.filter(F.transform("user_history", lambda e: wallclock_time(e["event_timestamp"])), lambda t: t.isNotNull()).alias("_t"),
    )
    out = s.select(
        "seq",
        F.size("user_history").alias("n_events"),
        F.size(F.filter("user_history", lambda e: e["event_type"] == "view")).alias("n_views"),
        F.size(F.filter("user_history", lambda e: e["event_type"] == "search")).alias("n_searches"),
        F.size(F.array_distinct(viewed_items(F.col("user_history")))).alias("n_items"),
        F.array_min("_t").alias("first_ts"),
        F.array_max("_t").alias("last_ts"),
    )
    return out.withColumn("span_s", epoch_seconds(F.col("last_ts")) - epoch_seconds(F.col("first_ts")))


def session_quality_report(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Per session counts of events later steps must tolerate or that indicate bad input.

    Everything but catalog membership is computed inside the row; known view
    ids are counted by one join to the item ids and one aggregation.
    """
    known_ids = items.select("item_id")
    views = sessions.select("seq", F.explode(viewed_items(F.col("user_history"))).alias("item_id"))
    known_views = views.join(known_ids, "item_id", "left_semi").groupBy("seq").agg(F.count(F.lit(1)).alias("n_known"))
    s = sessions.withColumn("_t", F.transform("user_history", lambda e: wallclock_time(e["event_timestamp"])))
    s = s.withColumn("_tp", previous(F.col("_t"), F.lit(None).cast("timestamp_ntz")))
    s = s.withColumn("_hp", previous(F.col("user_history"), F.lit(None).cast("struct<event_info:string,event_timestamp:string,event_type:string>")))
    zipped = F.transform(F.arrays_zip("user_history", "_t", "_tp", "_hp"), lambda z, i: F.struct(
        (z["_t"] < z["_tp"]).alias("late"),
        ((i > 0) & (z["user_history"]["event_info"].eqNullSafe(z["_hp"]["event_info"]))
         & (z["user_history"]["event_timestamp"].eqNullSafe(z["_hp"]["event_timestamp"]))
         & (z["user_history"]["event_type"].eqNullSafe(z["_hp"]["event_type"]))).alias("repeat"),
    ))
    s = s.withColumn("_z", zipped)
    n_views = F.size(F.filter("user_history", lambda e: e["event_type"] == "view"))
    n_searches = F.size(F.filter("user_history", lambda e: e["event_type"] == "search"))
    per = s.select(
        "seq",
        "item_bought",
        F.size("user_history").alias("n_events"),
        n_views.alias("n_views"),
        n_searches.alias("n_searches"),
        (F.size("user_history") - n_views - n_searches).alias("n_other_type"),
        F.size(viewed_items(F.col("user_history"))).alias("_readable"),
        F.size(F.filter("_t", lambda t: t.isNull())).alias("n_null_times"),
        F.size(F.filter("_z", lambda z: F.coalesce(z["late"], F.lit(False)))).alias("n_out_of_order"),
        F.size(F.filter("_z", lambda z: z["repeat"])).alias("n_repeats"),
    )
    per = per.join(known_views, "seq", "left").join(
        known_ids.select(F.col("item_id").alias("item_bought"), F.lit(True).alias("bought_known")), "item_bought", "left"
    )
    return per.select(
        "seq",
        "n_events",
        "n_views",
        "n_searches",
        "n_other_type",
        (F.col("n_views") - F.coalesce("n_known", F.lit(0))).cast("int").alias("n_unknown_items"),
        "n_null_times",
        "n_out_of_order",
        "n_repeats",
        F.coalesce("bought_known", F.lit(False)).alias("bought_known"),
    )


def query_popularity(searches: DataFrame, k: int = 20) -> DataFrame:
    """lang, rank, query_norm, n_sessions, n_events from search rows ``source, seq, lang, text``.

    Each distinct text is normalised once; sessions are counted per (source, seq).
    """
    texts = searches.select("text").distinct().withColumn("query_norm", normalized_text(F.col("text")))
    rows = searches.join(texts, "text").where(F.col("query_norm") != "")
    per_session = rows.groupBy("lang", "query_norm", "source", "seq").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_session.groupBy("lang", "query_norm").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n").alias("n_events")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n_sessions"), "query_norm"))
    return per_text.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "lang", "rank", "query_norm", "n_sessions", "n_events"
    )


def gap_profile(sessions: DataFrame, languages: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """lang_seq, n_gaps, mean_gap, the named ``quantiles`` and max_gap of the seconds between events next to each other in time.

    ``sessions`` holds seq and user_history, ``languages`` seq and lang_seq (null: ``pt``).
    Gaps are taken inside the row.  Equal ones are counted before anything is sorted, so
    a window only sees the different lengths, which the span of the data bounds.
    """
    times = F.array_sort(F.filter(F.transform("user_history", lambda e: wallclock_time(e["event_timestamp"])), lambda t: t.isNotNull()))
    gaps = F.transform(F.array(times), lambda t: F.zip_with(F.slice(t, F.lit(2), F.size(t)), t, lambda after, before: F.timestamp_diff("SECOND", before, after)))[0]
    rows = sessions.select("seq", F.explode_outer(gaps).alias("gap")).where("gap is not null")
    counts = rows.join(languages, "seq", "left").groupBy(F.coalesce("lang_seq", F.lit("pt")).alias("lang_seq"), "gap").agg(F.count(F.lit(1)).alias("n"))
    market = Window.partitionBy("lang_seq")
    placed = counts.select("*", F.sum("n").over(market).alias("total"), F.sum("n").over(market.orderBy("gap")).alias("upto"))

    def quantile(q: float) -> Column:
        spot = F.lit(q) * (F.col("total") - 1)
        low, high = (F.min(F.when(F.col("upto") > edge, F.col("gap"))) for edge in (F.floor(spot), F.ceil(spot)))
        return low + (high - low) * F.first(spot - F.floor(spot))

    return placed.groupBy("lang_seq").agg(
        F.sum("n").alias("n_gaps"),
        (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_gap"),
        *[quantile(q).alias(name) for name, q in quantiles.items()],
        F.max("gap").alias("max_gap"),
    )


def price_outliers(items: DataFrame, factor: float = 100.0) -> DataFrame:
    """item_id, domain_id, price, domain_median, ratio of items priced over ``factor`` times their domain's median."""
    medians = items.where("price > 0 and domain_id is not null").groupBy("domain_id").agg(F.median("price").alias("domain_median"))
    rows = items.join(medians, "domain_id").withColumn("ratio", F.col("price") / F.col("domain_median"))
    return rows.where(F.col("price") > factor * F.col("domain_median")).select("item_id", "domain_id", "price", "domain_median", "ratio")


def target_items_by_nav_domain(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """nav_domain_id, rank, item_id, n_sessions, share: what the sessions that browse a domain buy, most bought first.

    A session browses the non-null domains of its readable views that are in ``items``,
    and counts once for each.  All pairs are ranked by their place in one distributed sort, so a
    domain that most sessions browse is spread over tasks like any other.
    """
    views = sessions.select("seq", "item_bought", F.explode_outer(F.array_distinct(viewed_items(F.col("user_history")))).alias("item_id")).where("item_id is not null")
    domains = items.where("domain_id is not null").select("item_id", "domain_id")
    browsed = views.join(domains, "item_id").select("seq", "item_bought", "domain_id").distinct()
    pairs = browsed.groupBy("domain_id", F.col("item_bought").alias("item_id")).agg(F.count(F.lit(1)).alias("n"))
    order = F.struct("domain_id", (-F.col("n")).alias("n"), "item_id").alias("_key")
    placed = dense_codes(pairs.select(order), "_key").select("_key.*", "code")
    totals = placed.groupBy("domain_id").agg(F.min("code").alias("_first"), F.sum(-F.col("n")).alias("_all"))
    return placed.join(totals, "domain_id").select(
        F.col("domain_id").alias("nav_domain_id"), (F.col("code") - F.col("_first") + 1).cast("int").alias("rank"), "item_id",
        (-F.col("n")).alias("n_sessions"), (-F.col("n") / F.col("_all")).alias("share"),
    )


def related_items(histories: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, related_id, n_both, score: the ``k`` items that most share the sessions of each viewed item.

    ``histories`` has a ``user_history`` for each session; repeated views count once, and
    null or empty histories hold none.  ``score`` is the number of sessions that view both
    items divided by those that view at least one; ties go to the smaller id.  Each pair is
    made once, inside its session's row, and counted before anything is shuffled.
    """
    seen = histories.select(F.array_distinct(viewed_items(F.col("user_history"))).alias("_seen"))
    uses = seen.select(F.explode("_seen").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = seen.where(F.size("_seen") > 1).select("_seen", F.explode("_seen").alias("a"))
    pairs = pairs.select("a", F.explode(F.filter("_seen", lambda x: x > F.col("a"))).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))
    counted = pairs.join(uses.select(F.col("item_id").alias("a"), F.col("_n").alias("n_a")), "a").join(uses.select(F.col("item_id").alias("b"), F.col("_n").alias("n_b")), "b")
    both = F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("related_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("related_id"))))
    scored = counted.select(both.alias("x"), "n_both", (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "related_id")
    ranked = scored.select("x.*", "n_both", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "related_id", "n_both", "score")
