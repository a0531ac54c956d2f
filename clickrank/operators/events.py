"""From nested session histories to flat event tables.

Sessions arrive one per row with their whole history as an array, so every
per-session step (event times, gaps, label flags) is computed inside the row
with higher-order array functions before a single ``posexplode``.  That needs
no shuffle and no window over the exploded events; only the session language,
which looks items up in the catalog, joins and aggregates across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.operators.arrays import previous
from clickrank.functions.columns import (
    epoch_seconds,
    market_language,
    seconds_between,
    view_item,
    wallclock_time,
    whole_number,
    wrap_day,
)

BUY = "buy"


def _buy_event() -> Column:
    return F.struct(
        F.lit(None).cast("string").alias("event_info"),
        F.lit(None).cast("string").alias("event_timestamp"),
        F.lit(BUY).alias("event_type"),
    )


def with_buy_event(history: Column) -> Column:
    """The history with a final ``buy`` event appended."""
    return F.concat(history, F.array(_buy_event()))


def viewed_items(history: Column) -> Column:
    """Readable item ids of a history's view events, in order, repeats kept."""
    return F.filter(F.transform(history, view_item), lambda x: x.isNotNull())


def flatten_history(sessions: DataFrame, labelled: bool = True) -> DataFrame:
    """One row per history event in array order; labelled sessions get a final buy row.

    Columns: seq, pos, event_type, event_info, event_timestamp[, item_bought].
    """
    history = with_buy_event(F.col("user_history")) if labelled else F.col("user_history")
    extra = ["item_bought"] if labelled else []
    return sessions.select("seq", *extra, F.posexplode_outer(history).alias("pos", "e")).where(F.col("pos").isNotNull()).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.event_info").alias("event_info"),
        F.col("e.event_timestamp").alias("event_timestamp"),
        *extra,
    )


def parse_event_time(sessions: DataFrame) -> DataFrame:
    """seq, pos, event_ts for every history event."""
    return sessions.select("seq", F.posexplode("user_history").alias("pos", "e")).select(
        "seq", F.col("pos").cast("int").alias("pos"), wallclock_time(F.col("e.event_timestamp")).alias("event_ts")
    )


def timed_events(df: DataFrame, history: Column, keep: list[str]) -> DataFrame:
    """One row per event: ``keep`` columns, pos, the event e, its wall-clock event_ts and raw_diff,
    the seconds since the previous event by position.

    Inside the row each event is only paired with its predecessor (a shifted
    copy of the array, no parsing); after the explode, both timestamps are
    parsed by ordinary code-generated expressions.  No window or shuffle is
    needed, because a session's events never leave its row.
    """
    null_event = F.lit(None).cast("struct<event_info:string,event_timestamp:string,event_type:string>")
    df = df.select(*keep, history.alias("_h"))
    df = df.select(*keep, "_h", previous(F.col("_h"), null_event).alias("_p"))
    rows = df.select(*keep, F.posexplode_outer(F.arrays_zip("_h", "_p")).alias("pos", "z")).where(F.col("pos").isNotNull())
    rows = rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("z._h").alias("e"),
        wallclock_time(F.col("z._h.event_timestamp")).alias("event_ts"),
        wallclock_time(F.col("z._p.event_timestamp")).alias("_prev_ts"),
    )
    diff = F.when(F.col("pos") > 0, epoch_seconds(F.col("event_ts")) - epoch_seconds(F.col("_prev_ts")))
    return rows.select(*keep, "pos", "e", "event_ts", diff.alias("raw_diff"))


def event_gaps(sessions: DataFrame, wrap_days: bool = True) -> DataFrame:
    """Seconds since the previous event (by position) within each session.

    ``time_diff`` is reduced modulo one day when ``wrap_days``;
    ``raw_diff`` is the plain difference.
    """
    rows = timed_events(sessions, F.col("user_history"), ["seq"])
    diff = wrap_day(F.col("raw_diff")) if wrap_days else F.col("raw_diff")
    return rows.select(
        "seq", "pos", diff.cast("bigint").alias("time_diff"), F.col("raw_diff").cast("bigint")
    )


def flag_in_navigation(sessions: DataFrame) -> DataFrame:
    """seq, pos, item_bought, in_nav: true on views of the item the session bought."""
    rows = sessions.select(
        "seq", "item_bought", F.posexplode_outer(with_buy_event(F.col("user_history"))).alias("pos", "e")
    ).where(F.col("pos").isNotNull())
    return rows.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "item_bought",
        F.coalesce(view_item(F.col("e")) == F.col("item_bought"), F.lit(False)).alias("in_nav"),
    )


def item_language(items: DataFrame) -> DataFrame:
    """item_id, lang (from the category prefix), domain_lang (from the domain prefix)."""
    return items.select(
        "item_id",
        market_language(F.col("category_id")).alias("lang"),
        market_language(F.col("domain_id")).alias("domain_lang"),
    )


def session_language(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """seq, lang_seq, n_views_known: majority catalog language over a session's views.

    Each view of a catalog item counts once (repeats count again); ties go to the
    smallest language code; null without such views.  ``items`` is the
    de-duplicated catalog with a ``lang`` column.
    """
    views = sessions.select("seq", F.explode_outer(viewed_items(F.col("user_history"))).alias("item_id")).where(
        F.col("item_id").isNotNull()
    )
    known = views.join(items.select("item_id", "lang"), "item_id")
    per_session = known.groupBy("seq").agg(
        F.mode("lang", deterministic=True).alias("lang_seq"), F.count(F.lit(1)).cast("int").alias("n_views_known")
    )
    return (
        sessions.select("seq")
        .join(per_session, "seq", "left")
        .select("seq", "lang_seq", F.coalesce("n_views_known", F.lit(0)).alias("n_views_known"))
    )


def prepared_events(sessions: DataFrame, languages: DataFrame | None, labelled: bool) -> DataFrame:
    """The flat event table.

    One row per history event, plus a final buy row per labelled session, with
    item_id, query, event_ts, time_diff (wrapped to a day), item_bought, lang_seq
    and in_nav.  ``languages`` is ``session_language`` output (or None to skip
    the column); it is joined to the compact session rows, before exploding.
    """
    if languages is not None:
        sessions = sessions.join(languages.select("seq", "lang_seq"), "seq", "left")
    history = with_buy_event(F.col("user_history")) if labelled else F.col("user_history")
    keep = [c for c in ("item_bought", "lang_seq") if c in sessions.columns]
    rows = timed_events(sessions, history, ["seq", *keep])
    item_id = view_item(F.col("e"))
    if labelled:
        item_id = F.when(F.col("e.event_type") == BUY, F.col("item_bought")).otherwise(item_id)
    cols = [
        "seq",
        "pos",
        F.col("e.event_type").alias("event_type"),
        item_id.alias("item_id"),
        F.when(F.col("e.event_type") == "search", F.col("e.event_info")).alias("query"),
        "event_ts",
        wrap_day(F.col("raw_diff")).cast("bigint").alias("time_diff"),
    ]
    if labelled:
        cols.append("item_bought")
    if languages is not None:
        cols.append("lang_seq")
    if labelled:
        cols.append(
            F.coalesce(
                (F.col("e.event_type") == "view") & (view_item(F.col("e")) == F.col("item_bought")), F.lit(False)
            ).alias("in_nav")
        )
    return rows.select(*cols)


def filter_language(events: DataFrame, lang: str = "both", default: str = "pt") -> DataFrame:
    """Fill a null session language with ``default``, then keep one language (or both)."""
    filled = events.withColumn("lang_seq", F.coalesce(F.col("lang_seq"), F.lit(default)))
    if lang == "both":
        return filled
    return filled.where(F.col("lang_seq") == lang)


def true_labels(sessions: DataFrame) -> DataFrame:
    """seq, item_bought of every labelled session."""
    return sessions.select("seq", "item_bought")


def combine_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and test events under one numbering; test ids shift by max(train.seq) + 1.

    Columns: combined_seq, pos, orig_seq, is_test, event_type, item_id.
    """
    offset = combined_offset(train)
    tr = flatten_history(train, labelled=True).select(
        F.col("seq").alias("combined_seq"),
        "pos",
        F.col("seq").alias("orig_seq"),
        F.lit(False).alias("is_test"),
        F.coalesce(F.col("event_type"), F.lit(BUY)).alias("event_type"),
        F.when(F.col("event_type") == BUY, F.col("item_bought"))
        .when(F.col("event_type") == "view", whole_number(F.col("event_info")))
        .alias("item_id"),
    )
    te = flatten_history(test, labelled=False).select(
        (F.col("seq") + F.lit(offset)).alias("combined_seq"),
        "pos",
        F.col("seq").alias("orig_seq"),
        F.lit(True).alias("is_test"),
        F.coalesce(F.col("event_type"), F.lit(BUY)).alias("event_type"),
        F.when(F.col("event_type") == "view", whole_number(F.col("event_info"))).alias("item_id"),
    )
    return tr.unionByName(te)


def combined_offset(train: DataFrame) -> int:
    """max(train.seq) + 1 (0 for no training sessions): the shift applied to test ids."""
    top = train.agg(F.max("seq")).first()[0]
    return 0 if top is None else top + 1


#: A longer pause, in seconds, ends a visit.
VISIT_PAUSE = 1800


def session_visits(sessions: DataFrame, pause: int = VISIT_PAUSE) -> DataFrame:
    """seq, visit, first_ts, last_ts, n_events, n_views, n_searches, viewed_bought: each session cut at its pauses.

    Events with a readable time are sorted inside the row, and a visit starts wherever
    more than ``pause`` seconds have passed since the event before, so no session
    leaves its row.  Sessions without a readable time give no row.
    """
    timed = F.transform(
        "user_history",
        lambda e: F.struct(wallclock_time(e["event_timestamp"]).alias("ts"), e["event_type"].alias("kind"), F.coalesce(view_item(e) == F.col("item_bought"), F.lit(False)).alias("bought")),
    )
    rows = sessions.select("seq", F.sort_array(F.filter(timed, lambda e: e["ts"].isNotNull())).alias("_e")).where(F.size("_e") > 0)
    rows = rows.select("seq", "_e", previous(F.transform("_e", lambda e: e["ts"]), F.lit(None).cast("timestamp_ntz")).alias("_before"))
    starts = F.transform(F.arrays_zip("_e", "_before"), lambda z, i: F.when((i == 0) | (seconds_between(z["_before"], z["_e"]["ts"]) > pause), i))
    rows = rows.select("seq", "_e", F.array_compact(starts).alias("_start"))
    rows = rows.select("seq", "_e", "_start", F.concat(F.slice("_start", F.lit(2), F.size("_start")), F.array(F.size("_e"))).alias("_end"))
    visits = F.transform(F.arrays_zip("_start", "_end"), lambda z: F.slice("_e", z["_start"] + 1, z["_end"] - z["_start"]))
    cut = rows.select("seq", F.posexplode_outer(visits).alias("_at", "_v"))
    return cut.select(
        "seq", (F.col("_at") + 1).cast("int").alias("visit"), F.col("_v")[0]["ts"].alias("first_ts"), F.element_at("_v", -1)["ts"].alias("last_ts"),
        F.size("_v").alias("n_events"),
        F.size(F.filter("_v", lambda e: e["kind"] == "view")).alias("n_views"),
        F.size(F.filter("_v", lambda e: e["kind"] == "search")).alias("n_searches"),
        F.exists("_v", lambda e: e["bought"]).alias("viewed_bought"),
    )
