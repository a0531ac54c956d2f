"""Jobs that turn raw histories into event tables, labels, languages and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.operators import events as ev
from clickrank.operators.catalog import load_catalog
from clickrank.operators.sampling import holdout_flags, sample_sessions
from clickrank.plans import common
from clickrank.plans import sqlparts as q


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training event in array order, plus a final buy row per session."""
    return ev.flatten_history(common.train(spark, data_dir), labelled=True)


FLATTEN_HISTORY_SQL = f"""
WITH h AS ({q.history('train_sessions', True)})
SELECT seq, CAST(pos AS INTEGER) AS pos, e.event_type, e.event_info, e.event_timestamp, item_bought FROM h
UNION ALL
SELECT seq, CAST(len(user_history) AS INTEGER), 'buy', NULL, NULL, item_bought FROM train_sessions
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training event's timestamp as naive wall-clock time."""
    return ev.parse_event_time(common.train(spark, data_dir))


PARSE_EVENT_TIME_SQL = f"""
WITH h AS ({q.history('train_sessions', False)})
SELECT seq, CAST(pos AS INTEGER) AS pos, {q.wallclock('e.event_timestamp')} AS event_ts FROM h
"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous event, wrapped to one day, and unwrapped."""
    return ev.event_gaps(common.train(spark, data_dir))


EVENT_GAPS_SQL = f"""
WITH h AS ({q.history('train_sessions', False)}),
t AS (SELECT seq, pos, {q.wallclock('e.event_timestamp')} AS ts FROM h),
d AS (
  SELECT seq, pos, CASE WHEN pos > 0 THEN date_diff('second', lag(ts) OVER (PARTITION BY seq ORDER BY pos), ts) END AS raw_diff
  FROM t
)
SELECT seq, CAST(pos AS INTEGER) AS pos, CAST(((raw_diff % 86400) + 86400) % 86400 AS BIGINT) AS time_diff,
  CAST(raw_diff AS BIGINT) AS raw_diff FROM d
"""


def flag_in_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events flagged where the session viewed the item it finally bought."""
    return ev.flag_in_navigation(common.train(spark, data_dir))


FLAG_IN_NAVIGATION_SQL = f"""
WITH h AS ({q.history('train_sessions', True)})
SELECT seq, CAST(pos AS INTEGER) AS pos, item_bought, coalesce({q.view_id()} = item_bought, false) AS in_nav FROM h
UNION ALL
SELECT seq, CAST(len(user_history) AS INTEGER), item_bought, false FROM train_sessions
"""


def item_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog item's language from its category and from its domain."""
    return ev.item_language(common.items(spark, data_dir))


ITEM_LANGUAGE_SQL = f"""
WITH {q.ITEMS}
SELECT item_id, lang, CASE WHEN domain_id IS NOT NULL THEN {q.market_lang('domain_id')} END AS domain_lang FROM items
"""


def session_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority catalog language of each training session's views."""
    return ev.session_language(common.train(spark, data_dir), common.items(spark, data_dir))


SESSION_LANGUAGE_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('train_sessions')}
SELECT seq, lang_seq, n_views_known FROM session_lang
"""


def filter_language(spark: SparkSession, data_dir: str, lang: str = "es", default: str = "pt") -> DataFrame:
    """Events of training sessions in one language; unknown languages count as ``default``."""
    train = common.train(spark, data_dir)
    langs = ev.session_language(train, common.items(spark, data_dir))
    events = ev.prepared_events(train, langs, labelled=True)
    return ev.filter_language(events, lang, default).select("seq", "pos", "event_type", "lang_seq")


FILTER_LANGUAGE_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('train_sessions')},
h AS ({q.history('train_sessions', True)}),
rows AS (
  SELECT seq, pos, e.event_type AS event_type FROM h
  UNION ALL SELECT seq, len(user_history), 'buy' FROM train_sessions
)
SELECT r.seq, CAST(r.pos AS INTEGER) AS pos, r.event_type, coalesce(l.lang_seq, 'pt') AS lang_seq
FROM rows r JOIN session_lang l ON l.seq = r.seq WHERE coalesce(l.lang_seq, 'pt') = 'es'
"""


def true_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase of each training session."""
    return ev.true_labels(common.train(spark, data_dir))


TRUE_LABELS_SQL = "SELECT seq, item_bought FROM train_sessions"


def sample_sessions_job(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded exact-size sample of whole training sessions."""
    return sample_sessions(common.train(spark, data_dir), fraction, seed)


SAMPLE_SESSIONS_SQL = f"""
WITH {q.md5_rank('train_sessions', 42, '0.1', 'sample')}
SELECT seq FROM sample
"""


def holdout_split(spark: SparkSession, data_dir: str, validation: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact-size hold-out of training sessions, written as three tables.

    Writes hold-out events without labels or buy rows, training events of the
    remaining sessions, and the hold-out labels; returns seq, is_holdout.
    """
    train = common.train(spark, data_dir)
    flags = holdout_flags(train, validation, seed).persist()
    split = train.join(flags, "seq")
    held = split.where("is_holdout").drop("is_holdout")
    rest = split.where(~F.col("is_holdout")).drop("is_holdout")
    common.write_run(ev.prepared_events(held.drop("item_bought"), None, labelled=False), spark, "holdout/events")
    common.write_run(ev.prepared_events(rest, None, labelled=True), spark, "holdout/train_events")
    common.write_run(ev.true_labels(held), spark, "holdout/labels")
    return flags


HOLDOUT_SPLIT_SQL = f"""
WITH {q.md5_rank('train_sessions', 42, '0.2', 'held')}
SELECT t.seq, h.seq IS NOT NULL AS is_holdout FROM train_sessions t LEFT JOIN held h ON h.seq = t.seq
"""


def combine_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test events under one session numbering."""
    return ev.combine_train_test(common.train(spark, data_dir), common.test(spark, data_dir))


COMBINE_TRAIN_TEST_SQL = f"""
WITH off AS (SELECT coalesce(max(seq) + 1, 0) AS o FROM train_sessions),
tr AS ({q.history('train_sessions', True)}),
te AS ({q.history('test_sessions', False)})
SELECT seq AS combined_seq, CAST(pos AS INTEGER) AS pos, seq AS orig_seq, false AS is_test,
  coalesce(e.event_type, 'buy') AS event_type, {q.view_id()} AS item_id FROM tr
UNION ALL
SELECT seq, CAST(len(user_history) AS INTEGER), seq, false, 'buy', item_bought FROM train_sessions
UNION ALL
SELECT te.seq + off.o, CAST(pos AS INTEGER), te.seq, true, coalesce(e.event_type, 'buy'), {q.view_id()} FROM te, off
"""


def _prepare(spark, data_dir, labelled: bool, force: bool) -> DataFrame:
    name = "train_sessions" if labelled else "test_sessions"

    def build() -> DataFrame:
        sessions = common.train(spark, data_dir) if labelled else common.test(spark, data_dir)
        langs = ev.session_language(sessions, common.items(spark, data_dir))
        return ev.prepared_events(sessions, langs, labelled)

    path = common.stored_table(
        spark, f"events-{name}", data_dir, [name, "item_catalog"], build, partition_by="lang_seq", force=force
    )
    schema = schemas.TRAIN_EVENTS if labelled else schemas.TEST_EVENTS
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def prepare_train_events(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The stored training event table, partitioned by session language; reused unless forced."""
    return _prepare(spark, data_dir, True, force)


_PREPARED_COLUMNS = f"""seq, CAST(pos AS INTEGER) AS pos, e.event_type AS event_type, {q.view_id()} AS item_id,
    CASE WHEN e.event_type = 'search' THEN e.event_info END AS query,
    {q.wallclock('e.event_timestamp')} AS event_ts"""

PREPARE_TRAIN_EVENTS_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('train_sessions')},
h AS ({q.history('train_sessions', True)}),
r AS (
  SELECT {_PREPARED_COLUMNS}, item_bought FROM h
  UNION ALL
  SELECT seq, CAST(len(user_history) AS INTEGER), 'buy', item_bought, NULL, NULL, item_bought FROM train_sessions
),
g AS (SELECT *, CASE WHEN pos > 0 THEN date_diff('second', lag(event_ts) OVER (PARTITION BY seq ORDER BY pos), event_ts) END AS d FROM r)
SELECT g.seq, g.pos, g.event_type, g.item_id, g.query, g.event_ts, CAST(((d % 86400) + 86400) % 86400 AS BIGINT) AS time_diff,
  g.item_bought, l.lang_seq, coalesce(g.event_type = 'view' AND g.item_id = g.item_bought, false) AS in_nav
FROM g JOIN session_lang l ON l.seq = g.seq
"""


def prepare_test_events(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The stored test event table, partitioned by session language; reused unless forced."""
    return _prepare(spark, data_dir, False, force)


PREPARE_TEST_EVENTS_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('test_sessions')},
h AS ({q.history('test_sessions', False)}),
r AS (SELECT {_PREPARED_COLUMNS} FROM h),
g AS (SELECT *, CASE WHEN pos > 0 THEN date_diff('second', lag(event_ts) OVER (PARTITION BY seq ORDER BY pos), event_ts) END AS d FROM r)
SELECT g.seq, g.pos, g.event_type, g.item_id, g.query, g.event_ts, CAST(((d % 86400) + 86400) % 86400 AS BIGINT) AS time_diff,
  l.lang_seq
FROM g JOIN session_lang l ON l.seq = g.seq
"""


def load_catalog_job(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """The stored item table: distinct items with their language."""

    def build() -> DataFrame:
        return load_catalog(common.catalog(spark, data_dir))

    path = common.stored_table(spark, "items", data_dir, ["item_catalog"], build, force=force)
    return spark.read.schema(schemas.ITEMS).parquet(path)


LOAD_CATALOG_SQL = f"""
WITH {q.ITEMS}
SELECT item_id, title, domain_id, category_id, price, condition, lang FROM items
"""


def session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training session cut into visits at pauses of over half an hour, with what happened in each."""
    return ev.session_visits(common.train(spark, data_dir))


SESSION_VISITS_SQL = f"""
WITH h AS ({q.history('train_sessions', True)}),
t AS (SELECT seq, item_bought, e, {q.wallclock('e.event_timestamp')} AS ts FROM h),
g AS (
  SELECT *, CASE WHEN date_diff('second', lag(ts) OVER w, ts) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY seq ORDER BY ts)
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY seq ORDER BY ts) AS visit FROM g)
SELECT seq, CAST(visit AS INTEGER) AS visit, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS INTEGER) AS n_events,
  CAST(count(*) FILTER (WHERE e.event_type = 'view') AS INTEGER) AS n_views,
  CAST(count(*) FILTER (WHERE e.event_type = 'search') AS INTEGER) AS n_searches,
  bool_or(coalesce({q.view_id()} = item_bought, false)) AS viewed_bought
FROM v GROUP BY seq, visit
"""
