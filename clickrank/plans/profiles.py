"""Jobs that profile the catalog and what sessions view against what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import catalog as cat
from clickrank.operators import profiles as pr
from clickrank.operators.events import session_language
from clickrank.plans import common
from clickrank.plans import sqlparts as q

_VB = f"""vb_ev AS ({q.history('train_sessions', True)}),
vb AS (
  SELECT seq, {q.view_id()} AS item_id, false AS is_buy FROM vb_ev WHERE {q.view_id()} IS NOT NULL
  UNION ALL SELECT seq, item_bought, true FROM train_sessions
)"""


def _train_items(spark, data_dir):
    return common.train(spark, data_dir), common.items(spark, data_dir)


def market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog items per domain market prefix."""
    return cat.market_counts(common.items(spark, data_dir))


MARKET_COUNTS_SQL = f"""
WITH {q.ITEMS}
SELECT left(domain_id, 3) AS prefix, count(*) AS n_items FROM items WHERE domain_id IS NOT NULL GROUP BY 1
"""


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items whose exact title is shared with another item."""
    return cat.duplicate_titles(common.items(spark, data_dir))


DUPLICATE_TITLES_SQL = f"""
WITH {q.ITEMS}
SELECT item_id, title, n_same FROM (SELECT item_id, title, count(*) OVER (PARTITION BY title) AS n_same FROM items)
WHERE n_same >= 2
"""


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of catalog data-quality counts."""
    return cat.catalog_quality_report(common.catalog(spark, data_dir))


CATALOG_QUALITY_REPORT_SQL = f"""
WITH {q.ITEMS},
shared AS (SELECT title FROM items GROUP BY title HAVING count(*) >= 2)
SELECT (SELECT count(*) FROM item_catalog) AS n_rows, count(*) AS n_items,
  (SELECT count(*) FROM item_catalog) - count(*) AS n_duplicate_rows,
  count(*) FILTER (WHERE domain_id IS NULL) AS n_null_domain,
  count(*) FILTER (WHERE price IS NULL) AS n_null_price,
  count(*) FILTER (WHERE price = 0) AS n_zero_price,
  count(*) FILTER (WHERE condition IS NULL) AS n_null_condition,
  count(*) FILTER (WHERE left(category_id, 3) NOT IN ('MLB', 'MLM')) AS n_unknown_market,
  count(*) FILTER (WHERE item_id > 2147483647 OR item_id < -2147483648) AS n_wide_ids,
  count(*) FILTER (WHERE title IN (SELECT title FROM shared)) AS n_shared_titles
FROM items
"""


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition shares in the catalog, among viewed items and among purchases."""
    return pr.condition_mix(*_train_items(spark, data_dir))


CONDITION_MIX_SQL = f"""
WITH {q.ITEMS}, {_VB},
sc AS (
  SELECT CASE WHEN is_buy THEN 'purchases' ELSE 'views' END AS scope, it.condition
  FROM vb LEFT JOIN items it ON it.item_id = vb.item_id
  UNION ALL SELECT 'catalog', condition FROM items
)
SELECT scope, condition, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM sc WHERE condition IS NOT NULL GROUP BY scope, condition
"""


def session_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, shares of new and used among viewed and bought items."""
    return pr.session_condition_mix(*_train_items(spark, data_dir))


SESSION_CONDITION_MIX_SQL = f"""
WITH {q.ITEMS}, {_VB},
c AS (
  SELECT vb.seq, count(*) AS n, sum(CASE WHEN it.condition = 'new' THEN 1 ELSE 0 END) AS n_new,
    sum(CASE WHEN it.condition = 'used' THEN 1 ELSE 0 END) AS n_used
  FROM vb JOIN items it ON it.item_id = vb.item_id WHERE it.condition IS NOT NULL GROUP BY vb.seq
)
SELECT seq, CASE WHEN n_new > 0 THEN n_new / n END AS share_new, CASE WHEN n_used > 0 THEN n_used / n END AS share_used FROM c
"""


def session_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session mean and spread of viewed prices, the bought price and the gap in percent."""
    return pr.session_price_stats(*_train_items(spark, data_dir))


_STATS = f"""{q.ITEMS}, {_VB},
ps AS (
  SELECT vb.seq, avg(CASE WHEN NOT is_buy THEN it.price END) AS mean_price,
    stddev_samp(CASE WHEN NOT is_buy THEN it.price END) AS sd_price,
    max(CASE WHEN is_buy THEN it.price END) AS buy_price
  FROM vb LEFT JOIN items it ON it.item_id = vb.item_id GROUP BY vb.seq
),
stats AS (
  SELECT *, CASE WHEN buy_price <> 0 THEN 100.0 * (mean_price - buy_price) / buy_price END AS delta FROM ps
)"""

SESSION_PRICE_STATS_SQL = f"WITH {_STATS} SELECT seq, mean_price, sd_price, buy_price, delta FROM stats"


def _stats(spark, data_dir):
    return pr.session_price_stats(*_train_items(spark, data_dir))


def price_delta_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics and exact percentiles of the viewed-versus-bought price gap."""
    return pr.price_delta_summary(_stats(spark, data_dir))


_R2 = "round_even({}, 2)"

PRICE_DELTA_SUMMARY_SQL = f"""
WITH {_STATS}
SELECT count(delta) AS n, {_R2.format('avg(delta)')} AS mean, {_R2.format('stddev_samp(delta)')} AS sd,
  {_R2.format('min(delta)')} AS min, {_R2.format('max(delta)')} AS max,
  {_R2.format('quantile_cont(delta, 0.0)')} AS p0, {_R2.format('quantile_cont(delta, 0.1)')} AS p10,
  {_R2.format('quantile_cont(delta, 0.5)')} AS p50, {_R2.format('quantile_cont(delta, 0.9)')} AS p90,
  {_R2.format('quantile_cont(delta, 0.95)')} AS p95
FROM stats WHERE delta IS NOT NULL
"""


def approx_price_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate percentiles of the price gap (rank error at most n / 10,000)."""
    return pr.approx_quantiles(_stats(spark, data_dir), "delta", [0.1, 0.5, 0.9, 0.95])


def trimmed_price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and 10-bin histogram of the price gap strictly inside (-50.17, 1555.93)."""
    return pr.trimmed_price_delta(_stats(spark, data_dir))


TRIMMED_PRICE_DELTA_SQL = f"""
WITH {_STATS},
kept AS (SELECT delta FROM stats WHERE delta > -50.17 AND delta < 1555.93),
b AS (SELECT min(delta) AS mn, max(delta) AS mx, avg(delta) AS mean, count(*) AS n FROM kept),
binned AS (
  SELECT CAST(CASE WHEN (mx - mn) / 10.0 = 0 THEN 0 ELSE least(floor((delta - mn) / ((mx - mn) / 10.0)), 9) END AS INTEGER) AS bin
  FROM kept, b
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(unnest(range(0, 10)) AS INTEGER) AS bin, mn, mx, mean FROM b WHERE n > 0)
SELECT g.bin, g.mn + g.bin * ((g.mx - g.mn) / 10.0) AS lower, g.mn + (g.bin + 1) * ((g.mx - g.mn) / 10.0) AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n, g.mean
FROM grid g LEFT JOIN counts c ON c.bin = g.bin
"""


def price_ratio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of sessions whose mean viewed price exceeds 1x, 2x and 0.5x the bought price."""
    return pr.price_ratio_flags(_stats(spark, data_dir))


PRICE_RATIO_FLAGS_SQL = f"""
WITH {_STATS}
SELECT avg(CASE WHEN mean_price > buy_price THEN 1.0 ELSE 0.0 END) AS above_1x,
  avg(CASE WHEN mean_price > 2 * buy_price THEN 1.0 ELSE 0.0 END) AS above_2x,
  avg(CASE WHEN mean_price > 0.5 * buy_price THEN 1.0 ELSE 0.0 END) AS above_half
FROM stats
"""


def upsell_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of buy price over mean viewed price where sessions paid at least that mean."""
    return pr.upsell_ratio(_stats(spark, data_dir))


UPSELL_RATIO_SQL = f"""
WITH {_STATS},
r AS (SELECT buy_price / mean_price AS ratio FROM stats
      WHERE mean_price > 0 AND buy_price IS NOT NULL AND mean_price <= buy_price)
SELECT count(ratio) AS n, avg(ratio) AS mean, stddev_samp(ratio) AS sd, min(ratio) AS min,
  quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.9) AS p90, max(ratio) AS max
FROM r
"""


def in_navigation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of event rows on the bought item and share of sessions that viewed it."""
    return pr.in_navigation_rates(common.train(spark, data_dir))


IN_NAVIGATION_RATES_SQL = f"""
WITH h AS ({q.history('train_sessions', True)}),
per AS (
  SELECT t.seq, len(t.user_history) + 1 AS n_rows,
    (SELECT count(*) FROM h WHERE h.seq = t.seq AND {q.view_id('h.e')} = h.item_bought) AS hits
  FROM train_sessions t
)
SELECT sum(hits) / sum(n_rows) AS row_share, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS session_share FROM per
"""

_FLAGS = f"""{q.ITEMS}, {_VB},
df AS (
  SELECT vb.seq, it.domain_id, bool_or(NOT is_buy) AS viewed, bool_or(is_buy) AS bought
  FROM vb JOIN items it ON it.item_id = vb.item_id WHERE it.domain_id IS NOT NULL GROUP BY vb.seq, it.domain_id
)"""


def domain_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training sessions that viewed the domain of the item they bought."""
    return pr.domain_hit_rate(*_train_items(spark, data_dir))


DOMAIN_HIT_RATE_SQL = f"""
WITH {_FLAGS},
hits AS (SELECT DISTINCT seq FROM df WHERE viewed AND bought)
SELECT count(*) AS n_sessions, count(h.seq) AS n_hit, count(h.seq) / count(*) AS hit_rate
FROM train_sessions t LEFT JOIN hits h ON h.seq = t.seq
"""


def domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct domains only viewed, only bought, and both."""
    return pr.domain_overlap(*_train_items(spark, data_dir))


DOMAIN_OVERLAP_SQL = f"""
WITH {_FLAGS},
d AS (SELECT domain_id, bool_or(viewed) AS v, bool_or(bought) AS b FROM df GROUP BY domain_id)
SELECT count(*) FILTER (WHERE v AND NOT b) AS n_viewed_only, count(*) FILTER (WHERE b AND NOT v) AS n_bought_only,
  count(*) FILTER (WHERE v AND b) AS n_both FROM d
"""


def domain_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, sessions that viewed it, bought in it, both, and the conversion share."""
    return pr.domain_conversion(*_train_items(spark, data_dir))


DOMAIN_CONVERSION_SQL = f"""
WITH {_FLAGS}
SELECT domain_id, count(*) FILTER (WHERE viewed) AS n_view_sessions, count(*) FILTER (WHERE bought) AS n_buy_sessions,
  count(*) FILTER (WHERE viewed AND bought) AS n_both,
  CASE WHEN count(*) FILTER (WHERE viewed) > 0 THEN count(*) FILTER (WHERE viewed AND bought) / count(*) FILTER (WHERE viewed) END AS conversion
FROM df GROUP BY domain_id
"""


def top_bought_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten domains bought by the most training sessions."""
    return pr.top_bought_domains(*_train_items(spark, data_dir), k=10)


_TOP_DOMAINS = f"""{q.ITEMS},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, domain_id) AS INTEGER) AS rank, domain_id, n AS n_sessions
  FROM (SELECT it.domain_id, count(*) AS n FROM train_sessions t JOIN items it ON it.item_id = t.item_bought
        WHERE it.domain_id IS NOT NULL GROUP BY it.domain_id)
  QUALIFY rank <= 10
)"""

TOP_BOUGHT_DOMAINS_SQL = f"WITH {_TOP_DOMAINS} SELECT rank, domain_id, n_sessions FROM top"


def top_domain_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size of each of the ten most-bought domains."""
    train, items = _train_items(spark, data_dir)
    return pr.top_domain_inventory(items, pr.top_bought_domains(train, items, k=10))


TOP_DOMAIN_INVENTORY_SQL = f"""
WITH {_TOP_DOMAINS}
SELECT it.domain_id, count(DISTINCT it.item_id) AS n_items FROM items it JOIN top ON top.domain_id = it.domain_id
GROUP BY it.domain_id
"""


def purchase_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search and buy rows tagged with the market of the bought item."""
    return pr.purchase_country(*_train_items(spark, data_dir))


PURCHASE_COUNTRY_SQL = f"""
WITH {q.ITEMS}, h AS ({q.history('train_sessions', True)})
SELECT h.seq, CAST(h.pos AS INTEGER) AS pos, 'search' AS event_type, left(it.domain_id, 3) AS country
FROM h LEFT JOIN items it ON it.item_id = h.item_bought WHERE h.e.event_type = 'search'
UNION ALL
SELECT t.seq, CAST(len(t.user_history) AS INTEGER), 'buy', left(it.domain_id, 3)
FROM train_sessions t LEFT JOIN items it ON it.item_id = t.item_bought
"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, view events, viewing sessions and purchases in training, and catalog membership."""
    return pr.item_popularity(*_train_items(spark, data_dir))


ITEM_POPULARITY_SQL = f"""
WITH {q.ITEMS}, h AS ({q.history('train_sessions', False)}),
v AS (SELECT seq, {q.view_id()} AS item_id FROM h WHERE {q.view_id()} IS NOT NULL),
va AS (SELECT item_id, count(*) AS n_views, count(DISTINCT seq) AS n_view_sessions FROM v GROUP BY item_id),
ba AS (SELECT item_bought AS item_id, count(*) AS n_buys FROM train_sessions GROUP BY item_bought),
a AS (
  SELECT coalesce(va.item_id, ba.item_id) AS item_id, coalesce(va.n_views, 0) AS n_views,
    coalesce(va.n_view_sessions, 0) AS n_view_sessions, coalesce(ba.n_buys, 0) AS n_buys
  FROM va FULL OUTER JOIN ba ON ba.item_id = va.item_id
)
SELECT item_id, n_views, n_view_sessions, n_buys, item_id IN (SELECT item_id FROM items) AS in_catalog FROM a
"""


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of how many training sessions viewed each item."""
    return pr.approx_item_reach(common.train(spark, data_dir))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test session: events, views, searches, distinct items and time span."""
    return pr.session_activity(common.test(spark, data_dir))


SESSION_ACTIVITY_SQL = f"""
WITH h AS ({q.history('test_sessions', False)}),
per AS (
  SELECT seq, count(*) FILTER (WHERE e.event_type = 'view') AS n_views,
    count(*) FILTER (WHERE e.event_type = 'search') AS n_searches,
    count(DISTINCT {q.view_id()}) AS n_items,
    min({q.wallclock('e.event_timestamp')}) AS first_ts, max({q.wallclock('e.event_timestamp')}) AS last_ts
  FROM h GROUP BY seq
)
SELECT t.seq, CAST(len(t.user_history) AS INTEGER) AS n_events, CAST(coalesce(p.n_views, 0) AS INTEGER) AS n_views,
  CAST(coalesce(p.n_searches, 0) AS INTEGER) AS n_searches, CAST(coalesce(p.n_items, 0) AS INTEGER) AS n_items,
  p.first_ts, p.last_ts, date_diff('second', p.first_ts, p.last_ts) AS span_s
FROM test_sessions t LEFT JOIN per p ON p.seq = t.seq
"""


def session_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training session counts of dirty or unusual events."""
    return pr.session_quality_report(*_train_items(spark, data_dir))


SESSION_QUALITY_REPORT_SQL = f"""
WITH {q.ITEMS}, h AS ({q.history('train_sessions', False)}),
x AS (
  SELECT seq, pos, e, {q.wallclock('e.event_timestamp')} AS t,
    lag(e) OVER (PARTITION BY seq ORDER BY pos) AS pe,
    lag({q.wallclock('e.event_timestamp')}) OVER (PARTITION BY seq ORDER BY pos) AS pt
  FROM h
),
per AS (
  SELECT seq, count(*) FILTER (WHERE e.event_type = 'view') AS n_views,
    count(*) FILTER (WHERE e.event_type = 'search') AS n_searches,
    count(*) FILTER (WHERE e.event_type = 'view' AND ({q.view_id()} IS NULL OR {q.view_id()} NOT IN (SELECT item_id FROM items))) AS n_unknown,
    count(*) FILTER (WHERE t IS NULL) AS n_null_times,
    count(*) FILTER (WHERE t < pt) AS n_out_of_order,
    count(*) FILTER (WHERE pos > 0 AND e.event_info IS NOT DISTINCT FROM pe.event_info
      AND e.event_timestamp IS NOT DISTINCT FROM pe.event_timestamp AND e.event_type IS NOT DISTINCT FROM pe.event_type) AS n_repeats
  FROM x GROUP BY seq
)
SELECT t.seq, CAST(len(t.user_history) AS INTEGER) AS n_events, CAST(coalesce(p.n_views, 0) AS INTEGER) AS n_views,
  CAST(coalesce(p.n_searches, 0) AS INTEGER) AS n_searches,
  CAST(len(t.user_history) - coalesce(p.n_views, 0) - coalesce(p.n_searches, 0) AS INTEGER) AS n_other_type,
  CAST(coalesce(p.n_unknown, 0) AS INTEGER) AS n_unknown_items, CAST(coalesce(p.n_null_times, 0) AS INTEGER) AS n_null_times,
  CAST(coalesce(p.n_out_of_order, 0) AS INTEGER) AS n_out_of_order, CAST(coalesce(p.n_repeats, 0) AS INTEGER) AS n_repeats,
  t.item_bought IN (SELECT item_id FROM items) AS bought_known
FROM train_sessions t LEFT JOIN per p ON p.seq = t.seq
"""


def _searches(sessions: DataFrame, items: DataFrame, source: str) -> DataFrame:
    langs = session_language(sessions, items)
    rows = sessions.select(
        "seq", F.explode(F.filter("user_history", lambda e: e["event_type"] == "search")).alias("e")
    )
    return rows.join(langs.select("seq", "lang_seq"), "seq", "left").select(
        F.lit(source).alias("source"), "seq", F.coalesce("lang_seq", F.lit("pt")).alias("lang"), F.col("e.event_info").alias("text")
    )


def query_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent normalised search texts per session language, over both session tables."""
    items = common.items(spark, data_dir)
    searches = _searches(common.train(spark, data_dir), items, "train").unionByName(
        _searches(common.test(spark, data_dir), items, "test")
    )
    return pr.query_popularity(searches, k=20)


QUERY_POPULARITY_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('train_sessions', 'ltr')}, {q.session_lang('test_sessions', 'lte')},
htr AS ({q.history('train_sessions', False)}), hte AS ({q.history('test_sessions', False)}),
s AS (
  SELECT 'train' AS src, h.seq, coalesce(l.lang_seq, 'pt') AS lang, h.e.event_info AS text
  FROM htr h JOIN ltr l ON l.seq = h.seq WHERE h.e.event_type = 'search'
  UNION ALL
  SELECT 'test', h.seq, coalesce(l.lang_seq, 'pt'), h.e.event_info FROM hte h JOIN lte l ON l.seq = h.seq WHERE h.e.event_type = 'search'
),
n AS (SELECT src, seq, lang, array_to_string(regexp_extract_all(lower(nfc_normalize(text)), '[\\p{{L}}\\p{{N}}]+'), ' ') AS qn FROM s),
a AS (SELECT lang, qn, count(DISTINCT (src, seq)) AS n_sessions, count(*) AS n_events FROM n WHERE qn <> '' GROUP BY lang, qn)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY n_sessions DESC, qn) AS INTEGER) AS rank, qn AS query_norm,
  n_sessions, n_events
FROM a QUALIFY rank <= 20
"""


GAP_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def session_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses between consecutive events per market, over training and test sessions, to tune where visits are split."""
    items = common.items(spark, data_dir)
    parts = []
    for number, sessions in enumerate((common.train(spark, data_dir), common.test(spark, data_dir))):
        key = F.struct(F.lit(number).alias("source"), "seq").alias("seq")
        parts.append((sessions.select(key, "user_history"), session_language(sessions, items).select(key, "lang_seq")))
    return pr.gap_profile(parts[0][0].unionByName(parts[1][0]), parts[0][1].unionByName(parts[1][1]), GAP_QUANTILES)


_GAPS = " UNION ALL ".join(
    f"""SELECT coalesce(l.lang_seq, 'pt') AS lang_seq, date_diff('second', lag(t) OVER (PARTITION BY h.seq ORDER BY t), t) AS gap
  FROM (SELECT seq, {q.wallclock('e.event_timestamp')} AS t FROM ({q.history(table, False)})) h LEFT JOIN {name} l ON l.seq = h.seq WHERE t IS NOT NULL"""
    for table, name in (("train_sessions", "train_lang"), ("test_sessions", "test_lang"))
)
SESSION_GAP_PROFILE_SQL = f"""
WITH {q.ITEMS}, {q.session_lang('train_sessions', 'train_lang')}, {q.session_lang('test_sessions', 'test_lang')},
gaps AS ({_GAPS})
SELECT lang_seq, count(*) AS n_gaps, avg(gap) AS mean_gap, {', '.join(f'quantile_cont(gap, {v}) AS {k}' for k, v in GAP_QUANTILES.items())}, max(gap) AS max_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY lang_seq
"""


def price_outlier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items priced over 100 times their domain's median, most likely entry errors."""
    return pr.price_outliers(common.items(spark, data_dir))


PRICE_OUTLIER_ITEMS_SQL = f"""
WITH {q.ITEMS}, m AS (SELECT domain_id, median(price) AS domain_median FROM items WHERE price > 0 AND domain_id IS NOT NULL GROUP BY domain_id)
SELECT i.item_id, i.domain_id, i.price, m.domain_median, i.price / m.domain_median AS ratio
FROM items i JOIN m ON m.domain_id = i.domain_id WHERE i.price > 100 * m.domain_median
"""


def target_items_by_nav_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each browsed product domain, all items that sessions browsing it bought, most bought first."""
    return pr.target_items_by_nav_domain(*_train_items(spark, data_dir))


TARGET_ITEMS_BY_NAV_DOMAIN_SQL = f"""
WITH {q.ITEMS}, {_VB},
b AS (
  SELECT DISTINCT vb.seq, it.domain_id, t.item_bought FROM vb
  JOIN items it ON it.item_id = vb.item_id JOIN train_sessions t ON t.seq = vb.seq
  WHERE NOT vb.is_buy AND it.domain_id IS NOT NULL
),
p AS (SELECT domain_id, item_bought AS item_id, count(*) AS n FROM b GROUP BY ALL)
SELECT domain_id AS nav_domain_id, CAST(row_number() OVER (PARTITION BY domain_id ORDER BY n DESC, item_id) AS INTEGER) AS rank,
  item_id, n AS n_sessions, n / sum(n) OVER (PARTITION BY domain_id) AS share
FROM p
"""


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewed item, the ten items that most share its sessions, as a 'shoppers also viewed' list."""
    return pr.related_items(common.train(spark, data_dir).select("user_history").unionByName(common.test(spark, data_dir).select("user_history")))


RELATED_ITEMS_SQL = f"""
WITH a_ev AS ({q.history('train_sessions', True)}), b_ev AS ({q.history('test_sessions', False)}),
v AS (
  SELECT DISTINCT 'train' AS part, seq, {q.view_id()} AS item FROM a_ev WHERE {q.view_id()} IS NOT NULL
  UNION ALL SELECT DISTINCT 'test', seq, {q.view_id()} FROM b_ev WHERE {q.view_id()} IS NOT NULL
),
n AS (SELECT item, count(*) AS n FROM v GROUP BY 1),
p AS (SELECT x.item AS a, y.item AS b, count(*) AS n_both FROM v x JOIN v y ON x.part = y.part AND x.seq = y.seq AND x.item <> y.item GROUP BY ALL),
s AS (SELECT a, b, n_both, n_both / (na.n + nb.n - n_both) AS score FROM p JOIN n na ON na.item = a JOIN n nb ON nb.item = b)
SELECT a AS item_id, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS INTEGER) AS rank, b AS related_id, n_both, score
FROM s QUALIFY rank <= 10
"""
