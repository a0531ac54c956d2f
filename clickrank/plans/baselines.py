"""Jobs for interaction weights, most-viewed baselines and their NDCG evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.operators import baselines as bl
from clickrank.operators import evaluation as evl
from clickrank.operators import interactions as ia
from clickrank.operators.events import combined_offset
from clickrank.operators.sampling import sample_sessions
from clickrank.plans import common
from clickrank.plans import sqlparts as q

K = 10
BUY_WEIGHT = 200.0
ALPHA_VAL = 100.0


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each training session viewed each item."""
    return ia.view_counts(common.train(spark, data_dir))


VIEW_COUNTS_SQL = f"""
WITH {q.view_counts('train_sessions')}
SELECT seq, item_id, views FROM vc
"""


def purchase_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training purchase as an interaction of weight 200."""
    return ia.purchase_weights(common.train(spark, data_dir), BUY_WEIGHT)


PURCHASE_WEIGHTS_SQL = "SELECT seq, item_bought AS item_id, 'buy' AS event_type, 200.0 AS weight FROM train_sessions"


def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts plus purchases of weight 200."""
    return ia.build_interactions(common.train(spark, data_dir), BUY_WEIGHT)


_INTERACTIONS = f"""{q.view_counts('train_sessions')},
inter AS (
  SELECT seq, item_id, 'view' AS event_type, CAST(views AS DOUBLE) AS weight FROM vc
  UNION ALL SELECT seq, item_bought, 'buy', 200.0 FROM train_sessions
)"""

BUILD_INTERACTIONS_SQL = f"WITH {_INTERACTIONS} SELECT seq, item_id, event_type, weight FROM inter"


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts discounted by age before the session's last view (alpha 0.02 per day)."""
    return ia.recency_weights(common.train(spark, data_dir), alpha=0.02, unit="day")


RECENCY_WEIGHTS_SQL = f"""
WITH h AS ({q.history('train_sessions', False)}),
v AS (SELECT seq, pos, {q.view_id()} AS item_id, {q.wallclock('e.event_timestamp')} AS t FROM h WHERE {q.view_id()} IS NOT NULL),
lp AS (SELECT seq, max(pos) AS mp FROM v GROUP BY seq),
tl AS (SELECT v.seq, v.t AS t_last FROM v JOIN lp ON lp.seq = v.seq AND lp.mp = v.pos)
SELECT v.seq, v.item_id, sum(CASE WHEN v.t IS NULL OR tl.t_last IS NULL THEN 0.0
  ELSE pow(0.98, round_even(date_diff('second', v.t, tl.t_last) / 86400.0, 0)) END) AS weight
FROM v JOIN tl ON tl.seq = v.seq GROUP BY v.seq, v.item_id
"""


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interaction weight as a share of its session's total."""
    inter = ia.build_interactions(common.train(spark, data_dir), BUY_WEIGHT)
    return ia.normalize_weights(inter).select("seq", "item_id", "event_type", "share")


NORMALIZE_WEIGHTS_SQL = f"""
WITH {_INTERACTIONS}
SELECT seq, item_id, event_type, weight / sum(weight) OVER (PARTITION BY seq) AS share FROM inter
"""


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based codes for the sessions and items of the interaction table."""
    return ia.encode_ids(ia.build_interactions(common.train(spark, data_dir), BUY_WEIGHT))


ENCODE_IDS_SQL = f"""
WITH {_INTERACTIONS}
SELECT 'seq' AS kind, seq AS key, CAST(row_number() OVER (ORDER BY seq) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT seq FROM inter)
UNION ALL
SELECT 'item', item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) FROM (SELECT DISTINCT item_id FROM inter)
"""


def confidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-item confidence = 100 × (views + 200 if bought)."""
    inter = ia.build_interactions(common.train(spark, data_dir), BUY_WEIGHT)
    return ia.confidence_matrix(inter, ALPHA_VAL)


CONFIDENCE_MATRIX_SQL = f"""
WITH {_INTERACTIONS}
SELECT seq, item_id, sum(weight) AS weight, 100.0 * sum(weight) AS confidence FROM inter GROUP BY seq, item_id
"""


def top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test session's 10 most-viewed items."""
    return bl.top_viewed(common.test(spark, data_dir), K)


TOP_VIEWED_SQL = f"WITH {q.top_viewed('test_sessions')} SELECT seq, rank, item_id, views FROM tv"


def pad_with_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed lists of test sessions, filled to 10 with their last item."""
    return bl.to_long(bl.most_viewed_lists(common.test(spark, data_dir), K, pad="last"))


PAD_WITH_LAST_SQL = f"WITH {q.pad_last('test_sessions')} SELECT seq, rank, item_id FROM pl"


def pad_with_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed lists of test sessions, filled to 10 with their first item."""
    return bl.to_long(bl.most_viewed_lists(common.test(spark, data_dir), K, pad="first"))


PAD_WITH_FIRST_SQL = f"""
WITH {q.top_viewed('test_sessions')},
n AS (SELECT seq, max(rank) AS m FROM tv GROUP BY seq)
SELECT n.seq, CAST(r.rank AS INTEGER) AS rank, t.item_id
FROM n CROSS JOIN (SELECT unnest(range(1, 11)) AS rank) r
JOIN tv t ON t.seq = n.seq AND t.rank = CASE WHEN r.rank <= n.m THEN r.rank ELSE 1 END
"""


def fill_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded lists for every test session; sessions without views get the commonest padded item."""
    test = common.test(spark, data_dir)
    return bl.to_long(bl.fill_most_frequent(bl.most_viewed_lists(test, K), test, K))


_FILL_MOST_FREQUENT = f"""{q.pad_last('test_sessions')},
freq AS (SELECT item_id FROM pl GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
filled AS (
  SELECT seq, rank, item_id FROM pl
  UNION ALL
  SELECT t.seq, CAST(r.rank AS INTEGER), f.item_id
  FROM test_sessions t CROSS JOIN (SELECT unnest(range(1, 11)) AS rank) r LEFT JOIN freq f ON true
  WHERE t.seq NOT IN (SELECT seq FROM pl)
)"""

FILL_MOST_FREQUENT_SQL = f"WITH {_FILL_MOST_FREQUENT} SELECT seq, rank, item_id FROM filled"


def fill_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded lists for every test session; sessions without views get the 10 best sellers."""
    test, train = common.test(spark, data_dir), common.train(spark, data_dir)
    return bl.to_long(bl.fill_top_sellers(bl.most_viewed_lists(test, K), test, train, K))


FILL_TOP_SELLERS_SQL = f"""
WITH {q.pad_last('test_sessions')}, {q.top_sellers()}
SELECT seq, rank, item_id FROM pl
UNION ALL
SELECT t.seq, s.rank, s.item_id FROM test_sessions t CROSS JOIN sellers s WHERE t.seq NOT IN (SELECT seq FROM pl)
"""


def to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded most-viewed lists as one row per test session and one column per rank."""
    test = common.test(spark, data_dir)
    return bl.to_wide(bl.most_viewed_lists(test, K), test, K)


_WIDE_COLUMNS = ", ".join(f"max(CASE WHEN l.rank = {r} THEN l.item_id END) AS rank_{r}" for r in range(1, K + 1))

TO_WIDE_SQL = f"""
WITH {q.pad_last('test_sessions')}
SELECT t.seq, {_WIDE_COLUMNS} FROM test_sessions t LEFT JOIN pl l ON l.seq = t.seq GROUP BY t.seq
"""


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of empty recommendation slots per rank (and overall, slot 0) before padding."""
    return bl.slot_coverage(common.test(spark, data_dir), K)


SLOT_COVERAGE_SQL = f"""
WITH {q.top_viewed('test_sessions')},
n AS (SELECT t.seq, coalesce(max(tv.rank), 0) AS n FROM test_sessions t LEFT JOIN tv ON tv.seq = t.seq GROUP BY t.seq),
slots AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS slot)
SELECT s.slot, avg(CASE WHEN n.n < s.slot THEN 1.0 ELSE 0.0 END) AS empty_share FROM slots s CROSS JOIN n GROUP BY s.slot
UNION ALL
SELECT 0, avg((10 - n) / 10.0) FROM n
"""


def _train_lists(spark, data_dir):
    train = common.train(spark, data_dir)
    return train, bl.to_long(bl.most_viewed_lists(train, K))


def grade_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance of each most-viewed recommendation for training sessions (13, 12, 1 or 0)."""
    train, lists = _train_lists(spark, data_dir)
    graded = evl.grade_recommendations(lists, train.select("seq", "item_bought"), common.items(spark, data_dir))
    return graded.select("seq", "rank", "item_id", "relevance")


_GRADED_TRAIN = f"""{q.ITEMS}, {q.pad_last('train_sessions')}, {q.grade('pl', 'train_sessions')}"""

GRADE_RECOMMENDATIONS_SQL = f"WITH {_GRADED_TRAIN} SELECT seq, rank, item_id, relevance FROM graded"


def ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG at 10 of each training session's graded most-viewed list."""
    return evl.ndcg(grade_recommendations(spark, data_dir))


NDCG_SQL = f"WITH {_GRADED_TRAIN}, {q.ndcg('graded')} SELECT seq, relevances, ndcg FROM scores"


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG, share above zero and coverage of the most-viewed lists on training sessions."""
    return evl.evaluation_summary(ndcg(spark, data_dir), common.train(spark, data_dir))


EVALUATION_SUMMARY_SQL = f"""
WITH {_GRADED_TRAIN}, {q.ndcg('graded')}
SELECT count(s.ndcg) AS n_scored, avg(s.ndcg) AS mean_ndcg,
  avg(CASE WHEN s.ndcg IS NULL THEN NULL WHEN s.ndcg > 0 THEN 1.0 ELSE 0.0 END) AS share_positive,
  count(s.ndcg) / count(*) AS coverage
FROM train_sessions t LEFT JOIN scores s ON s.seq = t.seq
"""


def write_submission(wide: DataFrame, spark: SparkSession, name: str, k: int = K) -> str:
    """Write k integer ids per session as headerless CSV, lines in ascending seq order.

    The output is range-partitioned on seq, so part files concatenated in name
    order form the submission; no single task holds all sessions.
    """
    ordered = wide.orderBy("seq").select(*[F.col(f"rank_{r}").cast("bigint") for r in range(1, k + 1)])
    return common.write_run(ordered, spark, name, fmt="csv", header="false")


def most_viewed_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-viewed baseline submission: 10 items per test session, written as CSV."""
    test = common.test(spark, data_dir)
    filled = bl.fill_most_frequent(bl.most_viewed_lists(test, K), test, K)
    wide = bl.to_wide(filled, test, K).persist()
    write_submission(wide, spark, "submissions/most_viewed")
    return wide


MOST_VIEWED_SUBMISSION_SQL = f"""
WITH {_FILL_MOST_FREQUENT}
SELECT t.seq, {_WIDE_COLUMNS} FROM test_sessions t LEFT JOIN filled l ON l.seq = t.seq GROUP BY t.seq
"""


def most_viewed_validation(spark: SparkSession, data_dir: str, validation: float = 0.2, seed: int = 42) -> DataFrame:
    """Mean NDCG of the most-viewed baseline on an exact 20% hold-out of training sessions.

    Hold-out sessions with views get their own padded most-viewed list; the rest
    get the 10 best sellers among the remaining sessions.  Hold-out labels are
    joined only when grading.
    """
    train = common.train(spark, data_dir)
    held = sample_sessions(train, validation, seed).persist()
    common.write_run(held, spark, "validation/most_viewed_holdout")
    held_sessions = train.join(held, "seq", "left_semi")
    lists = bl.most_viewed_lists(held_sessions.drop("item_bought"), K)
    sellers = bl.top_sellers(train.join(held, "seq", "left_anti"), K)
    filled = bl.fill_lists(lists, held_sessions, bl.id_array(sellers))
    graded = evl.grade_recommendations(
        bl.to_long(filled), held_sessions.select("seq", "item_bought"), common.items(spark, data_dir)
    )
    return evl.evaluation_summary(evl.ndcg(graded))


MOST_VIEWED_VALIDATION_SQL = f"""
WITH {q.ITEMS}, {q.md5_rank('train_sessions', 42, '0.2', 'held')},
hs AS (SELECT * FROM train_sessions WHERE seq IN (SELECT seq FROM held)),
{q.pad_last('hs')},
{q.top_sellers(where='WHERE seq NOT IN (SELECT seq FROM held)')},
lists AS (
  SELECT seq, rank, item_id FROM pl
  UNION ALL SELECT h.seq, s.rank, s.item_id FROM hs h CROSS JOIN sellers s WHERE h.seq NOT IN (SELECT seq FROM pl)
),
{q.grade('lists', 'hs')}, {q.ndcg('graded')}
SELECT count(*) AS n_scored, avg(ndcg) AS mean_ndcg, avg(CASE WHEN ndcg > 0 THEN 1.0 ELSE 0.0 END) AS share_positive FROM scores
"""


def comparable_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training session's most-viewed items scored against the best list that the catalog allows."""
    train = common.train(spark, data_dir)
    return evl.comparable_ndcg(bl.top_viewed(train, K), train.select("seq", "item_bought"), common.items(spark, data_dir), K)


COMPARABLE_NDCG_SQL = f"""
WITH {q.ITEMS}, {q.top_viewed('train_sessions')}, {q.grade('tv', 'train_sessions')},
size AS (SELECT domain_id, count(*) AS n FROM items WHERE domain_id IS NOT NULL GROUP BY 1),
got AS (SELECT seq, sum(relevance / log2(rank + 1)) AS dcg FROM graded GROUP BY 1),
s AS (
  SELECT t.seq, coalesce(z.n, 0) AS n, coalesce(g.dcg, 0.0) AS dcg FROM train_sessions t
  LEFT JOIN items i ON i.item_id = t.item_bought LEFT JOIN size z ON z.domain_id = i.domain_id LEFT JOIN got g ON g.seq = t.seq
),
b AS (
  SELECT *, CASE WHEN n > 0 THEN 13 ELSE 12 END + coalesce(list_sum(list_transform(range(2, least(n, {K}) + 1), lambda r: 1 / log2(r + 1))), 0) AS ideal_dcg
  FROM s
)
SELECT seq, n AS n_domain_items, dcg, ideal_dcg, dcg / ideal_dcg AS ndcg FROM b
"""


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted views and purchases plus search texts of training and test sessions, in one table and numbering."""
    train = common.train(spark, data_dir)
    return ia.model_input(train, common.test(spark, data_dir), combined_offset(train), BUY_WEIGHT)


def _model_input_sql(table: str, is_test: bool, seq: str) -> str:
    return f"""
SELECT {seq} AS seq, {is_test} AS is_test, 'view' AS event_type, {q.view_id()} AS item_id, NULL AS query, CAST(count(*) AS DOUBLE) AS weight
FROM ({q.history(table, False)}) WHERE {q.view_id()} IS NOT NULL GROUP BY ALL
UNION ALL SELECT {seq}, {is_test}, 'search', NULL, e.event_info, NULL FROM ({q.history(table, False)}) WHERE e.event_type = 'search'"""


PREPARE_MODEL_INPUT_SQL = f"""{_model_input_sql('train_sessions', False, 'seq')}
UNION ALL SELECT seq, false, 'buy', item_bought, NULL, {BUY_WEIGHT} FROM train_sessions
UNION ALL {_model_input_sql('test_sessions', True, 'seq + (SELECT coalesce(max(seq) + 1, 0) FROM train_sessions)')}
"""
