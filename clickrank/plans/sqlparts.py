"""Shared fragments of the DuckDB SQL that states what each job returns.

The SQL runs over views named after the raw tables.  It is an independent
statement of the results, used by the tests to check the Spark jobs.
"""

TS_BODY_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def history(table: str, labelled: bool) -> str:
    """Rows seq, pos, e (the event struct)[, item_bought] for each history event."""
    extra = ", item_bought" if labelled else ""
    return f"""SELECT seq{extra}, i - 1 AS pos, user_history[i] AS e
  FROM (SELECT seq{extra}, user_history, unnest(range(1, len(user_history) + 1)) AS i FROM {table})"""


def view_id(e: str = "e") -> str:
    return (
        f"CASE WHEN {e}.event_type = 'view' AND regexp_full_match({e}.event_info, '[0-9]+') "
        f"THEN TRY_CAST({e}.event_info AS BIGINT) END"
    )


def whole_number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def wallclock(ts: str) -> str:
    body = f"left({ts}, greatest(length({ts}) - 9, 0))"
    return (
        f"CASE WHEN regexp_full_match({body}, '{TS_BODY_PATTERN}') "
        f"THEN try_strptime({body}, '%Y-%m-%dT%H:%M:%S') END"
    )


def market_lang(code: str) -> str:
    return f"CASE left({code}, 3) WHEN 'MLM' THEN 'es' WHEN 'MLB' THEN 'pt' ELSE left({code}, 3) END"


ITEMS = f"""items AS (
  SELECT item_id, title, domain_id, category_id, price, condition, {market_lang('category_id')} AS lang
  FROM (SELECT DISTINCT item_id, title, domain_id, category_id, price, condition FROM item_catalog)
)"""


def session_lang(table: str, name: str = "session_lang") -> str:
    """CTE ``name``: seq, lang_seq, n_views_known for every session of ``table`` (needs ``items``)."""
    return f"""{name}_ev AS ({history(table, False)}),
{name}_counts AS (
  SELECT ev.seq, it.lang, count(*) AS n FROM {name}_ev ev JOIN items it ON it.item_id = {view_id('ev.e')}
  GROUP BY ev.seq, it.lang
),
{name} AS (
  SELECT s.seq, l.lang_seq, CAST(coalesce(l.n, 0) AS INTEGER) AS n_views_known
  FROM {table} s LEFT JOIN (
    SELECT seq, first(lang ORDER BY n DESC, lang) AS lang_seq, sum(n) AS n FROM {name}_counts GROUP BY seq
  ) l ON l.seq = s.seq
)"""


def view_counts(table: str, name: str = "vc") -> str:
    return f"""{name}_ev AS ({history(table, False)}),
{name} AS (
  SELECT seq, {view_id()} AS item_id, count(*) AS views FROM {name}_ev
  WHERE {view_id()} IS NOT NULL GROUP BY 1, 2
)"""


def top_viewed(table: str, k: int = 10, name: str = "tv") -> str:
    return f"""{view_counts(table, name + '_vc')},
{name} AS (
  SELECT * FROM (
    SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
    FROM {name}_vc
  ) WHERE rank <= {k}
)"""


def pad_last(table: str, k: int = 10, name: str = "pl") -> str:
    """CTE ``name``: seq, rank 1..k, item_id, padded by repeating the last item."""
    return f"""{top_viewed(table, k, name + '_tv')},
{name}_n AS (SELECT seq, max(rank) AS m FROM {name}_tv GROUP BY seq),
{name} AS (
  SELECT n.seq, CAST(r.rank AS INTEGER) AS rank, t.item_id
  FROM {name}_n n CROSS JOIN (SELECT unnest(range(1, {k + 1})) AS rank) r
  JOIN {name}_tv t ON t.seq = n.seq AND t.rank = least(r.rank, n.m)
)"""


def top_sellers(k: int = 10, name: str = "sellers", where: str = "") -> str:
    return f"""{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, item_bought) AS INTEGER) AS rank, item_bought AS item_id, n
  FROM (SELECT item_bought, count(*) AS n FROM train_sessions {where} GROUP BY 1)
  QUALIFY rank <= {k}
)"""


def grade(lists: str, labels: str, name: str = "graded") -> str:
    """CTE ``name``: seq, rank, item_id, relevance, for lists (seq, rank, item_id) and labels (seq, item_bought)."""
    return f"""{name} AS (
  SELECT l.seq, l.rank, l.item_id,
    CAST((CASE WHEN l.item_id = lb.item_bought THEN 12 ELSE 0 END)
       + (CASE WHEN di.domain_id = db.domain_id THEN 1 ELSE 0 END) AS INTEGER) AS relevance
  FROM {lists} l JOIN {labels} lb ON lb.seq = l.seq
  LEFT JOIN items di ON di.item_id = l.item_id
  LEFT JOIN items db ON db.item_id = lb.item_bought
)"""


def ndcg(graded: str, name: str = "scores") -> str:
    """CTE ``name``: seq, relevances, ndcg."""
    return f"""{name}_d AS (
  SELECT seq, list(relevance ORDER BY rank) AS relevances,
    sum(relevance / log2(rank + 1)) AS dcg FROM {graded} GROUP BY seq
),
{name}_i AS (
  SELECT seq, sum(relevance / log2(r + 1)) AS idcg FROM (
    SELECT seq, relevance, row_number() OVER (PARTITION BY seq ORDER BY relevance DESC) AS r FROM {graded}
  ) GROUP BY seq
),
{name} AS (
  SELECT d.seq, d.relevances, CASE WHEN i.idcg > 0 THEN d.dcg / i.idcg ELSE 0.0 END AS ndcg
  FROM {name}_d d JOIN {name}_i i ON i.seq = d.seq
)"""


def md5_rank(table: str, seed: int, fraction: str, name: str) -> str:
    """CTE ``name``: seq of the floor(n × fraction) sessions of ``table`` with the smallest seeded md5 key."""
    return f"""{name} AS (
  SELECT seq FROM (
    SELECT seq, row_number() OVER (ORDER BY md5('{seed}:' || CAST(seq AS VARCHAR)), seq) AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT seq FROM {table})
  ) WHERE r <= floor(n * {fraction})
)"""


TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(x: str) -> str:
    return f"regexp_extract_all(lower(nfc_normalize({x})), '{TOKEN_PATTERN}')"


WORD_VECTORS_LONG = """wv AS (
  SELECT lang, token, generate_subscripts(vector, 1) AS d, CAST(unnest(vector) AS DOUBLE) AS x FROM word_vectors
),
wdim AS (SELECT coalesce(max(len(vector)), 0) AS dim FROM word_vectors)"""


def embed(texts: str, name: str) -> str:
    """CTEs ending in ``name``: vlang, text, vector (unit-length sum of known token vectors) for the
    distinct (vlang, text) rows of ``texts``; needs WORD_VECTORS_LONG."""
    return f"""{name}_t AS (SELECT DISTINCT vlang, coalesce(text, '') AS text FROM {texts}),
{name}_tok AS (SELECT vlang, text, unnest({tokens('text')}) AS token FROM {name}_t),
{name}_s AS (
  SELECT t.vlang, t.text, v.d, sum(v.x) AS s FROM {name}_tok t JOIN wv v ON v.lang = t.vlang AND v.token = t.token
  GROUP BY t.vlang, t.text, v.d
),
{name}_n AS (SELECT vlang, text, sqrt(sum(s * s)) AS nrm FROM {name}_s GROUP BY vlang, text),
{name}_v AS (
  SELECT s.vlang, s.text, list(CASE WHEN n.nrm > 0 THEN s.s / n.nrm ELSE 0.0 END ORDER BY s.d) AS vector
  FROM {name}_s s JOIN {name}_n n ON n.vlang = s.vlang AND n.text = s.text GROUP BY s.vlang, s.text
),
{name} AS (
  SELECT t.vlang, t.text, coalesce(v.vector, list_resize([]::DOUBLE[], (SELECT dim FROM wdim), 0.0)) AS vector
  FROM {name}_t t LEFT JOIN {name}_v v ON v.vlang = t.vlang AND v.text = t.text
)"""


def vlang(lang: str) -> str:
    return f"CASE WHEN {lang} = 'pt' THEN 'pt' ELSE 'es' END"


def title_vectors(name: str = "tvec") -> str:
    """CTE ``name``: item_id, lang, vector for every distinct item (needs ITEMS, WORD_VECTORS_LONG)."""
    return f"""{name}_in AS (SELECT item_id, lang, {vlang('lang')} AS vlang, title AS text FROM items),
{embed(name + '_in', name + '_e')},
{name} AS (
  SELECT i.item_id, i.lang, e.vector FROM {name}_in i JOIN {name}_e e ON e.vlang = i.vlang AND e.text = i.text
)"""


def query_vectors(table: str, name: str = "qvec", lang_cte: str = "session_lang") -> str:
    """CTE ``name``: seq, pos, lang_seq, vector per search event of ``table`` (needs its session language CTE)."""
    return f"""{name}_h AS ({history(table, False)}),
{name}_in AS (
  SELECT h.seq, h.pos, coalesce(l.lang_seq, 'pt') AS lang_seq, {vlang("coalesce(l.lang_seq, 'pt')")} AS vlang,
    coalesce(h.e.event_info, '') AS text
  FROM {name}_h h JOIN {lang_cte} l ON l.seq = h.seq WHERE h.e.event_type = 'search'
),
{embed(name + '_in', name + '_e')},
{name} AS (
  SELECT i.seq, i.pos, i.lang_seq, e.vector FROM {name}_in i JOIN {name}_e e ON e.vlang = i.vlang AND e.text = i.text
)"""


def session_vectors(qv: str, name: str = "svec") -> str:
    """CTE ``name``: seq, lang_seq, d, v (long form of the mean search vector)."""
    return f"""{name} AS (
  SELECT seq, lang_seq, d, avg(x) AS v FROM (
    SELECT seq, lang_seq, generate_subscripts(vector, 1) AS d, unnest(vector) AS x FROM {qv}
  ) GROUP BY seq, lang_seq, d
)"""


def search_ranking(sv: str, tv: str, k: int = 10, name: str = "ranked") -> str:
    """CTE ``name``: seq, rank, item_id, score: top k items of the session's language by dot product."""
    return f"""{name}_iv AS (SELECT item_id, lang, generate_subscripts(vector, 1) AS d, unnest(vector) AS x FROM {tv}),
{name}_sc AS (
  SELECT s.seq, i.item_id, sum(s.v * i.x) AS score FROM {sv} s JOIN {name}_iv i ON i.lang = s.lang_seq AND i.d = s.d
  GROUP BY s.seq, i.item_id
),
{name} AS (
  SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank,
    item_id, score
  FROM {name}_sc QUALIFY rank <= {k}
)"""
