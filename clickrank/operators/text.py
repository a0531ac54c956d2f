"""Text work: tokens, embeddings of titles and searches, similarity and coverage.

Texts are embedded as the unit-length sum of their tokens' word vectors in one
vector language.  Each distinct (language, text) is embedded once: its tokens
are exploded, joined to the word-vector table on (language, token), summed in
token order per text, normalised, and joined back to the rows that use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.context import stored
from clickrank.functions.columns import vector_language
from clickrank.functions.text import tokens
from clickrank.functions.vectors import dot, is_zero, sum_vectors, unit, zeros


def vector_dim(vectors: DataFrame) -> int:
    """Length of the word vectors (every row has the same length)."""
    row = vectors.select(F.size("vector").alias("d")).first()
    return 0 if row is None else int(row["d"])


def tokenized(texts: DataFrame) -> DataFrame:
    """vlang, text, tokens for the distinct (vlang, text) pairs; a null text counts as empty."""
    return (
        texts.select("vlang", F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .distinct()
        .withColumn("tokens", tokens(F.col("text")))
    )


def text_vectors(texts: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """vlang, text, vector: unit-length sum of known token vectors (zeros when none or norm 0)."""
    dim = vector_dim(vectors) if dim is None else dim
    toks = tokenized(texts)
    exploded = toks.select("vlang", "text", F.posexplode("tokens").alias("tpos", "token"))
    vecs = vectors.select(F.col("lang").alias("vlang"), "token", "vector")
    known = exploded.join(vecs, ["vlang", "token"])
    summed = known.groupBy("vlang", "text").agg(F.sort_array(F.collect_list(F.struct("tpos", "vector"))).alias("_v"))
    summed = summed.select("vlang", "text", sum_vectors(F.transform("_v", lambda x: x["vector"]), zeros(dim)).alias("_s"))
    out = toks.select("vlang", "text").join(summed, ["vlang", "text"], "left")
    return out.select("vlang", "text", unit(F.coalesce(F.col("_s"), zeros(dim))).alias("vector"))


def embed_titles(items: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """item_id, lang, vector: each item's title embedded with its market's word vectors."""
    rows = items.select("item_id", "lang", vector_language(F.col("lang")).alias("vlang"), F.col("title").alias("text"))
    vecs = text_vectors(rows, vectors, dim)
    return rows.join(vecs, ["vlang", "text"]).select("item_id", "lang", "vector")


def search_events(sessions: DataFrame) -> DataFrame:
    """seq, pos, text for every search event."""
    tagged = F.filter(
        F.transform("user_history", lambda e, i: F.struct(i.alias("pos"), e["event_type"].alias("t"), e["event_info"].alias("text"))),
        lambda x: x["t"] == "search",
    )
    return sessions.select("seq", F.inline_outer(tagged)).where(F.col("pos").isNotNull()).select(
        "seq", F.col("pos").cast("int"), "text"
    )


def embed_queries(searches: DataFrame, languages: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """seq, pos, lang_seq, vector for search rows ``seq, pos, text``; unknown languages count as 'pt'."""
    rows = searches.join(languages.select("seq", "lang_seq"), "seq", "left").select(
        "seq", "pos", F.coalesce("lang_seq", F.lit("pt")).alias("lang_seq"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("vlang", vector_language(F.col("lang_seq")))
    vecs = text_vectors(rows, vectors, dim)
    return rows.join(vecs, ["vlang", "text"]).select("seq", "pos", "lang_seq", "vector")


def session_query_vector(query_vectors: DataFrame, dim: int) -> DataFrame:
    """seq, lang_seq, vector: element-wise mean of a session's search vectors (not re-normalised)."""
    per = query_vectors.groupBy("seq", "lang_seq").agg(F.sort_array(F.collect_list(F.struct("pos", "vector"))).alias("_v"))
    total = sum_vectors(F.transform("_v", lambda x: x["vector"]), zeros(dim))
    return per.select("seq", "lang_seq", F.transform(total, lambda x: x / F.size("_v")).alias("vector"))


def text_similarity(searches: DataFrame, bought: DataFrame, items: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """seq, pos, similarity between each search and the bought item's title.

    ``bought`` holds seq, item_bought.  Both texts use the bought item's vector
    language; the result is null when the item is unknown or a vector is zero.
    """
    dim = vector_dim(vectors) if dim is None else dim
    target = bought.join(
        items.select(F.col("item_id").alias("item_bought"), F.col("title"), vector_language(F.col("lang")).alias("vlang")),
        "item_bought",
        "left",
    )
    rows = searches.join(target.select("seq", "title", "vlang"), "seq", "left")
    texts = rows.select("vlang", F.col("text")).unionByName(rows.select("vlang", F.col("title").alias("text"))).where(
        F.col("vlang").isNotNull()
    )
    vecs = text_vectors(texts, vectors, dim)
    qv = vecs.select("vlang", F.col("text"), F.col("vector").alias("qv"))
    tv = vecs.select("vlang", F.col("text").alias("title"), F.col("vector").alias("tv"))
    joined = (
        rows.withColumn("text", F.coalesce("text", F.lit("")))
        .join(qv, ["vlang", "text"], "left")
        .join(tv, ["vlang", "title"], "left")
    )
    sim = F.when(F.col("qv").isNull() | F.col("tv").isNull() | is_zero(F.col("qv")) | is_zero(F.col("tv")), F.lit(None)).otherwise(
        dot(F.col("qv"), F.col("tv"))
    )
    return joined.select("seq", "pos", sim.cast("double").alias("similarity"))


def oov_tokens(searches: DataFrame, languages: DataFrame, vectors: DataFrame) -> DataFrame:
    """seq, pos, oov: a search's tokens without a word vector in its session's language, in order."""
    rows = searches.join(languages.select("seq", "lang_seq"), "seq", "left").select(
        "seq", "pos", vector_language(F.coalesce("lang_seq", F.lit("pt"))).alias("vlang"), F.coalesce("text", F.lit("")).alias("text")
    )
    toks = tokenized(rows)
    exploded = toks.select("vlang", "text", F.posexplode("tokens").alias("tpos", "token"))
    known = vectors.select(F.col("lang").alias("vlang"), "token").distinct()
    unknown = exploded.join(known, ["vlang", "token"], "left_anti")
    lists = unknown.groupBy("vlang", "text").agg(F.sort_array(F.collect_list(F.struct("tpos", "token"))).alias("_o"))
    lists = lists.select("vlang", "text", F.transform("_o", lambda x: x["token"]).alias("oov"))
    return rows.join(lists, ["vlang", "text"], "left").select(
        "seq", "pos", F.coalesce("oov", F.array().cast("array<string>")).alias("oov")
    )


def vocabulary_coverage(items: DataFrame, vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """lang, n_items, n_tokens, n_known, share_known, n_zero_items per vector language of the catalog."""
    dim = vector_dim(vectors) if dim is None else dim
    rows = items.select("item_id", vector_language(F.col("lang")).alias("vlang"), F.col("title").alias("text"))
    toks = tokenized(rows)
    exploded = toks.select("vlang", "text", F.explode("tokens").alias("token"))
    known = vectors.select(F.col("lang").alias("vlang"), "token").distinct().withColumn("k", F.lit(1))
    per_text = exploded.join(known, ["vlang", "token"], "left").groupBy("vlang", "text").agg(
        F.count(F.lit(1)).alias("n_tok"), F.count("k").alias("n_known")
    )
    vecs = text_vectors(rows, vectors, dim)
    per_item = rows.join(per_text, ["vlang", "text"], "left").join(vecs, ["vlang", "text"])
    out = per_item.groupBy(F.col("vlang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("n_known"), F.lit(0)).cast("bigint").alias("n_known"),
        F.count_if(is_zero(F.col("vector"))).alias("n_zero_items"),
    )
    return out.select(
        "lang", "n_items", "n_tokens", "n_known",
        F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")).alias("share_known"), "n_zero_items",
    )


def train_word_vectors(corpus: DataFrame, dim: int = 100, min_count: int = 5, seed: int = 42, max_iter: int = 5, texts_per_partition: int = 50_000) -> DataFrame:
    """lang, token, vector: word vectors learned per language from ``lang, tokens`` rows (skip-gram).

    Texts are trained in partitions of about ``texts_per_partition``, whose vectors
    are averaged after each iteration.  The corpus is stored first, because counting and
    training go through it several times for each language.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    corpus = stored(corpus, "word-vector-corpus")
    langs = sorted(r["lang"] for r in corpus.select("lang").distinct().collect())
    out = None
    for lang in langs:
        docs = corpus.where(F.col("lang") == lang).select("tokens").where(F.size("tokens") > 0)
        parts = int(min(max(docs.count() // texts_per_partition, 1), 1000))
        model = Word2Vec(numPartitions=parts, vectorSize=dim, minCount=min_count, seed=seed, maxIter=max_iter, inputCol="tokens", outputCol="_v").fit(docs)
        vecs = model.getVectors().select(
            F.lit(lang).alias("lang"), F.col("word").alias("token"), vector_to_array("vector", "float32").alias("vector")
        )
        out = vecs if out is None else out.unionByName(vecs)
    return out
