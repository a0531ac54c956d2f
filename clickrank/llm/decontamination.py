"""Finding benchmark items in documents, also where a few words were changed.

By the pigeonhole principle, an item cut into one piece more than the number of
edits allowed has at least one piece unchanged in every copy.  One automaton
finds all pieces in a document in a single pass; around each hit, Myers'
bit-parallel algorithm computes the edit distance in words between the item and
the best-matching stretch of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickrank.llm.tables import read_table

_GAPS = re.compile(r"[\W_]+")
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("n_item_words", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32())]))


def normal(text: str) -> str:
    """Lower-case words with one space before and after each."""
    return " " + _GAPS.sub(" ", text.lower()).strip() + " "


def myers(pattern: list[str], text: list[str], most: int) -> tuple[int, int] | None:
    """(distance, end) of the stretch of ``text`` nearest to ``pattern`` in word edits, if within ``most``."""
    n = len(pattern)
    places: dict[str, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, distance, best = full, 0, n, None
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


class PieceIndex:
    """An automaton over the pieces of a block of items."""

    def __init__(self, items: list[tuple[int | None, str]], error: float) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.items: dict[int, tuple[list[str], int]] = {}
        found: dict[str, list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            words = normal(text).split()
            if not words:
                continue
            budget = int(len(words) * error)
            self.items[item] = words, budget
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                found.setdefault(f" {' '.join(words[a:b])} ", []).append((item, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in found.items():
            self.automaton.add_word(piece, (piece.count(" ") - 1, where))
        if found:
            self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int | None, int, int, int, int]]:
        """(item, distance, item words, first and last word of the search window) of the best match of each item."""
        if not self.items:
            return
        text = normal(text)
        windows: dict[int, list[list[int]]] = {}
        at, words_before_end = 0, 0
        for end, (length, where) in self.automaton.iter(text):
            words_before_end, at = words_before_end + text.count(" ", at, end), end
            words_before = words_before_end - length
            for item, offset in where:
                words, budget = self.items[item]
                first, last = max(0, words_before - offset - budget), words_before - offset + len(words) + budget
                joined = windows.setdefault(item, [])
                if joined and first <= joined[-1][1]:
                    joined[-1][0], joined[-1][1] = min(first, joined[-1][0]), max(last, joined[-1][1])
                else:
                    joined.append([first, last])
        if not windows:
            return
        split = text.split()
        for item, spans in windows.items():
            words, budget = self.items[item]
            near = [(m[0], a, a + m[1]) for a, b in spans if (m := myers(words, split[a:b], budget))]
            if near:
                distance, first, end = min(near)
                yield self.ids[item], distance, len(words), first, end - 1


def _search(items: Broadcast, error: float, least_words: int):
    """A function from a text column to the matches of a block of items."""

    @F.arrow_udf(from_arrow_type(_MATCHES))
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        short = [r for r in items.value if len(normal(r[1]).split()) < least_words]
        long = [r for r in items.value if len(normal(r[1]).split()) >= least_words]
        indexes = [PieceIndex(long, error), PieceIndex(short, 0.0)]
        names = [f.name for f in _MATCHES.value_type]
        for batch in texts:
            yield pa.array([[dict(zip(names, m)) for index in indexes for m in index.matches(t.as_py() or "")] for t in batch], _MATCHES)

    return search


def with_items(docs: DataFrame, items: DataFrame, text: str = "text", error: float = 0.2, least_words: int = 8, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with ``found_items``: the benchmark items each text holds, with the distance in words.

    ``items`` has (item_id, text).  A match may differ in up to ``error`` of the
    item's words (inserted, left out or replaced).  Items of fewer than
    ``least_words`` words say too little to convict a document and must match
    without any edit.  Case and punctuation do not count; null and wordless texts
    match nothing.  ``first_word`` and ``last_word`` bound the match in the text's words.
    A column ``found_items`` of ``docs`` is replaced.  Texts that share an ``item_id``, or have none, are
    looked for one by one; equal rows count once.

    Items are taken in blocks of about ``block_bytes``, each with an automaton of
    its own, so what is sent to the executors at once stays bounded.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    found = []
    for block in range(blocks):
        rows = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        found.append(_search(docs.sparkSession.sparkContext.broadcast(rows), error, least_words)(F.col(text)))
    return docs.withColumn("found_items", F.concat(*found) if len(found) > 1 else found[0])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every benchmark item found in a document."""
    docs = with_items(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode_outer("found_items").alias("m")).where("m is not null").select("doc_id", "m.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return with_items(rows, read_table(spark, data_dir, "benchmark")).where(F.size("found_items") == 0).select("_row.*")
