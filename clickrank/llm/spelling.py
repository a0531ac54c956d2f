"""Grouping of spelling variants: rare words next to a common word that differs by one letter.

The vocabulary is hashed into Bloom filters, one for each word length, whose blocks
are single 64-bit numbers.  They are broadcast, and every word asks them for each
word that one deletion or replacement would give.  Only the few answers "perhaps"
are shuffled, to a join with the vocabulary that removes the false ones.  An insertion
is a deletion from the other side, so each pair of words is found once.

A filter holds a set number of words; a larger vocabulary is asked in turns, so the
broadcast stays within a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.hashing import mix
from clickrank.llm.line_dedup import ascii_lower
from clickrank.llm.tables import stored

#: Latin letters, with the accented ones up to U+00FF (and the two signs between them).
LETTERS = "A-Za-zÀ-ÿ"
#: Words in the filters that are broadcast at once; each takes 4 to 8 bytes.
WORDS_IN_FILTER = 4_000_000
#: Letters whose replacements are hashed at once.
LETTERS_AT_ONCE = 1 << 13

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def words_in(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 6) -> DataFrame:
    """key, word: each run of at least ``least_chars`` letters in each text, A-Z as a-z (null text: none)."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    return docs.select(F.col(key), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


class _Words:
    """A batch of words as one array of code points, with the hash of each word and its parts."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.at = np.arange(len(self.letters)) - self.starts[self.word]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, _BASE)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.at]
        self.sums = np.zeros(len(self.letters) + 1, np.uint64)
        np.cumsum((self.letters + np.uint64(1)) * self.power, out=self.sums[1:])
        self.hashes = self.sums[self.starts[1:]] - self.sums[self.starts[:-1]]


class _Filters:
    """Where a word's bits lie: ``first`` and ``mask`` of the blocks for each length, and which turn the word is in."""

    def __init__(self, counts: dict[int, int], turns: int):
        longest = max(counts, default=0) + 2
        self.turns = np.uint64(turns)
        self.first, self.mask = np.zeros(longest, np.int64), np.full(longest, -1, np.int64)
        self.blocks = 0
        for size, n in sorted(counts.items()):
            held = 1 << max(0, math.ceil(math.log2(n / turns / 2)))
            self.first[size], self.mask[size] = self.blocks, held - 1
            self.blocks += held

    def slots(self, hashes: np.ndarray, sizes: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words can be in this turn's filters, the block of each of these, and its bits."""
        spread = mix(hashes)
        here = np.flatnonzero((mix(spread) % self.turns == turn) & (self.mask[sizes] >= 0))
        spread, sizes = spread[here], sizes[here]
        bits = np.zeros(len(here), np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        return here, self.first[sizes] + ((spread >> np.uint64(30)).astype(np.int64) & self.mask[sizes]), bits


def _fill(filters: _Filters, turn: int):
    def run(batches):
        for batch in batches:
            given = _Words(batch.column("word").to_pylist())
            _, slot, bits = filters.slots(given.hashes, given.sizes, turn)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(bits.view(np.int64))], ["slot", "bits"])

    return run


def _candidates(given: _Words, filters: _Filters, held: np.ndarray, letters: np.ndarray, turn: int) -> Iterator[tuple[int, str]]:
    """(index of a word, a word one edit away) wherever the filters say that they may hold the latter."""

    def asked(hashes, sizes):
        here, slot, bits = filters.slots(hashes, sizes, turn)
        return here[held[slot] & bits == bits]

    # Of equal letters in a row, only the first is deleted.
    drop = np.flatnonzero((given.at == 0) | (given.letters != np.r_[np.uint64(0), given.letters[:-1]][: len(given.letters)]))
    w = given.word[drop]
    left, right = given.sums[drop] - given.sums[given.starts[w]], given.sums[given.starts[w + 1]] - given.sums[drop + 1]
    for x in drop[asked(left + right * _INVERSE, given.sizes[w] - 1)].tolist():
        word, at = given.words[given.word[x]], given.at[x]
        yield given.word[x], word[:at] + word[at + 1 :]
    step = max(1, LETTERS_AT_ONCE * 64 // max(len(letters), 1))
    for start in range(0, len(given.letters), step):
        old = given.letters[start : start + step, None]
        x, new = np.nonzero(letters[None] > old)
        hashes = given.hashes[given.word[start + x]] + (letters[new] - old[x, 0]) * given.power[start + x]
        for k in asked(hashes, given.sizes[given.word[start + x]]).tolist():
            i = start + x[k]
            word, at = given.words[given.word[i]], given.at[i]
            yield given.word[i], word[:at] + chr(letters[new[k]]) + word[at + 1 :]


def _probe(filters: _Filters, shared, letters: np.ndarray, turn: int):
    def run(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 1024):
                rows = batch.slice(part, 1024)
                found = list(_candidates(_Words(rows.column("word").to_pylist()), filters, shared.value, letters, turn))
                if found:
                    index, near = zip(*found)
                    own = rows.take(pa.array(index, pa.int64()))
                    yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), pa.array(near)], ["word", "n", "near"])

    return run


def near_words(vocabulary: DataFrame, words_in_filter: int = WORDS_IN_FILTER) -> DataFrame:
    """word, n, near, near_n: all pairs of ``vocabulary`` (word, n; distinct words) that differ by one inserted, deleted or replaced code point, both ways."""
    spark = vocabulary.sparkSession
    counts = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    letters = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint64)
    turns = max(1, math.ceil(sum(counts.values()) / words_in_filter))
    filters, maybe = _Filters(counts, turns), []
    for turn in range(turns):
        blocks = vocabulary.select("word").mapInArrow(_fill(filters, turn), "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        held = np.zeros(filters.blocks + 1, np.uint64)
        held[blocks.column("slot").to_numpy()] = blocks.column("bits").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(held)
        maybe.append(stored(vocabulary.select("word", "n").mapInArrow(_probe(filters, shared, letters, turn), "word string, n long, near string"), "spelling-candidates"))
        shared.unpersist()
    pairs = maybe[0]
    for more in maybe[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    other = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), other)))


def group_spellings(words: DataFrame, least_chars: int = 6, least_count: int = 5, ratio: int = 5, words_in_filter: int = WORDS_IN_FILTER) -> DataFrame:
    """The usual spelling of every word in ``words`` (one row for each occurrence in column ``word``).

    Words of at least ``least_chars`` code points and ``least_count`` occurrences
    count; null words don't.  Two words are near if one code point is inserted,
    deleted or replaced between them.  A word's ``form`` is its most frequent near
    word (ties: the first in code-point order) if that is at least ``ratio`` (2 or more) times as
    frequent, else null; ``root`` follows forms to the last.  Further columns are ignored;
    no words give no rows.

    Returns word, form, root, n, n_near (near words) and form_n.
    """
    counted = words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(vocabulary, words_in_filter).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    usual = -F.col("_best.n") >= ratio * F.col("n")
    forms = stored(
        vocabulary.join(near, "word", "left").select("word", F.when(usual, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("_best.n")).alias("form_n")),
        "spelling-forms",
    )
    # Each form is more frequent by the ratio, which bounds how many can follow each other; every turn doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or least_count
    roots, steps = forms.where("form is not null").select("word", F.col("form").alias("root")), 1
    while steps < math.log(most / least_count, ratio):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots, steps = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots"), steps * 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
