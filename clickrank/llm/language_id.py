"""Language identification with unigram pieces summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word may be cut into pieces in many ways; the forward algorithm adds up the
probability of all of them, so no tokeniser decision influences the score.  A
text's score is the product over its words, and the prediction is the language
with the highest posterior under equal priors.

The piece probabilities are fitted by expectation maximisation on words counted
by Spark, each iteration being one distributed pass over the word counts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import read_table, stored

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces longer than this many bytes are left out (eight fit one integer); words are scored in runs of at most WORD_BYTES.
PIECE_BYTES = 8
WORD_BYTES = 96
#: Tokens whose scores a Python worker remembers before it starts afresh.
REMEMBERED_TOKENS = 700_000

_WORD = re.compile(r"[^\W\d_]+")


def read_pieces(vocabulary_dir: str | None = None) -> list[bytes]:
    """The pieces of the vocabulary file in ``vocabulary_dir`` (default: TOKENIZER_DIR), every single byte included."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
    return sorted({p for p in pieces if len(p) <= PIECE_BYTES} | {bytes([b]) for b in range(256)})


def words_of(text: str) -> list[bytes]:
    """A text's words: lower-case runs of letters with the preceding space of the vocabulary's pieces."""
    found = [text] if text.isalpha() and text.islower() else _WORD.findall(text.lower())
    words = [b" " + w.encode("utf-8", "replace") for w in found]
    if max(map(len, words), default=0) > WORD_BYTES:
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


def tokens_of(text: str) -> list[str]:
    """A text cut at white space, full stops and commas, in lower case: cheap units whose words are scored once."""
    return text.lower().replace(".", " ").replace(",", " ").split()


@dataclass
class PieceModel:
    """Piece probabilities by language: ``probability[piece, language]``."""

    languages: list[str]
    pieces: list[bytes]
    probability: np.ndarray
    _index: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        for length in range(1, PIECE_BYTES + 1):
            codes = sorted((int.from_bytes(p, "big"), i) for i, p in enumerate(self.pieces) if len(p) == length)
            self._index.append((np.array([c for c, _ in codes], np.uint64), np.array([i for _, i in codes])))

    def __getstate__(self):
        return self.languages, self.pieces, self.probability

    def __setstate__(self, state) -> None:
        self.__init__(*state)

    def _edges(self, words: list[bytes]) -> list[list[tuple[int, np.ndarray]]]:
        """For words of one length, by end position: (start, piece of every word; -1 is none)."""
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).T.astype(np.uint64)
        table = []
        for end in range(1, len(letters) + 1):
            row, code = [], np.zeros(len(words), np.uint64)
            for start in range(end - 1, max(0, end - PIECE_BYTES) - 1, -1):
                code = code | letters[start] << np.uint64(8 * (end - 1 - start))
                codes, ids = self._index[end - 1 - start]
                if len(codes):
                    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                    if (known := codes[at] == code).any():
                        row.append((start, np.where(known, ids[at], -1)))
            table.append(row)
        return table

    def _forward(self, table, rows: int, padded: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Scaled sums over all segmentations of each prefix, and the logarithm of the total."""
        alpha, log_scale = [np.ones((rows, padded.shape[1]))], np.zeros((rows, padded.shape[1]))
        for end, row in enumerate(table, 1):
            total = sum(alpha[start] * padded[ids] for start, ids in row)
            alpha.append(total)
            if end % 16 == 0:
                scale = np.maximum.reduce(alpha[-PIECE_BYTES:])
                log_scale += np.log(scale)
                alpha[-PIECE_BYTES:] = [a / scale for a in alpha[-PIECE_BYTES:]]
        return alpha, np.log(alpha[-1]) + log_scale

    def log_likelihood(self, words: list[bytes]) -> np.ndarray:
        """log P(word | language), summed over all segmentations: [word, language]."""
        padded = np.vstack([self.probability, np.zeros(len(self.languages))])
        out = np.zeros((len(words), len(self.languages)))
        for rows in _by_length(words):
            same = [words[i] for i in rows]
            out[rows] = self._forward(self._edges(same), len(same), padded)[1]
        return out

    def expected_pieces(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Expected uses of every piece by language; ``weights[word, language]`` are the words' counts."""
        padded = np.vstack([self.probability, np.zeros(len(self.languages))])
        counts = np.zeros_like(padded)
        for rows in _by_length(words):
            same = [words[i] for i in rows]
            if len(same[0]) > 32:
                continue
            table, weight, n = self._edges(same), weights[rows], len(same[0])
            alpha = [np.ones((len(same), padded.shape[1]))]
            for row in table:
                alpha.append(sum(alpha[start] * padded[ids] for start, ids in row))
            beta = [np.zeros_like(alpha[0]) for _ in range(n)] + [np.ones_like(alpha[0])]
            for end in range(n, 0, -1):
                for start, ids in table[end - 1]:
                    step = padded[ids] * beta[end]
                    beta[start] += step
                    np.add.at(counts, ids, weight * alpha[start] * step / alpha[n])
        return counts[:-1]


def _by_length(words: list[bytes], most: int = 4096) -> Iterator[np.ndarray]:
    """Positions of words of one length, in blocks of at most ``most``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for i in range(0, len(same), most):
            yield same[i : i + most]


def fit(labelled: DataFrame, vocabulary_dir: str | None = None, documents_per_language: int = 1000, rounds: int = 3) -> PieceModel:
    """Fit piece probabilities on ``labelled`` (text, lang; rows with a null are left out).

    At most about ``documents_per_language`` texts of each language are used,
    chosen by a hash of the text; they are used whole.  The driver only ever
    holds one number for each piece and language.  Without any labelled text the
    model knows no language and finds none.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    pieces, languages = read_pieces(vocabulary_dir), sorted(totals)
    if not languages:
        return PieceModel([], pieces, np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents_per_language / totals[lang])])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, bytes], int] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for w in words_of(text):
                    counts[lang, w] = counts.get((lang, w), 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.binary()), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])

    words = stored(drawn.mapInArrow(split, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    model = PieceModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    place = {lang: i for i, lang in enumerate(languages)}
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(model.probability)
            for batch in batches:
                known = sorted(set(found := batch.column(1).to_pylist()))
                row = {w: i for i, w in enumerate(known)}
                weights = np.zeros((len(known), len(languages)))
                np.add.at(weights, ([row[w] for w in found], [place[x] for x in batch.column(0).to_pylist()]), batch.column(2).to_numpy())
                total += model.expected_pieces(known, weights)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        sums = words.mapInArrow(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full_like(model.probability, 0.1)
        counts[sums["piece"].to_numpy(), sums["lang"].to_numpy()] += sums["n"].to_numpy()
        model = PieceModel(languages, pieces, counts / counts.sum(0))
    return model


class _TokenScores(dict):
    """Row of each token seen in a growing table of scores."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.table = model, np.zeros((1 << 16, len(model.languages)))

    def learn(self, tokens: set[str]) -> None:
        new = tokens - self.keys()
        if len(self) + len(new) > REMEMBERED_TOKENS:
            self.clear()
            new = tokens
        while len(self) + len(new) > len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        first, place, several = len(self), {}, []
        rows = np.empty(len(new), np.int64)
        for i, token in enumerate(new):
            self[token] = first + i
            words = words_of(token)
            if len(words) == 1:
                rows[i] = place.setdefault(words[0], len(place))
            else:
                rows[i] = 0
                several.append((i, [place.setdefault(w, len(place)) for w in words]))
        scores = self.model.log_likelihood(list(place))
        if len(scores):
            self.table[first : first + len(new)] = scores[rows]
        for i, words in several:
            self.table[first + i] = scores[words].sum(0)


def _blocks(texts: pd.Series, chars: int = 1 << 22) -> Iterator[list[int]]:
    """Consecutive rows of about so many characters, whose new tokens are scored together."""
    rows, size = [], 0
    for row, text in enumerate(texts):
        rows.append(row)
        size += len(text or "")
        if size >= chars:
            yield rows
            rows, size = [], 0
    yield rows


def predict(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior, 0 to 1) to every row of ``docs``.

    A null text or one without any letter gets ``und`` and score 0.  Columns of
    ``docs`` are kept; those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _TokenScores(shared.value)
        names = [*shared.value.languages, UNDETERMINED]
        for texts in batches:
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for rows in _blocks(texts):
                tokens = [tokens_of(t) if (t := texts.iat[row]) and shared.value.languages and any(map(str.isalpha, t)) else [] for row in rows]
                known.learn(set().union(*tokens))
                for row, found in zip(rows, tokens):
                    if found:
                        total = known.table[np.fromiter(map(known.__getitem__, found), np.int64, len(found))].sum(0)
                        odds = np.exp(total - total.max())
                        best[row], score[row] = total.argmax(), odds.max() / odds.sum()
            yield pd.DataFrame({"lang": np.array(names, object)[best], "score": score})

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*[F.col(f"`{c}`") for c in kept], identify(F.col(text)).alias("_language"))
    return found.select(*[F.col(f"`{c}`") for c in kept], F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~_held_out()).select("text", "lang"))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str, least_score: float = 0.5) -> DataFrame:
    """The documents written in one of the learned languages, columns unchanged.

    Texts without letters, and texts whose best language has a posterior below
    ``least_score``, are rejected.
    """
    model = fit(docs.where(~_held_out()).select("text", "lang"))
    found = docs.withColumn("_row", F.struct("*")).select("_row", "text")
    return predict(found, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select("_row.*")
