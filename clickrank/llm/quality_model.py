"""A quality classifier that reads raw bytes: a small convolutional network in numpy.

Learned filters look at chunks of 16 bytes that overlap by 8 and cover the whole
document.  Each filter's answers are max-pooled over segments of 512 bytes; the
largest and the mean segment answers of all filters feed one hidden layer and a
sigmoid.  Cost and memory are linear in the text, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.hashing import row_blocks, utf8
from clickrank.llm.tables import read_table

CHUNK, STEP, SEGMENT = 16, 8, 64
EMBEDDING, FILTERS, HIDDEN = 8, 24, 16


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each zero-filled to whole chunks, and the chunk offset of each."""
    chunks = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
    at = np.r_[0, np.cumsum(chunks)]
    data = np.zeros(at[-1] * CHUNK + STEP, np.uint8)
    for t, a in zip(texts, at.tolist()):
        data[a * CHUNK : a * CHUNK + len(t)] = t
    return data, at


@dataclass
class ByteNetwork:
    """Weights: byte embedding, filters with bias, hidden layer with bias, output with bias."""

    weights: list[np.ndarray]

    @classmethod
    def initial(cls, seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed).normal
        shapes = [(256, EMBEDDING), (CHUNK * EMBEDDING, FILTERS), (FILTERS,), (2 * FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        return cls([(draw(0, 1 / np.sqrt(s[0]) if i else 0.5, s) if len(s) > 1 or i == 5 else np.zeros(s)).astype(np.float32) for i, s in enumerate(shapes)])

    def answers(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Filter answers of every chunk, in order of position: [chunk, filter]."""
        embedding, filters = self.weights[:2]
        embedded = embedding[data]
        n = int(at[-1])
        out = np.empty((n, 2, FILTERS), np.float32)
        np.matmul(embedded[: n * CHUNK].reshape(n, -1), filters, out=out[:, 0])
        np.matmul(embedded[STEP:].reshape(n, -1), filters, out=out[:, 1])
        out[at[1:] - 1, 1] = -np.inf  # this chunk would reach into the next text
        return out.reshape(2 * n, FILTERS)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of good quality of each text."""
        data, at = _padded(texts)
        answers = self.answers(data, at)
        segments = [np.arange(2 * a, 2 * b, SEGMENT) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        per_text = np.array([len(s) for s in segments])
        first = np.r_[0, np.cumsum(per_text)[:-1]]
        pooled = np.maximum(np.maximum.reduceat(answers, np.concatenate(segments)) + self.weights[2], 0)
        features = np.hstack([np.maximum.reduceat(pooled, first), np.add.reduceat(pooled, first) / per_text[:, None]])
        return self._head(features)[1]

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(features @ self.weights[3] + self.weights[4], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.weights[5] + self.weights[6], -30, 30)))

    def gradients(self, text: np.ndarray, label: float, weight: float) -> list[np.ndarray]:
        """Gradients of the weighted log loss; only the chunks that won a pool receive any."""
        data, at = _padded([text])
        answers = self.answers(data, at)
        rows = -(-len(answers) // SEGMENT) * SEGMENT
        filled = np.full((rows, FILTERS), -np.inf, np.float32)
        filled[: len(answers)] = answers
        filled = filled.reshape(-1, SEGMENT, FILTERS)
        winner = filled.argmax(1) + np.arange(len(filled))[:, None] * SEGMENT
        pooled = np.maximum(filled.max(1) + self.weights[2], 0)
        features = np.r_[pooled.max(0), pooled.mean(0)]
        hidden, p = self._head(features)
        out = [np.zeros_like(w) for w in self.weights]
        d = weight * (p[0] - label)
        out[6][0], out[5][:] = d, d * hidden
        d_hidden = d * self.weights[5] * (hidden > 0)
        out[4][:], out[3][:] = d_hidden, np.outer(features, d_hidden)
        d_features = self.weights[3] @ d_hidden
        d_pooled = np.repeat(d_features[None, FILTERS:] / len(pooled), len(pooled), 0)
        d_pooled[pooled.argmax(0), np.arange(FILTERS)] += d_features[:FILTERS]
        d_pooled *= pooled > 0
        out[2][:] = d_pooled.sum(0)
        segment, which = np.nonzero(d_pooled)
        d_chunk = d_pooled[segment, which][:, None]
        read = data[winner[segment, which][:, None] * STEP + np.arange(CHUNK)]
        by_filter = np.zeros((len(read), FILTERS), np.float32)
        by_filter[np.arange(len(read)), which] = d_chunk[:, 0]
        out[1][:] = self.weights[0][read].reshape(len(read), -1).T @ by_filter
        d_read = (self.weights[1].T[which] * d_chunk).reshape(-1, EMBEDDING)
        for k in range(EMBEDDING):
            out[0][:, k] = np.bincount(read.ravel(), d_read[:, k], 256)
        return out


def train(texts: list[str], labels: list[int], least_texts: int = 9000, batch: int = 16, rate: float = 0.004, seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam; both classes weigh the same in total.

    Passes over the texts are repeated until ``least_texts`` have been seen.
    """
    epochs = max(2, -(-least_texts // len(texts)))
    network = ByteNetwork.initial(seed)
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    target = np.array(labels, float)
    share = min(max(target.mean(), 1e-3), 1 - 1e-3)
    weight = np.where(target > 0, 0.5 / share, 0.5 / (1 - share))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    order, step = np.random.default_rng(seed), 0
    total = epochs * -(-len(data) // batch)
    for _ in range(epochs):
        shuffled = order.permutation(len(data))
        for i in range(0, len(data), batch):
            step += 1
            rows = shuffled[i : i + batch]
            each = [network.gradients(data[r], target[r], weight[r]) for r in rows]
            for w, (mean, square), *found in zip(network.weights, moments, *each):
                g = sum(found) / len(rows)
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * (1 - step / (total + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return network


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = 3000, most_bytes: int = 16_384) -> ByteNetwork:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality of 0 or 1).

    The sample is bounded: about ``most_documents`` labels chosen by a hash of their
    id, less those of texts that are null or longer than ``most_bytes``.  Texts in it
    are used whole.  Without any labelled text, every document will score 0.5.

    The choice is made among the labels, so only a few thousand ids travel to the
    documents and only the chosen texts leave them.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality is not null")
    share = most_documents / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text").where(f"text is not null and octet_length(text) <= {most_bytes}")
    sample = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality").toPandas()
    if sample.empty:
        return ByteNetwork([np.zeros_like(w) for w in ByteNetwork.initial().weights])
    sample = sample.sort_values(["doc_id", "text", "quality"])
    return train(sample["text"].tolist(), sample["quality"].tolist())


def score(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row; a null text counts as empty.

    Columns of ``docs`` are kept; those two names are replaced.
    """
    weights = network.weights

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ByteNetwork(weights)
        for texts in batches:
            data, offsets = utf8(pa.array(texts, pa.large_string(), from_pandas=True))
            found = [model.score([data[offsets[i] : offsets[i + 1]] for i in range(a, b)]) for a, b in row_blocks(offsets, 1 << 18)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0), dtype="float64")

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "predicted")]
    return docs.select(*kept, rate(F.col(text)).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of the two thirds that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")
