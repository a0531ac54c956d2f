"""Byte-pair encoding and decoding of documents, where text that documents share is encoded once.

A rolling hash cuts texts into chunks at places that depend on the bytes around
them only, so shared passages give equal chunks wherever they stand.  A chunk found
more than once is encoded for one of its holders, and its token ids are joined to the
others.  At the joins of chunks the tokens would be wrong: there the text is encoded again,
outwards to the next end of a word on both sides.  Tokens never reach over a place
where white space follows another character, so from there on both encodings agree.

Only hashes and shared ids are gathered by chunk; texts move once, to meet them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from clickrank.llm.hashing import mix, prefix_hash, range_hash, row_blocks, utf8
from clickrank.llm.tables import read_table, stored

#: Bytes that decide on a cut, the least bytes of a chunk, and how many more it has on average.
WINDOW, LEAST_CHUNK, MORE = 32, 512, 2048
#: Texts whose results a task holds at once.
ROWS_AT_ONCE = 250
CHUNKS = "_row struct<r: long, s: long>, at int, end int, a long, b long"
#: How byte-level tokenizers split text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as in WORDS.  Python's own \s also holds four control characters.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")
#: Stands for each byte in the second hash of a chunk.
_SUBSTITUTE = mix(np.arange(256, dtype=np.uint64))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """A byte-level vocabulary for encoding and decoding; built once in each Python process from the content of its tokenizer file."""

    _built: dict[str, Codec] = {}

    def __init__(self, content: str):
        file, letters = json.loads(content), byte_letters()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.parts = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.parts[i] = token

    @classmethod
    def of(cls, content: str) -> Codec:
        if content not in cls._built:
            cls._built[content] = cls(content)
        return cls._built[content]

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, four bytes each."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; ids that the vocabulary lacks are left out, and bytes that are no UTF-8 become U+FFFD."""
        given = np.frombuffer(ids, "<u4")
        return b"".join(map(self.parts.__getitem__, given[given < len(self.parts)].tolist())).decode("utf-8", "replace")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """_row, at, end, a, b: where each chunk of the texts lies, and its 128-bit hash.  A shorter rest costs less to encode than to share."""
    for batch in batches:
        data, offsets = utf8(batch.column("_text"))
        for first, last in row_blocks(offsets):
            edge = offsets[first : last + 1] - offsets[first]
            block = data[offsets[first] : offsets[last]]
            sums, others = prefix_hash(block), prefix_hash(_SUBSTITUTE[block])
            cuts = np.arange(WINDOW, len(block))
            cuts = cuts[(range_hash(sums, cuts - WINDOW, cuts) % np.uint64(MORE) == 0) & (block[cuts] & 0xC0 != 0x80)]
            row, start, end = [], [], []
            for r in range(last - first):
                at, stop = int(edge[r]), int(edge[r + 1])
                for cut in [*cuts[np.searchsorted(cuts, at + WINDOW) : np.searchsorted(cuts, stop)].tolist(), stop]:
                    if cut - at >= LEAST_CHUNK:
                        row.append(r), start.append(at), end.append(cut)
                        at = cut
            row, start, end = (np.array(x, np.int64) for x in (row, start, end))
            names = (range_hash(x, start, end).view(np.int64) for x in (sums, others))
            columns = [batch.column("_row").take(pa.array(first + row)), *(pa.array((x - edge[row]).astype(np.int32)) for x in (start, end)), *map(pa.array, names)]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "at", "end", "a", "b"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that a task holds the results of few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _shared_ids(content):
    """Ids of the chunks that ``wanted`` lists for each text, from the first end of a word in a chunk to the last."""

    def run(batches):
        for batch in _slices(batches):
            codec, out = Codec.of(content.value), []
            for text, wanted in zip(batch.column("_text"), batch.column("wanted")):
                data = text.as_py().encode()
                for chunk in wanted.as_py():
                    body = data[chunk["at"] : chunk["end"]].decode()
                    ends = [m.start() for m in _WORD_END.finditer(body)]
                    if len(ends) > 1:
                        start, inner = len(body[: ends[0]].encode()), body[ends[0] : ends[-1]]
                        out.append((chunk["a"], chunk["b"], start, start + len(inner.encode()), zstandard.compress(codec.encode(inner))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["a", "b", "start", "stop", "ids"])

    return run


def _whole_ids(content, kept: list[str]):
    """Columns ``kept`` and the ids of whole texts: those in ``parts``, and between them the text encoded here."""

    def run(batches):
        for batch in _slices(batches):
            codec, out = Codec.of(content.value), []
            for text, parts in zip(batch.column("_text"), batch.column("parts")):
                data, ids, at = text.as_py().encode(), [], 0
                for part in sorted(parts.as_py() or [], key=lambda p: p["start"]):
                    if part["start"] >= at:
                        ids += codec.encode(data[at : part["start"]].decode()), zstandard.decompress(part["ids"])
                        at = part["stop"]
                out.append(b"".join([*ids, codec.encode(data[at:].decode())]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, range(len(kept))), pa.array(out, pa.binary())], [*kept, "ids"])

    return run


def _tokenizer(spark: SparkSession, path: str | None):
    """The content of a tokenizer's file, for every task; default: ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: its token ids as little-endian unsigned 32-bit integers.

    The ids are those that the byte-level tokenizer in ``tokenizer_file`` (ids in order of its
    merges) gives for the whole text, without added special tokens, truncation or padding.  A null
    or empty text has no ids.  ``key`` may be null or repeated; an earlier column ``ids``
    is replaced.
    """
    content = _tokenizer(docs.sparkSession, tokenizer_file)
    kept = [c for c in docs.columns if c != text and c.lower() != "ids"]
    whole = F.coalesce(F.col(text), F.lit(""))
    # Both joins below read these columns, so Spark shuffles the texts once for both.
    rows = docs.select(*kept, whole.alias("_text"), F.struct(F.xxhash64(key, text).alias("r"), F.xxhash64(F.lit(1), key, text).alias("s")).alias("_row"))
    chunks = stored(rows.select("_row", "_text").mapInArrow(_chunks, CHUNKS), "token-chunks")
    shared = chunks.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct("_row", "at", "end")).alias("one")).where("n > 1")
    wanted = shared.groupBy("one._row").agg(F.collect_list(F.struct("a", "b", "one.at", "one.end")).alias("wanted"))
    encoded = rows.join(wanted, "_row").mapInArrow(_shared_ids(content), "a long, b long, start long, stop long, ids binary")
    found = chunks.join(encoded, ["a", "b"]).select("_row", F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"), "ids").alias("part"))
    parts = found.groupBy("_row").agg(F.collect_list("part").alias("parts"))
    joined = rows.join(parts, "_row", "left").select(*kept, "_text", "parts")
    return joined.mapInArrow(_whole_ids(content, kept), StructType([*(docs.schema[c] for c in kept), StructField("ids", BinaryType())]))


def decode_ids(tokens: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``tokens`` with ``text`` decoded from ``ids`` as :func:`encode_texts` writes them, special tokens included (null: null).

    An earlier column ``text`` is replaced.
    """
    content = _tokenizer(tokens.sparkSession, tokenizer_file)
    kept = [c for c in tokens.columns if c.lower() != "text"]

    def run(batches):
        for batch in _slices(batches):
            codec = Codec.of(content.value)
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, range(len(kept))), pa.array(texts, pa.string())], [*kept, "text"])

    return tokens.select(*kept).mapInArrow(run, StructType([*(tokens.schema[c] for c in kept), StructField("text", StringType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many tokens it has, and digests of their ids and of the text decoded from them."""
    tokens = decode_ids(encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
