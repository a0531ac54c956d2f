"""Token ids and decoded texts against the tokenizer itself on whole texts."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickrank.llm import token_reuse
from tests.llm.conftest import SCHEMA, prose

# Made-up texts of white space, controls, contractions, special tokens, digits, scripts and signs in any order.
BITS = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", "　", "​", "﻿", "a", "it's", "we'LL", "'", "42", "½", "é", "é", "漢字", "ไทย", "🙂", "!", "...", "<|endoftext|>", "<|", "_", "Zz"]


def check(docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = token_reuse.encode_texts(docs)
    rows = {r.doc_id: r for r in token_reuse.decode_ids(tokens.withColumn("TEXT", F.lit(1))).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(rows[doc].ids, "<u4").tolist() == ids, text[:200]
        assert rows[doc].text == plain.decode(ids, skip_special_tokens=False)
    return tokens


def test_documents_encode_as_whole_texts(spark, docs):
    assert check(docs.withColumn("IDS", F.lit("old"))).columns == ["doc_id", "lang", "source", "n_chars", "ids"]


def test_odd_characters_around_every_join(spark):
    draw = random.Random(3)
    shared = ["".join(draw.choice(BITS) for _ in range(900)) for _ in range(4)] + ["漢字" * 900, " " * 3000, "x" * 3000, prose(8, 600)]
    texts = ["".join(draw.choice([*shared, *BITS, prose(i, 30)]) for _ in range(12)) for i in range(150)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, SCHEMA).repartition(5))


def test_shared_chunks_are_encoded_once(spark, docs):
    rows = docs.select(F.struct(F.lit(1).cast("long").alias("r"), F.lit(2).cast("long").alias("s")).alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    chunks = rows.mapInArrow(token_reuse._chunks, token_reuse.CHUNKS).collect()
    rest = sum(len(r._text.encode()) for r in rows.collect()) - sum(c.end - c.at for c in chunks)
    assert 0 <= rest < token_reuse.LEAST_CHUNK * rows.count() and min(c.end - c.at for c in chunks) >= token_reuse.LEAST_CHUNK
    assert len({(c.a, c.b) for c in chunks}) < len(chunks)


def test_very_long_runs(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = token_reuse.Codec.of(file.read())
    for text in ["x" * 300_000, " " * 300_000 + "a", "ab" * 90_000 + "\n" * 70_000, "é9!" * 50_000]:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_repeated_and_missing_ids_and_no_rows(spark, none):
    long = prose(9, 2000)
    rows = [(1, long), (1, long), (1, long + " end"), (None, long), (None, None)]
    found = token_reuse.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in token_reuse.decode_ids(found).collect()) == sorted((d or 0, t or "") for d, t in rows)
    assert token_reuse.encode_texts(none).count() == 0
