"""Line, document and string dedup against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickrank.llm import line_dedup, near_duplicates, suffix_repeats
from clickrank.llm.components import connected_components
from tests.llm.conftest import prose

SPACE = " \t\n\x0b\f\r"


def ascii_lower(s: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def test_shared_lines_go_everywhere_but_in_the_newest_document(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[ascii_lower(line.strip(SPACE))].add(doc)
    clashing = docs.withColumn("n_lines", F.lit("old"))
    for row in line_dedup.drop_shared_lines(clashing).collect():
        lines = texts[row.doc_id].split("\n")
        stays = [x for x in lines if len(k := ascii_lower(x.strip(SPACE))) < 20 or len(holders[k]) < 3 or max(holders[k]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(stays), "\n".join(stays))


def test_documents_that_lose_all_their_words_are_dropped(spark):
    line = "a line that several documents share"
    texts = [line, f"{line}\n \t", f"{line}\nown", "", None, line]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.keep_unshared_lines(spark, docs, "").collect()} == {2: "own", 3: "", 4: "", 5: line}


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


@pytest.mark.parametrize("block, percent", [(500_000, 85), (700, 85), (500_000, 70)])
def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, block, percent):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.group_near_duplicates(docs, percent, block_shingles=block).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), label[d]) for d, s in sets.items()}
    assert len(found) == len(sets) and len(set(label.values())) < len(sets)


def test_registers_merge_and_estimate():
    draw = np.random.default_rng(0)
    a, b = draw.integers(0, 2**63, (2, 4000)).astype(np.uint64)
    assert (np.maximum(near_duplicates.registers(a), near_duplicates.registers(b)) == near_duplicates.registers(np.r_[a, b])).all()
    near = near_duplicates.registers(np.r_[a[:3600], b[:400]])[None]
    size = np.array([4000])
    assert near_duplicates.may_reach(near_duplicates.registers(a), 4000, near, size, 0.6)[0]
    assert not near_duplicates.may_reach(near_duplicates.registers(a), 4000, near, size, 0.97)[0]


def test_bands_follow_the_threshold():
    missed = {p: (1 - (p / 100) ** near_duplicates.ROWS) ** near_duplicates.bands_for(p) for p in range(50, 100)}
    assert max(missed.values()) <= near_duplicates.MISSED
    assert near_duplicates.bands_for(80) > near_duplicates.bands_for(85) == near_duplicates.bands_for(100) == 24
    with pytest.raises(ValueError):
        near_duplicates.bands_for(20)


def test_connected_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in range(200, 203)}}


def test_backward_extension_finds_repeated_strings():
    draw = random.Random(5)
    for _ in range(60):
        length, letters = draw.choice([2, 3, 5]), draw.choice(["ab", "abcd"])
        texts = [bytes(draw.choice(letters.encode()) for _ in range(draw.randint(0, 25))) for _ in range(draw.randint(1, 6))]
        seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = [[seen[t[i : i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]
        found = suffix_repeats.repeated_strings([np.frombuffer(t, np.uint8) for t in texts], length)
        assert [f.tolist() for f in found] == expected


def check_removal(docs, **options):
    """Compare with a count of all strings of 400 bytes; returns the number of bytes removed."""
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    removed, rows = 0, suffix_repeats.drop_repeats(docs, **options).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()
        removed += gone.sum()
    return removed


@pytest.mark.parametrize(("crowded", "slice_bytes"), [(200, 4 << 20), (1, 4 << 20), (1, 150)])
def test_repeated_strings_are_removed_from_all_copies(docs, monkeypatch, crowded, slice_bytes):
    monkeypatch.setattr(suffix_repeats, "MOST_STRETCHES", crowded)
    assert check_removal(docs, slice_bytes=slice_bytes)


def test_a_passage_common_to_thousands_of_documents_is_removed(spark):
    # Made-up texts around one passage; some end in the middle of it, some continue alike.
    draw, passage = random.Random(8), prose(9, 110)
    rows = []
    for i in range(3000):
        cut = draw.choice([len(passage), len(passage), 430, 390])
        rows.append((i, prose(i, 12) + passage[:cut] + prose(i % 700 + 5000, 12)))
    assert 390 < len(passage) and check_removal(spark.createDataFrame(rows, "doc_id long, text string")) > 400 * 1500


def test_empty_tables_give_empty_results(none):
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert suffix_repeats.drop_repeats(none).count() == 0
