"""Near words and their usual spellings against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from clickrank.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 6 and n >= 5}
    out, forms = {}, {}
    for w, n in counts.items():
        close = [x for x in counts if near(w, x)]
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        out[w] = len(close)

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), counts[w], out[w], counts.get(forms[w])) for w in counts}


def occurrences():
    draw = random.Random(4)
    words = ["".join(draw.choice("abé") for _ in range(draw.choice([5, 6, 6, 7, 8]))) for _ in range(260)]
    rows = [w for w in words for _ in range(draw.choice([4, 5, 6, 30, 31, 200]))]
    chain = ["kettle" + "s" * i for i in range(5)]  # each form a good deal more frequent than the last
    rows += [w for i, w in enumerate(chain) for _ in range(5 ** (5 - i))]
    return rows + ["x" * 3000] * 5 + ["x" * 2999 + "y"] * 25 + ["x" * 2999] * 7 + ["\U0001f600bcdef"] * 5 + ["abcdef"] * 5 + [None, ""] * 9


@pytest.mark.parametrize("held", [spelling.WORDS_IN_FILTER, 70])
def test_spellings_equal_all_pairs(spark, held):
    rows = occurrences()
    words = spark.createDataFrame([(w, 1) for w in rows], "word string, n int").repartition(3)
    found = spelling.group_spellings(words, words_in_filter=held).collect()
    want = plain_groups(rows)
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.root != r.form for r in found if r.form)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße-ÉCOLES naïveté x1abcdefg2 short"), (2, None), (3, ""), (None, "Another")], "doc_id long, text string")
    assert sorted((r.word, r.doc_id) for r in spelling.words_in(docs).collect()) == [("abcdefg", 1), ("another", None), ("naïveté", 1), ("straße", 1), ("Écoles", 1)]


def test_no_words_give_no_rows(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).count() == 0
