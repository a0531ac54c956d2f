"""The trie of conversation openings against one built by hand, in plain loops."""

import hashlib
from collections import defaultdict

import pytest

from clickrank.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, also=()):
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    seqs = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()} | {c: [] for c in also if c not in talks}
    members = defaultdict(list)
    for c, seq in seqs.items():
        for d in range(len(seq) + 1):
            members[tuple(seq[:d])].append(c)
    out = set()
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ids = ",".join(map(str, sorted(c for c in convs if len(seqs[c]) == len(node))))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
            sum(n not in inner for n in under), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), hashlib.sha256(ids.encode()).hexdigest(),
        ))
    return out


# Made-up turns: shared openings, a repeated one, null and tied turn numbers, empty texts, one long conversation.
ROWS = [(c, t, "user" if t % 2 == 0 else "bot", f"turn {t}" + ("é" * (c % 3) if t > c % 4 else ""), "x") for c in range(12) for t in range(c % 6)]
ROWS += [(20, t, "user", "again", None) for t in range(37)] + [(21, t, "user", "again", None) for t in range(19)] + [(22, 5000 * t, "user", "again", None) for t in range(23)]
ROWS += [(30, None, "user", None, None), (30, 1, None, "b", None), (30, 1, None, "a", None), (30, 1, None, "a", None), (31, 0, "user", "", None), (None, 0, "user", "lost", None)]


@pytest.mark.parametrize("rows, also", [(ROWS, [40, 41, 3]), (ROWS, []), (ROWS[:1], []), ([], [7, 9])])
def test_trie_equals_plain_loops(spark, monkeypatch, rows, also):
    monkeypatch.setattr(prefix_trie, "IDS_IN_BLOCK", 3)
    more = spark.createDataFrame([(c,) for c in also], "conv_id long")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), more).collect()
    assert len(found) == len({r[:2] for r in found}) and {tuple(r) for r in found} == plain_trie(rows, also)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
