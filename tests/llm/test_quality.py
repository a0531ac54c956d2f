"""Language, quality and rules: brute force where a result is exact, held-out accuracy where it is learned."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest

from clickrank.llm import language_id, quality_model, quality_rules


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages_are_recognised(spark, corpus):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language_id.document_languages(spark, corpus).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(held_out) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)


def test_forward_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba"]
    p = dict(zip(pieces, [0.1, 0.2, 0.3, 0.15, 0.25]))
    model = language_id.PieceModel(["x"], pieces, np.array([[v] for v in p.values()]))
    word, total = b"abab", 0.0
    for cuts in itertools.product([0, 1], repeat=3):
        ends = [0, *[i + 1 for i, c in enumerate(cuts) if c], 4]
        total += np.prod([p.get(word[a:b], 0) for a, b in zip(ends, ends[1:])])
    assert np.isclose(np.exp(model.log_likelihood([word]))[0, 0], total)


def test_languages_of_odd_texts(docs, none):
    assert language_id.predict(docs, language_id.fit(none)).where("lang_pred <> 'und'").count() == 0
    model = language_id.fit(docs)
    rows = language_id.predict(docs, model).collect()
    for r in rows:
        letters = any(map(str.isalpha, r.text or ""))
        assert r.lang_pred == ("en" if letters else "und") and r.score == float(letters)
    assert language_id.predict(none, model).count() == 0


def test_held_out_quality_is_ranked(spark, corpus):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    rows = quality_model.document_quality(spark, corpus).collect()
    scores = [[r.score for r in rows if r.held_out and labels.get(r.doc_id) == q] for q in (0, 1)]
    wins = sum(bad < good for bad in scores[0] for good in scores[1])
    assert wins >= 0.95 * len(scores[0]) * len(scores[1])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_a_text_scores_the_same_alone_and_in_a_batch(docs, none):
    network = quality_model.ByteNetwork.initial(3)
    texts = [np.frombuffer((r.text or "").encode(), np.uint8) for r in docs.collect()]
    assert np.allclose(network.score(texts), [network.score([t])[0] for t in texts], atol=1e-5)
    assert quality_model.score(none, network).count() == 0
    assert quality_model.score(docs, quality_model.fit(docs, none.selectExpr("doc_id", "1 quality"))).where("score = 0.5").count() == docs.count()


def test_gradients_match_differences():
    network, text = quality_model.ByteNetwork.initial(1), np.frombuffer(b"some words, then others " * 60, np.uint8)
    network.weights = [w.astype(np.float64) for w in network.weights]
    loss = lambda: -np.log(network.score([text])[0])
    found = network.gradients(text, 1.0, 1.0)
    for w, g in zip(network.weights, found):
        i = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = w[i]
        w[i] = before + 1e-3
        up = loss()
        w[i] = before - 1e-3
        down = loss()
        w[i] = before
        assert np.isclose((up - down) / 2e-3, g[i], rtol=0.05, atol=1e-3)


def measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_rules_measure_and_decide(docs, none):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    entries = quality_rules.apply_policy(quality_rules.ledger(docs), quality_rules.POLICIES["v1"]).collect()
    assert len(entries) == len(texts)
    for r in entries:
        n, chars, symbols, lines, repeats = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert r.kept == (n >= 50 and 100 * repeats <= 50 * n)
    assert quality_rules.ledger(none).count() == 0


def test_ablation_equals_dropping_the_rule(docs):
    entries, policy = quality_rules.ledger(docs), quality_rules.POLICIES["v2"]
    kept = lambda p: quality_rules.apply_policy(entries, p).where("kept").count()
    for r in quality_rules.ablation(entries, policy).collect():
        less = quality_rules.Policy("less", policy.mask & ~quality_rules.mask_of(r.rule))
        assert r.n_kept_without == kept(less) - kept(policy)
