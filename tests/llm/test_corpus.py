"""Mixing, decontamination, licences, chats and the whole pipeline."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickrank.llm import chat_format, decontamination, licenses, mixing


@pytest.mark.parametrize("weights", [[5.0, 3.0, 0.5, 1.5], [9.5] + [1.0] * 19, [1 / (i + 1) for i in range(90)]])
def test_schedule_stays_within_one_block(spark, weights):
    period, total = 400, sum(weights)
    sources = spark.createDataFrame([(f"{i:02}", w, int(4 * period * w / total) + 2) for i, w in enumerate(weights)], "source_key string, weight double, blocks long")
    slots = sorted(mixing.schedule(sources, period).collect(), key=lambda r: r.slot)
    assert len(slots) == sum(r.blocks for r in sources.collect()) and [r.slot for r in slots[: 4 * period]] == list(range(4 * period))
    done = [0] * len(weights)
    for t, r in enumerate(slots[: 4 * period], 1):
        assert r.block == done[int(r.source_key)]
        done[int(r.source_key)] += 1
        assert all(abs(n - t * w / total) < 1 + 1e-9 for n, w in zip(done, weights))


def test_more_sources_than_slots_in_a_period(spark):
    sources = spark.range(150).selectExpr("cast(id as string) source_key", "1.0D weight", "2L blocks")
    slots = mixing.schedule(sources, 64).collect()
    assert sorted(r.slot for r in slots) == list(range(300)) and all(r.slot // 150 == r.block for r in slots)


def test_interleave_keeps_every_document(docs, none):
    weights = mixing.smoothed_weights(docs)
    rows = mixing.interleave(docs, weights, block=2, period=64).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert len({r.mix_position for r in rows}) == len(rows)
    assert mixing.interleave(none, mixing.smoothed_weights(none)).count() == 0
    assert mixing.interleave(docs, weights.where("source = 's1'")).where("mix_slot is null and source <=> 's1'").count() == 0


def distance(item: list[str], text: list[str]) -> int:
    """Edit distance in words of ``item`` to the nearest stretch of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_items_are_found_with_edits(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(draw.choices(words, k=n))) for i, n in enumerate([12, 20, 31, 4, 70])] + [(9, None), (10, "...")]
    docs = []
    for i in range(60):
        copy = items[i % 5][1].split()
        for _ in range(draw.randint(0, len(copy) // 4)):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randint(0, 1)] = draw.choices(words, k=draw.randint(0, 2))
        docs.append((i, " ".join(draw.choices(words, k=40)) + ", " + " ".join(copy).upper() + ". " + " ".join(draw.choices(words, k=9))))
    docs += [(100, None), (101, ""), (102, "?!")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.with_items(table, spark.createDataFrame(items, "item_id int, text string"), block_bytes=200)
    for row in found.collect():
        text = decontamination.normal(row.text or "").split()
        budgets = {i: (int(len(t.split()) * 0.2) if len(t.split()) >= 8 else 0, t.split()) for i, t in items[:5]}
        expected = {i: d for i, (most, t) in budgets.items() if (d := distance(t, text)) <= most}
        assert {m.item_id: m.distance for m in row.found_items} == expected


def test_items_with_one_id_or_none_are_all_found(spark):
    items = [(1, "alpha beta gamma"), (1, "delta epsilon zeta"), (None, "eta theta iota"), (None, "kappa lambda mu"), (2, "nu xi"), (2, "nu xi")]
    docs = [(i, f"some {t}, more") for i, (_, t) in enumerate(items)] + [(9, "nothing")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found_items", F.lit("old"))
    found = {r.doc_id: [m.item_id for m in r.found_items] for r in decontamination.with_items(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {**{i: [item] for i, (item, _) in enumerate(items)}, 9: []}
    assert decontamination.with_items(table, spark.createDataFrame([], "item_id long, text string")).where("size(found_items) = 0").count() == len(docs)


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT license"), ("a/b/c/x.py", "code\nwithout a notice"), ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/y.py", "import x"), ("z.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("other/w.py", None), ("a/b/v.py", ""), (None, "x"),
    ]
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    table = spark.createDataFrame(files, "path string, text string")
    found = {r.path: (r.license, r.origin, r.declared_in) for r in licenses.license_files(table, templates).collect()}
    gpl = ("GPL-3.0", "inherited", "a/b/COPYING")
    assert found == {
        "a/LICENSE": ("MIT", "notice", "a/LICENSE"), "a/b/c/x.py": gpl, "a/b/COPYING": ("GPL-3.0", "notice", "a/b/COPYING"), "a/y.py": ("MIT", "inherited", "a/LICENSE"),
        "z.py": ("Apache-2.0", "notice", "z.py"), "other/w.py": (None, None, None), "a/b/v.py": gpl, None: (None, None, None),
    }
    assert licenses.license_files(table.limit(0), templates).count() == 0


def test_notices_are_found_among_other_words(spark):
    # Made-up files around public notices.
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n"
    files = {
        "a.py": ("Copyright (c) 2020 Jane Doe. All rights reserved.", "proprietary"), "b.py": ("This project is released under the MIT License; see the LICENSE file for details.", "MIT"),
        "c.py": (gpl + "import this\n" * 50, "GPL-3.0"), "d.py": ("code " * 300 + "\n// Licensed under the\n// Apache License,\n// Version 2.0 (the License)\n" + "more " * 300, "Apache-2.0"),
        "e.py": ("Copyright (c) 2020 Jane Doe. All rights reserved.\n\n" + licenses.license_texts.BSD_3_CLAUSE, "BSD-3-Clause"), "f.py": ("MIT License\n\nCopyright (c) 2020 Jane Doe\n" + licenses.license_texts.MIT, "MIT"),
        "g.py": (licenses.license_texts.GPL_3_0, "GPL-3.0"), "h.py": (licenses.license_texts.APACHE_2_0, "Apache-2.0"), "i.py": ("Released under the Frobnicate License.", None), "j.py": ("The rights of all were reserved for later versions of the work.", None), "k.py": ("All rights are reserved.", "proprietary"),
    }
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    found = {r.path: r.license for r in licenses.find_notices(table, spark.createDataFrame(licenses.NOTICES, "license string, text string")).collect()}
    assert found == {path: licence for path, (_, licence) in files.items() if licence}


def test_similar_licences_are_told_apart(spark):
    # Made-up files with the usual headers of public licences, at different distances from the start.
    gnu = "This program is free software{0} you can redistribute it and/or modify\n * it under the terms of the GNU {1}General Public License as published by\n * the Free Software Foundation{2} either version {3} of the License, or\n * (at your option) any later version.\n"
    headers = {
        "GPL-2.0": gnu.format(";", "", ";", "2"), "GPL-3.0": gnu.format(":", "", ",", "3"), "LGPL-2.1": gnu.format(";", "Lesser ", ";", "2.1"), "LGPL-3.0": gnu.format(":", "Lesser ", ",", "3"),
        "AGPL-3.0": gnu.format(":", "Affero ", ",", "3"), "BSD-2-Clause": dict(licenses.NOTICES)["BSD-2-Clause"], "BSD-3-Clause": licenses.license_texts.BSD_3_CLAUSE,
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    }
    files = [(f"{licence}/{n}", "word " * n + text + " int main() { return 0; }" * (n % 4)) for licence, text in headers.items() for n in range(11)]
    found = licenses.find_notices(spark.createDataFrame(files, "path string, text string"), spark.createDataFrame(licenses.NOTICES, "license string, text string"))
    assert {r.path: r.license for r in found.collect()} == {path: path.split("/")[0] for path, _ in files}


def test_chat_events_are_linked_checked_and_ordered(spark):
    # An invented conversation: c2 needs the result of c3, which was logged later.
    talk = spark.createDataFrame([(1, 0, "user", "hi"), (1, 4, "assistant", None), (2, 0, None, "")], "conv_id long, turn long, role string, text string")
    calls = [
        (1, 1, "c1", "add", '{"b": 2, "a": 1}', None), (1, 1, "c2", "add", '{"a": "one", "z": 0}', "c3"), (1, 2, "c3", "add", "[1", "gone"),
        (2, 1, "p", "what", "{}", "q"), (2, 1, "q", "add", '{"a":1.5,"b":1}', "p"), (2, 1, None, "add", "{}", None), (1, 1, "c1", "add", '{"b": 2, "a": 1}', None),
    ]
    results = [(1, 0, "c1", "3"), (1, 3, "c2", "?"), (1, 3, "lost", "x")]
    parameters = [("add", "a", "BIGINT", True), ("add", "b", "DOUBLE", True)]
    rows = chat_format.format_chats(
        talk, spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), spark.createDataFrame(parameters, "name string, parameter string, type string, required boolean"),
    ).collect()
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.turn, r.step, r.kind, r.call_id or ""))
    assert [(r.kind, r.call_id) for r in first] == [(0, None), (1, "c1"), (1, "c1"), (2, "c1"), (1, "c3"), (1, "c2"), (2, "c2"), (2, "lost"), (0, None)]
    errors = {r.call_id: r.errors for r in rows if r.kind == 1 and r.call_id}
    assert errors == {"c1": [], "c2": ["missing b", "type of a", "unknown z"], "c3": ["not an object"], "p": ["unknown tool"], "q": ["type of a"]}
    assert sorted((r.kind, r.nth, r.link) for r in rows if r.call_id == "c1") == [(1, 1, "linked"), (1, 2, "unanswered"), (2, 1, "linked")]
    assert {r.call_id: r.link for r in rows if r.call_id and r.nth == 1} == {"c1": "linked", "c2": "linked", "c3": "unanswered", "lost": "orphan", "p": "unanswered", "q": "unanswered"}
    assert all(r.json == json.dumps(json.loads(r.json), sort_keys=True, separators=(",", ":")) for r in rows)
    assert next(r.json for r in rows if r.call_id == "c1" and r.kind == 1) == '{"arguments":{"a":1,"b":2},"id":"c1","name":"add","role":"assistant"}'
    assert next(json.loads(r.json)["arguments"] for r in rows if r.call_id == "c3") == "[1"
    assert all(r.step is None for r in rows if r.call_id in ("p", "q"))


def test_repeated_identifiers_keep_every_call_and_result(spark):
    # An invented log that numbers its calls anew in each turn, has a result in parts, and a conversation without a number.
    calls = [(c, t, k, "add", f'{{"a":{t}}}', n) for c in (1, None) for t in (1, 5) for k, n in (("c1", None), ("c2", "c1"))]
    results = [(c, t + 1, k, f"{k} of {t}") for c in (1, None) for t in (1, 5) for k in ("c1", "c2")] + [(1, 7, "c2", "more"), (None, 7, "gone", "?")]
    rows = chat_format.format_chats(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"), spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), spark.createDataFrame([("add", "a", "BIGINT", True)], "name string, parameter string, type string, required boolean"),
    ).collect()
    for conversation, last in ((1, [(5, 1, "surplus", "more")]), (None, [(7, None, "orphan", "?")])):
        found = sorted((r for r in rows if r.conv_id == conversation), key=lambda r: (r.turn, r.step or 0, r.kind, r.call_id, r.nth))
        told = [(r.turn, r.step, r.link, v.get("content") or v["arguments"]["a"]) for r in found for v in [json.loads(r.json)]]
        assert told == [(t, s, "linked", x) for t in (1, 5) for s in (0, 1) for x in (t, f"c{s + 1} of {t}")] + last


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_runs_and_keeps_the_schema(spark, folder):
    where = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{where}/documents.parquet")
    out = corpus_pipeline.run(spark, where)
    assert out.columns == [*docs.columns, "mix_slot", "mix_position"]
    assert 0.7 * docs.count() < out.count() == out.select("doc_id").distinct().count()


def test_pipeline_stages_accept_no_documents(spark, none):
    where = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, where).count() == 0
