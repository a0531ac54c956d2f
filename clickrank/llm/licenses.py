"""Licences of files, from their own notices or from the nearest licence file above them.

Texts are compared with notice templates in overlapping windows of as many words as
the template has, by the cosine of their TF-IDF vectors, so neither line breaks nor
the words around a notice matter.  A window can reach the threshold only if it has
enough of the template's words, so all others are left before any word is exploded.
Files without a notice inherit the licence found in a licence file of the nearest
directory above.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm import license_texts
from clickrank.llm.tables import stored

#: Public notices and full licence texts, each with its licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("proprietary", "All rights reserved."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU General Public License, version 2, June 1991"),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1, February 1999"),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3, 29 June 2007"),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", license_texts.MIT),
    ("BSD-3-Clause", license_texts.BSD_3_CLAUSE),
    ("BSD-2-Clause", re.sub(r"3\. Neither.*?permission\.\n", "", license_texts.BSD_3_CLAUSE, flags=re.DOTALL)),
    ("Apache-2.0", license_texts.APACHE_2_0),
    ("GPL-3.0", license_texts.GPL_3_0),
]
#: Notices with fewer words than this must be there in full.
#: Words that tell a licence from those with a similar text: the ones that it has, and the ones that it lacks.
#: A template is only held to those that it has, or lacks, itself.
TELLING = {
    "Apache-2.0": ("apache 2", ""),
    "GPL-2.0": ("2", "lesser affero"),
    "GPL-3.0": ("3 29", "lesser affero"),
    "LGPL-2.1": ("lesser 2 1", ""),
    "LGPL-3.0": ("lesser 3", ""),
    "AGPL-3.0": ("affero 3", ""),
    "MPL-2.0": ("mozilla 2", ""),
    "ISC": ("provided appear", ""),
    "BSD-2-Clause": ("", "endorse promote"),
    "BSD-3-Clause": ("endorse promote", ""),
    "CC-BY-3.0": ("attribution 3", "sharealike noncommercial noderivatives noderivs"),
    "CC-BY-4.0": ("attribution 4", "sharealike noncommercial noderivatives"),
    "CC-BY-SA-4.0": ("sharealike 4", "noncommercial"),
    "CC-BY-NC-4.0": ("nc 4", "sa nd"),
}
SHORT = 5
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _weights(files: DataFrame, templates: DataFrame) -> DataFrame:
    """(token, idf) of the templates' words, by the share of files that hold them."""
    words = [r["token"] for r in templates.select(F.explode(_tokens(F.col("text"))).alias("token")).distinct().collect()]
    listed = F.array(*[F.lit(w) for w in sorted(words)])
    found = files.select(F.explode(F.array_intersect(_tokens(F.col("text")), listed)).alias("token")).groupBy("token").count()
    total = files.count()
    every = templates.select(F.explode(_tokens(F.col("text"))).alias("token")).distinct()
    return every.join(found, "token", "left").select("token", (1 + F.log((1 + total) / (1 + F.coalesce("count", F.lit(0))))).alias("idf"))


def _vectors(rows: DataFrame, keys: list[str], weights: DataFrame, unknown: float) -> DataFrame:
    """``keys``, token and the share of each token of ``text`` in a vector of length one.

    Words outside the templates all weigh ``unknown``.
    """
    counts = rows.select(*keys, F.explode(_tokens(F.col("text"))).alias("token")).groupBy(*keys, "token").count()
    weighed = counts.join(F.broadcast(weights), "token", "left").withColumn("w", F.col("count") * F.coalesce("idf", F.lit(unknown)))
    lengths = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weighed.where("idf is not null").join(lengths, keys).select(*keys, "token", (F.col("w") / F.col("length")).alias("w"))


def _windows(tokens: Column, length: int) -> Column:
    """Runs of ``length`` words, each a quarter of that after the one before, and the last one."""
    last = F.greatest(F.size(tokens) - length + 1, F.lit(1))
    starts = F.array_union(F.sequence(F.lit(1), last, F.lit(max(1, length // 4))), F.array(last))
    return F.transform(starts, lambda start: F.slice(tokens, start, length))


def find_notices(files: DataFrame, templates: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """(path, license, cosine): the notice of each file that has one; of several, the one that matches most words.

    ``files`` has (path, text), ``templates`` (license, text).  A null text has no
    notice.  A notice must also hold the share ``least_cosine`` of those words of its
    template that no other licence uses, and agree with :data:`TELLING`.  The template table is small by nature; its words
    are sent to every task.
    """
    rows = _weights(files, templates).collect()
    weights = files.sparkSession.createDataFrame([(r["token"], r["idf"]) for r in rows], "token string, idf double")
    unknown = max((r["idf"] for r in rows), default=1.0)
    numbered = templates.select("license", "text", F.xxhash64("license", "text").alias("template"), F.size(_tokens(F.col("text"))).alias("length")).distinct()
    # Short notices have room for one more word, as in "all rights are reserved", but must be there in full.
    numbered = numbered.withColumn("short", F.col("length") < SHORT).withColumn("length", F.col("length") + F.col("short").cast("int"))
    vectors = _vectors(numbered, ["template"], weights, unknown).join(numbered.select("template", "license", "length", "short"), "template")
    licences = Window.partitionBy("token")
    vectors = vectors.withColumn("own", (F.min("license").over(licences) == F.max("license").over(licences)).cast("int")).withColumns({"owned": F.sum("own").over(Window.partitionBy("template")), "all": F.count("*").over(Window.partitionBy("template"))})
    licence_of = {r["template"]: (r["license"], set(r["tokens"])) for r in numbered.select("template", "license", _tokens(F.col("text")).alias("tokens")).collect()}
    telling = [
        (template, word, has)
        for template, (licence, tokens) in licence_of.items() for has, listed in zip((1, 0), TELLING.get(licence, ("", ""))) for word in listed.split() if (word in tokens) == has
    ]
    telling = F.broadcast(files.sparkSession.createDataFrame(telling, "template long, token string, has int"))
    needed = telling.where("has = 1").groupBy("template").agg(F.count("*").alias("needed"))
    words: dict[tuple[int, int], list[tuple[float, str]]] = {}
    for r in vectors.select("template", "length", "token", "w").collect():
        words.setdefault((r["template"], r["length"]), []).append((r["w"] ** 2, r["token"]))
    found, listed = [F.array().cast("array<array<string>>")], set()
    for (_, length), known in sorted(words.items()):
        # A window's cosine is at most the length of the template's part that it shares; light words count as shared.
        known.sort()
        light = [sum(w for w, _ in known[: n + 1]) for n in range(len(known))]
        heavy = [x for x, rest in zip(known, light) if rest > least_cosine**2 / 4]
        missing = least_cosine**2 - 1e-9 - sum(w for w, _ in known[: len(known) - len(heavy)])
        names, squares = F.array(*[F.lit(t) for _, t in heavy]), F.create_map(*[F.lit(x) for w, t in heavy for x in (t, w)])
        enough = lambda part: F.aggregate(F.array_intersect(part, names), F.lit(0.0), lambda a, t: a + F.element_at(squares, t)) >= missing
        found.append(F.when(enough(F.col("present")), F.filter(_windows(F.col("tokens"), length), enough)))
        listed |= {t for _, t in heavy}
    windows = F.flatten(F.filter(F.array(*found), lambda part: part.isNotNull()))
    present = F.array_intersect("tokens", F.array(*[F.lit(t) for t in sorted(listed)]).cast("array<string>"))
    split = files.select("path", _tokens(F.col("text")).alias("tokens")).withColumn("present", present)
    held = stored(split.select("path", F.explode(F.array_distinct(F.transform(windows, lambda part: F.array_join(part, " ")))).alias("text")), "notice-windows")
    texts = held.select("text", F.xxhash64("text").alias("window"), F.size(F.split("text", " ")).alias("words")).distinct()
    known = F.broadcast(vectors.select("token", "license", "template", "length", "own", "owned", F.when(F.col("short"), F.col("all")).otherwise(1).alias("least"), F.col("w").alias("v")))
    cosines = _vectors(texts, ["window", "words"], weights, unknown).join(known, "token").where("words <= length").groupBy("window", "template", "license", "length", "owned", "least").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"), F.sum("own").alias("own"), F.count("*").alias("shared"))
    good = cosines.where((F.col("cosine") >= least_cosine) & (F.col("own") >= F.col("owned") * least_cosine) & (F.col("shared") >= F.col("least")))
    told = texts.select("window", F.explode(F.array_distinct(F.split("text", " "))).alias("token")).join(telling, "token").groupBy("window", "template").agg(F.sum("has").alias("has"), F.sum(1 - F.col("has")).alias("bars"))
    good = good.join(F.broadcast(needed), "template", "left").join(told, ["window", "template"], "left")
    good = good.where("coalesce(has, 0) = coalesce(needed, 0) and coalesce(bars, 0) = 0")
    best = good.groupBy("window").agg(F.max(F.struct(F.round(F.col("cosine") * F.col("length"), 6).alias("matched"), F.round("cosine", 6).alias("cosine"), "license")).alias("best"))
    return held.select("path", F.xxhash64("text").alias("window")).join(best, "window").groupBy("path").agg(F.max("best").alias("best")).select("path", "best.license", "best.cosine")


def license_files(files: DataFrame, templates: DataFrame, least_cosine: float = 0.6) -> DataFrame:
    """(path, license, cosine, origin, declared_in) for each row of ``files`` (path, text).

    ``origin`` is ``notice`` for a file's own licence, ``inherited`` for that of the
    nearest directory above with a recognised licence file, or null.  Of several licence
    files in a directory the best match counts.  A null path inherits nothing.
    """
    own = find_notices(files.where("path is not null"), templates, least_cosine)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    declared = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max(F.struct("cosine", "license", "path")).alias("found"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct().select("folder", F.explode(above).alias("x")).select("folder", "x.*")
    nearest = folders.join(declared, "above").groupBy("folder").agg(F.max_by("found", "depth").alias("found"))
    listed = files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
    inherited = F.col("license").isNull() & F.col("found").isNotNull()
    return listed.select(
        "path",
        F.coalesce("license", "found.license").alias("license"),
        F.coalesce("cosine", "found.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "notice").when(inherited, "inherited").alias("origin"),
        F.when(F.col("license").isNotNull(), F.col("path")).when(inherited, F.col("found.path")).alias("declared_in"),
    )
