"""Removal of long byte strings that occur more than once in the corpus.

A string of ``length`` bytes contains a landmark: the run of K bytes with the
smallest hash.  Equal strings have equal landmarks, so only stretches around the
same landmark have to be compared.

* Stretches that are equal as a whole are counted, not compared.
* The different stretches of a landmark go to one bin.  There, a Burrows-Wheeler
  transform is extended backwards, breadth first: step l finds all places in the
  suffix order where neighbours share exactly l bytes.  After ``length`` steps the
  places not yet found are those where they share more, which are the repeats.
* A landmark with very many different stretches would overfill a bin.  Its stretches
  are halved by how many bytes a string has before the landmark.  All strings of a half
  share more bytes than the landmark, so only halves that agree in those meet again.
  Halving goes on until a group fits.  A single string is the end of it, as it is then
  equal to all others of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.hashing import prefix_hash, range_hash, utf8
from clickrank.llm.tables import read_table, stored

K = 200
BIN_BYTES = 2 << 20
#: Stretches are halved where more different ones than this share a landmark.
MOST_STRETCHES = 200


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and the rank of each; the last symbol must occur once."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        second = np.zeros(n, np.int64)
        second[: n - width] = rank[width:] + 1
        both = rank * (n + 1) + second
        order = np.argsort(both, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(both[order]) != 0)]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order, rank
        width *= 2


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.repeat(start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())


def short_prefixes(symbols: np.ndarray, order: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """For every place in the suffix order, whether the suffix shares fewer than ``length`` symbols with the one before.

    Suffixes that agree in l symbols form intervals.  Two neighbours with the same
    preceding symbol part in step l + 1 if a border of step l lies between them, so
    each step needs only the intervals just split, and of those all but the largest
    part.  That bounds the work by n log n.
    """
    n = len(symbols)
    before = symbols[order - 1]
    extended = rank[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    last, following = np.full(n, -1), np.full(n, -1)
    last[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    parted = np.zeros(n, bool)
    first = symbols[order]
    borders = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    parted[borders] = True
    borders = borders[1:]
    interval = np.zeros(n, np.int64)
    start, end, used = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64), 1
    end[0] = n
    for _ in range(length - 1):
        if not len(borders):
            break
        old = interval[borders]
        head = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        part_start = np.insert(borders, head, start[old[head]])
        part_of = np.insert(old, head, old[head])
        group = np.flatnonzero(np.r_[True, part_of[1:] != part_of[:-1]])
        part_end = np.r_[part_start[1:], 0]
        part_end[np.r_[group[1:] - 1, len(part_end) - 1]] = end[part_of[group]]
        size = part_end - part_start
        number = np.repeat(np.arange(len(group)), np.diff(np.r_[group, len(size)]))
        largest = np.lexsort((-size, number))[group]
        start[part_of[largest]], end[part_of[largest]] = part_start[largest], part_end[largest]
        rest = np.ones(len(size), bool)
        rest[largest] = False
        ids = used + np.arange(rest.sum())
        start[ids], end[ids], used = part_start[rest], part_end[rest], used + len(ids)
        rows = _ranges(part_start[rest], part_end[rest])
        interval[rows] = np.repeat(ids, size[rest])
        back, on = last[rows], following[rows]
        cut = np.concatenate([extended[rows[(back >= 0) & (interval[back] != interval[rows])]], extended[on[(on >= 0) & (interval[on] != interval[rows])]]])
        borders = np.unique(cut[~parted[cut]])
        parted[borders] = True
    return parted


def repeated_strings(texts: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` symbols at each start occurs at another start of any text."""
    sizes = np.array([len(t) for t in texts])
    at = np.r_[0, np.cumsum(sizes + 1)]
    symbols = np.zeros(at[-1], np.int64)
    for t, a in zip(texts, at.tolist()):
        symbols[a : a + len(t)] = t
    symbols += len(texts)
    symbols[at[1:] - 1] = np.arange(len(texts))  # every text ends in a symbol of its own
    order, rank = suffix_order(symbols)
    alike = ~short_prefixes(symbols, order, rank, length)
    repeated = np.zeros(len(symbols), bool)
    repeated[order] = alike | np.r_[alike[1:], False]
    return [repeated[a : a + max(n - length + 1, 0)] for a, n in zip(at.tolist(), sizes.tolist())]


def _landmarks(keys: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` keys, the place of the smallest; of equal ones, the first."""
    place = np.uint64((1 << 26) - 1)
    low, span = (keys & ~place) | np.arange(len(keys)).astype(np.uint64), 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    return (low & place).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], length: int, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """For every landmark of a text: the first start of its strings, how many more there are, where it stands after that start, and two hashes.

    Long texts are hashed in slices, and a stretch that crosses their border becomes two.
    """
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        ids = batch.column(0).to_numpy()
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for row in np.flatnonzero(np.diff(offsets) >= length):
            for begin in range(0, offsets[row + 1] - offsets[row] - length + 1, slice_bytes):
                text = data[offsets[row] + begin : min(offsets[row] + begin + slice_bytes + length - 1, offsets[row + 1])]
                sums, runs = prefix_hash(text), np.arange(len(text) - K + 1)
                keys = range_hash(sums, runs, runs + K)
                landmark = _landmarks(keys, length - K + 1)
                first = np.flatnonzero(np.r_[True, landmark[1:] != landmark[:-1]])
                more = np.r_[first[1:], len(landmark)] - first - 1
                whole = range_hash(sums, first, first + more + length)
                for column, values in zip(columns, (np.full(len(first), ids[row]), first + begin, more, landmark[first] - first, keys[landmark[first]].view(np.int64), whole.view(np.int64))):
                    column.append(values)
        arrays = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["id", "start", "more", "offset", "landmark", "whole"])


def _cut_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text; ``at`` is the place of the landmark in them."""
    names = ["landmark", "whole", "n", "kinds", "at", "body"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            raw = text.as_py().encode("utf-8", "replace")
            rows += [(w["landmark"], w["whole"], w["n"], w["kinds"], w["offset"], raw[w["start"] : w["start"] + w["more"] + length]) for w in wanted.as_py()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(names), types)], names)


def _halves(stretches: DataFrame, length: int) -> DataFrame:
    """Each stretch cut in two: strings with ``low`` to ``high`` bytes before the landmark are split at the middle.

    ``shared`` is the hash of the bytes that all strings of the half have in common
    with equal strings elsewhere, ``part`` that of the whole half.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    both = F.explode(F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))).alias("half")
    least = F.greatest(F.col("half.low"), F.col("at") - F.octet_length("body") + length)
    most = F.least(F.col("half.high"), F.col("at"))
    cut = stretches.select("*", both).withColumns({"least": least, "most": most}).where("least <= most")
    cut = cut.select(
        "landmark", "whole", "n", (F.col("shift") + F.col("at") - F.col("most")).alias("shift"), F.col("most").alias("at"), "half.low", "half.high",
        F.substring("body", F.col("at") - F.col("most") + 1, F.col("most") - F.col("least") + length).alias("body"),
    )
    shared = F.substring("body", F.col("at") - F.col("low") + 1, F.col("low") - F.col("high") + length)
    return cut.withColumns({"shared": F.xxhash64(shared), "part": F.xxhash64("body")})


def _thin_out(crowded: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Halve stretches until few different ones share a group: (those left to compare, spans of those with an equal)."""
    few, equal = [], []
    group = ["landmark", "low", "shared"]
    state = crowded.withColumns({"low": F.lit(0), "high": F.lit(length - K), "shift": F.lit(0)})
    while not state.isEmpty():
        halves = stored(_halves(state, length), "stretch-halves")
        kinds = halves.groupBy(*group, "high", "at", "part").agg(F.sum("n").alias("n"), F.min(F.struct("whole", "shift", "body")).alias("one"))
        groups = kinds.groupBy(*group).agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.sum("n").alias("uses")).where("uses > 1").drop("uses")
        kinds = stored(kinds.join(groups, group), "stretch-half-kinds")
        several = kinds.where("n > 1").select(*group, "at", "part")
        span = F.struct(F.col("shift").alias("a"), (F.col("shift") + F.octet_length("body")).alias("b"))
        equal.append(halves.where("n = 1").join(several, [*group, "at", "part"]).select("landmark", "whole", F.array(span).alias("spans")))
        left = kinds.where("kinds > 1 and fewest = 1").select(*group, "high", "at", "n", "kinds", "one.*")
        few.append(left.where(F.col("kinds") <= MOST_STRETCHES))
        state = left.where(F.col("kinds") > MOST_STRETCHES)
    return few, equal


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The bytes covered by strings at ``starts``, as ranges."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, gap + 1]].tolist(), (starts[np.r_[gap, len(starts) - 1]] + length).tolist()))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            raw, kept, removed, runs, end = (text.as_py() or "").encode("utf-8", "replace"), [], 0, 0, 0
            last = -1
            for span in sorted((s["a"], s["b"]) for s in spans.as_py() or []):
                if span[0] > last:
                    kept.append(raw[end : span[0]])
                    runs += 1
                removed += max(0, span[1] - max(span[0], end))
                end = last = max(end, span[1])
            kept.append(raw[end:])
            out.append((doc, len(raw), removed, runs, b"".join(kept)))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame, length: int = 400, slice_bytes: int = 4 << 20) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus is removed, all copies included.  ``kept`` holds the
    remaining bytes and ``n_spans`` counts the removed runs.  Strings never reach
    across documents.  A null text counts as empty; each row is a document.
    Texts are hashed in slices of ``slice_bytes`` (at most 64 MiB).
    """
    if length <= K:
        raise ValueError(f"length must be more than {K} bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(docs.mapInArrow(lambda b: _stretches(b, length, slice_bytes), "id long, start int, more int, offset int, landmark long, whole long"), "stretches")
    kinds = found.groupBy("landmark", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "more", "offset")).alias("at"))
    landmarks = kinds.groupBy("landmark").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), F.sum("n").alias("uses")).where("uses > 1").drop("uses")
    kinds = stored(kinds.join(landmarks, "landmark"), "stretch-kinds")

    whole = kinds.where("n > 1").select("landmark", "whole", F.array(F.struct(F.lit(0).alias("a"), (F.col("at.more") + length).alias("b"))).alias("spans"))
    open_kinds = kinds.where("kinds > 1 and fewest = 1")
    wanted = open_kinds.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("landmark", "whole", "n", "kinds", "at.start", "at.more", "at.offset")).alias("wanted"))
    pieces = stored(
        docs.join(wanted, docs["doc_id"] == wanted["id"]).select("text", "wanted").mapInArrow(lambda b: _cut_out(b, length), "landmark long, whole long, n long, kinds long, at int, body binary"),
        "stretch-bytes",
    )
    few, equal = _thin_out(pieces.where(F.col("kinds") > MOST_STRETCHES), length)
    few.append(pieces.where(F.col("kinds") <= MOST_STRETCHES).withColumns({"shift": F.lit(0), "low": F.lit(0), "high": F.lit(length - K), "shared": F.lit(0).cast("long")}))
    # The bytes that a group shares need no comparing, so only those before and after them are kept.
    width, begin = F.col("high") - F.col("low"), F.col("at") - F.col("low")
    before, after = F.substring("body", F.lit(1), begin), F.substring("body", begin + length - width + 1, F.octet_length("body"))
    columns = ["landmark", "whole", "n", "shift", width.alias("width"), before.alias("before"), after.alias("after"), F.xxhash64("landmark", "low", "shared").alias("group")]
    single = reduce(DataFrame.unionByName, [f.select(*columns) for f in few])
    bins = 1 + (single.agg(F.sum(F.octet_length("before") + F.octet_length("after"))).first()[0] or 0) // BIN_BYTES

    def compare(table: pa.Table) -> pa.Table:
        # One symbol stands for the bytes that all stretches of a group share.
        symbol = 256 + np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        sides = [[np.frombuffer(b.as_buffer(), np.uint8).astype(np.int64) for b in table[side]] for side in ("before", "after")]
        repeated = repeated_strings([np.concatenate([b, [own], a]) for b, own, a in zip(sides[0], symbol, sides[1])], table["width"][0].as_py() + 1)
        spans = [[{"a": a, "b": b} for a, b in _spans(np.flatnonzero(r) + shift, length)] for r, shift in zip(repeated, table["shift"].to_pylist())]
        found = pa.table({"landmark": table["landmark"], "whole": table["whole"], "spans": pa.array(spans, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))})
        return found.filter(pc.equal(table["n"], 1))  # the others are covered as a whole

    compared = single.groupBy("width", F.pmod("group", F.lit(bins)).alias("bin")).applyInArrow(compare, "landmark long, whole long, spans array<struct<a:int,b:int>>")
    partly = reduce(DataFrame.unionByName, [compared, *equal])
    covered = found.join(whole.unionByName(partly).where(F.size("spans") > 0), ["landmark", "whole"])
    spans = covered.select("id", F.explode("spans").alias("s"), "start").groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("s.a")).alias("a"), (F.col("start") + F.col("s.b")).alias("b"))).alias("spans"))
    return docs.join(spans, docs["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans").mapInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to repeated strings of 400 bytes, and the digest of what is left."""
    return drop_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
