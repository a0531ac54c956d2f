"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Each text becomes the set of its five-word shingles.  A SetSketch register
   keeps the smallest of the elements' exponential hashes on a logarithmic scale,
   so two sets agree in a register about as often as they share elements.
2. Equal sets are one node from here on.  Nodes that agree in a whole band of
   registers meet in a bucket, and each is tied to the bucket's first node.  What
   hangs together forms a neighbourhood: it holds every pair worth comparing, and
   no pairs are written out.
3. Inside a neighbourhood, sets are compared exactly unless the likelihood of their
   registers rules the pair out.  Neighbourhoods beyond a fixed size are cut into
   blocks, and every pair of blocks is a group of its own.
4. The confirmed links form the final components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.components import connected_components
from clickrank.llm.hashing import mix, shingle_sets
from clickrank.llm.tables import read_table, stored

#: Registers of a band, and the share of pairs exactly at the threshold that may miss every band.
ROWS, MISSED = 6, 1 / 80_000
#: The lowest threshold in percent; lower ones need more registers than a document should carry.
LEAST_PERCENT = 50
#: Spacing of the register scale, and the rate of the exponential hashes.
SCALE, RATE = 1.001, 20.0


def bands_for(percent: int) -> int:
    """How many bands keep the share of missed pairs at the threshold below :data:`MISSED`."""
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    return max(24, int(np.ceil(np.log(MISSED) / np.log1p(-min((percent / 100) ** ROWS, 0.999)))))


_SEEDS = mix(np.arange(1, ROWS * bands_for(LEAST_PERCENT) + 1, dtype=np.uint64)) | np.uint64(1)


def registers(elements: np.ndarray, bands: int = 24) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit element hashes; the sketch of a union is the maximum of the sketches."""
    seeds = _SEEDS[: bands * ROWS]
    low = np.full(len(seeds), ~np.uint64(0))
    for i in range(0, len(elements), 512):
        np.minimum(low, (elements[i : i + 512, None] * seeds).min(0), out=low)
    exponential = -np.log1p(-(low.astype(float) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def may_reach(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of ``one`` with each of ``others`` is at least ``similarity``.

    The joint likelihood of larger, smaller and equal registers has one maximum,
    so its slope at ``similarity`` tells the side.
    """
    more, less = (one > others).sum(1), (one < others).sum(1)
    equal = len(one) - more - less
    u = size / (size + sizes)
    v = 1 - u

    def log_likelihood(j: float) -> np.ndarray:
        chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)
        a, b = chance(u - v * j), chance(v - u * j)
        return more * np.log(a) + less * np.log(b) + equal * np.log(np.maximum(1 - a - b, 1e-12))

    possible = np.minimum(u / v, v / u) > similarity + 1e-4
    return possible & (log_likelihood(similarity + 1e-4) > log_likelihood(similarity))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all pairs with a similarity of at least ``percent`` would.

    Grows one component at a time: each member is compared with all sets that no
    component has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.r_[0, np.cumsum(sizes)]
    present = np.zeros(elements.max() + 1, bool)
    # Five standard errors of the estimate below the threshold.
    similarity = max(percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / sketches.shape[1]), 0.01)
    free, links = np.arange(len(sets)), []
    while len(free):
        waiting, free = [int(free[0])], free[1:]
        while waiting and len(free):
            one = waiting.pop()
            near = free[(100 * np.minimum(sizes[free], sizes[one]) >= percent * np.maximum(sizes[free], sizes[one]))]
            near = near[may_reach(sketches[one], sizes[one], sketches[near], sizes[near], similarity)]
            if not len(near):
                continue
            present[elements[at[one] : at[one + 1]]] = True
            common = np.array([np.count_nonzero(present[elements[at[x] : at[x + 1]]]) for x in near])
            present[elements[at[one] : at[one + 1]]] = False
            near = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
            links += [(one, int(x)) for x in near]
            waiting += near.tolist()
            free = np.setdiff1d(free, near, assume_unique=True)
    return links


def _sketched(batches: Iterator[pa.RecordBatch], width: int, n_bands: int) -> Iterator[pa.RecordBatch]:
    import hashlib

    factors = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        n, key, bands = [], [], []
        for elements in shingle_sets(batch.column(1), width):
            n.append(len(elements))
            key.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if len(elements) else None)
            bands.append(mix((registers(elements, n_bands).reshape(n_bands, ROWS).astype(np.uint64) * factors).sum(1)).view(np.int64) if len(elements) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])


def group_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, block_shingles: int = 500_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable over
    links.  Texts with fewer than ``width`` words have one shingle, their whole
    word sequence.  Null texts and texts without words have none and stay alone.
    A pair exactly at the threshold shares no band, and so is missed, with a
    probability of at most 1 in 80,000; lower thresholds take more bands for that.
    """
    n_bands = bands_for(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(docs.mapInArrow(lambda b: _sketched(b, width, n_bands), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    nodes = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    firsts = sketched.join(nodes, "set_key").where("doc_id = node").select("node", "n_shingles", F.posexplode("bands").alias("band", "value"))
    heads = firsts.groupBy("band", "value").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = firsts.join(heads, ["band", "value"]).where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    near = connected_components(ties, "neighbourhoods")

    sizes = near.join(sketched.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = near.join(sizes, "component").select("node", "component", F.ceil(F.col("total") / block_shingles).alias("blocks"))
    texts = docs.join(members, docs["doc_id"] == members["node"]).select("node", "component", "blocks", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(3), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets], ["node", "component", "blocks", "shingles"])

    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    sets = texts.mapInArrow(cut, "node long, component long, blocks long, shingles binary").select("node", "component", "shingles", block.alias("own"), other)
    grouped = sets.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).groupBy("component", "i", "j")

    def confirm(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        links = linked([np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]], percent) if len(ids) > 1 else []
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[y] for _, y in links], pa.int64())})

    final = connected_components(grouped.applyInArrow(confirm, "a long, b long"), "near-duplicates")
    named = nodes.join(final, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the document with the smallest id is kept."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group (the smallest id), columns unchanged."""
    gone = group_near_duplicates(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
