"""Trie of conversation openings: how many conversations share each, and what caching it would save.

A conversation is a sequence of turns.  The trie is built as in a van Emde Boas
layout.  Sequences are cut at half of the greatest depth and the cut prefixes are
named; the upper trie and the lower forests are then cut the same way, all of them
at once, until every prefix has a name.  Totals are grafted in the same order: a
lower forest adds up to its cut prefix first, and the upper trie then passes that sum
on, halving the distance each time.  So the number of steps is the logarithm
of the longest conversation, whatever its length, and no step gathers a
conversation or a subtree in one place.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.tables import stored

#: Turn numbers ranked together, so that a conversation with very many turns spreads over tasks.
TURNS_IN_BLOCK = 1024
#: Range of conversation ids whose list is joined into one text.
IDS_IN_BLOCK = 65_536


def numbered_turns(talk: DataFrame) -> DataFrame:
    """conv_id, at, role, text: the turns of each conversation with positions from 0.

    Order is by ``turn``, null first; equal turns go by role and text.  A null role
    or text counts as empty.  Rows without ``conv_id`` belong to no conversation
    and are left out.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURNS_IN_BLOCK), F.lit(-(1 << 62)))
    rows = talk.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), block.alias("_block"))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "_block").count().select("conv_id", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("conv_id", "_block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return rows.withColumn("_rank", rank).join(starts, ["conv_id", "_block"]).select("conv_id", (F.col("_start") + F.col("_rank") - 1).alias("at"), "role", "text")


def _named_prefixes(turns: DataFrame, conversations: DataFrame, levels: int) -> DataFrame:
    """conv_id, depth, a, b: a 128-bit name of each conversation's first ``depth`` turns, from the empty prefix on."""
    names = conversations.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in reversed(range(levels)):
        upper = turns.groupBy("conv_id", F.shiftright("at", level + 1).alias("at"), F.shiftright("at", level).alias("_half")).agg(F.bit_xor("a").alias("_a"), F.bit_xor("b").alias("_b"), F.count("*").alias("_n"))
        upper = upper.where((F.col("_half") % 2 == 0) & (F.col("_n") == 1 << level)).drop("_half", "_n")
        start = F.struct((F.col("at") * 2).alias("at"), "a", "b")
        cut = F.when(F.col("_a").isNotNull(), F.struct((F.col("at") * 2 + 1).alias("at"), F.col("a").bitwiseXOR(F.col("_a")).alias("a"), F.col("b").bitwiseXOR(F.col("_b")).alias("b")))
        both = names.join(upper, ["conv_id", "at"], "left").select("conv_id", F.explode_outer(F.array_compact(F.array(start, cut))).alias("_p"))
        names = both.select("conv_id", "_p.*")
    return names.withColumnRenamed("at", "depth")


def _grafted_totals(nodes: DataFrame, members: DataFrame, levels: int) -> DataFrame:
    """conv_id, depth, leaves, saved: sums over all nodes below each node that has some."""
    below = None
    for level in reversed(range(levels)):
        width = 1 << level
        cut = F.shiftleft(F.shiftright("depth", level), level)
        moved = nodes.where(F.shiftright("depth", level) % 2 == 1).select("conv_id", cut.alias("depth"), "leaves", "saved")
        if below is not None:
            halves = F.explode(F.array(F.col("depth"), F.col("depth") - width))
            moved = moved.unionByName(below.select("conv_id", halves.alias("depth"), "leaves", "saved"))
        at_cut = members.where(F.col("depth") % width == 0)
        below = moved.join(at_cut, ["conv_id", "depth"]).groupBy(F.col("first_conv").alias("conv_id"), "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parents = nodes.select("conv_id", "depth", "parent_conv_id")
    up = below.join(parents, ["conv_id", "depth"])
    return up.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _digests(batches):
    """SHA-256 of each node's texts, which follow each other in order; a node may go on over several batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
            if (conv, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "depth", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["conv_id", "depth", "ends_sha256"])


def _ended(ends: DataFrame) -> DataFrame:
    """conv_id, depth, ends_sha256: digest of the ascending ids in ``conv`` of the conversations that end at each node.

    Ids are sorted and joined in blocks, and the blocks are digested as a stream, so
    a node where a third of all conversations end takes no more memory than another.
    """
    block = F.floor(F.col("conv") / IDS_IN_BLOCK).alias("_block")
    texts = ends.groupBy("conv_id", "depth", block).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    return texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "_block").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(talk: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``talk`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, compared by role and text; the
    root has none.  Turns are ordered as :func:`numbered_turns` says.
    ``conversations`` (conv_id) may add conversations without any turn.  Repeated
    turns count as turns of their own, further columns are ignored, and no
    conversation at all gives no row.

    Returns the smallest member (``conv_id``), ``depth``, ``parent_conv_id`` (root:
    null), ``n_convs``, ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (bytes of last texts that need not be processed again, summed over
    the subtree) and ``ends_sha256`` over the ids of conversations that end here.
    """
    turns = numbered_turns(talk).select(
        "conv_id", "at", F.xxhash64("at", "role", "text").alias("a"), F.xxhash64(F.lit(1), "at", "role", "text").alias("b"), F.octet_length("text").cast("long").alias("bytes")
    )
    turns = stored(turns, "trie-turns")
    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    levels = int(turns.agg(F.coalesce(F.max("at") + 1, F.lit(1))).first()[0]).bit_length()
    names = stored(_named_prefixes(turns, everyone.distinct(), levels), "trie-names")

    found = names.groupBy("a", "b", "depth").agg(F.min("conv_id").alias("first_conv"), F.count("*").alias("n_convs"))
    members = stored(names.join(found, ["a", "b", "depth"]).select("conv_id", "depth", "first_conv", "n_convs"), "trie-members")
    own = members.where("conv_id = first_conv").select("conv_id", "depth", "n_convs")
    above = members.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("first_conv").alias("parent_conv_id"))
    last = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "bytes")
    nodes = own.join(above, ["conv_id", "depth"], "left").join(last, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))).cast("long").alias("saved"),
    )
    nodes = stored(nodes, "trie-nodes")

    totals = _grafted_totals(nodes, members.drop("n_convs"), levels).select("conv_id", "depth", F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
    lengths = members.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = members.join(lengths, ["conv_id", "depth"]).select(F.col("first_conv").alias("conv_id"), "depth", F.col("conv_id").alias("conv"))
    return nodes.join(totals, ["conv_id", "depth"], "left").join(_ended(ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
