"""Interleaving sources to target weights by proportionally fair scheduling.

Documents of a source form blocks.  With weight w, the source's k-th block
(from 0) may start at time k/w and must be done by (k+1)/w; every time slot takes
the block that is due first among those released.  At any moment each source is
then less than one block away from its exact share.

Release times and deadlines come from the exact weights.  One pass over all blocks
keeps only the state at the start of each period; the periods are then filled in
parallel, each from its own start, so no lag is lost between them.  Ranks come from
counts by hash bucket, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.tables import read_table

ROWS_IN_BUCKET = 5_000


def _source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def schedule(sources: DataFrame, period: int = 2048) -> DataFrame:
    """The slot of every block: (source_key, block, slot).

    ``sources`` has a row (source_key, weight, blocks) for each source, with positive
    weights.  While no source is used up, every slot is taken.  Later the slots of
    used-up sources stay empty unless a block is due.  ``period`` is the number of blocks
    planned in one piece; it grows with the number of sources.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("source_key").alias("key"), F.col("weight").cast("double").alias("weight"), F.col("blocks").cast("long").alias("blocks"))))
    listed = sources.agg(entries.alias("s")).where(F.size("s") > 0)
    listed = listed.select("s", F.aggregate("s", F.lit(0.0), lambda a, x: a + x["weight"]).alias("total"), F.aggregate("s", F.lit(0).cast("long"), lambda a, x: a + x["blocks"]).alias("all"), F.greatest(F.lit(period), F.size("s")).cast("long").alias("period"))
    let = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))

    def waiting(i: Column, done: Column) -> Column:
        """Release and deadline of a source's next block; null once it is used up."""
        source = F.get("s", i)
        start, end = done * F.col("total") / source["weight"], (done + 1) * F.col("total") / source["weight"]
        return F.when(done < source["blocks"], F.struct(F.ceil(end).alias("due"), i.alias("i"), F.floor(start).alias("release"), done.alias("done")))

    def take(state: Column, then: Callable[[Column, Column, Column], Column]) -> Column:
        """The state after one more block: the one that is due first among those released."""
        first = F.array_min(F.transform(state["next"], lambda x: x["release"]))
        return let(F.greatest(state["slot"], first), lambda slot: let(
            F.array_min(F.filter(state["next"], lambda x: x["release"] <= slot)),
            lambda due: then(slot, due, F.transform(state["next"], lambda x, j: F.when(j == due["i"], waiting(j, due["done"] + 1)).otherwise(x))),
        ))

    begin = F.struct(F.lit(0).cast("long").alias("slot"), F.transform("s", lambda _, i: waiting(i, F.lit(0).cast("long"))).alias("next"))
    step = lambda state, _: take(state, lambda slot, due, rest: F.struct((slot + 1).alias("slot"), rest.alias("next")))
    steps = lambda n: F.array_repeat(F.lit(0), n.cast("int"))
    starts = F.aggregate(
        steps(F.floor((F.col("all") - 1) / F.col("period"))), F.array(begin),
        lambda found, _: F.array_append(found, F.aggregate(steps(F.col("period")), F.element_at(found, -1), step)),
    )
    pieces = listed.where("all > 0").select("*", F.posexplode(starts).alias("piece", "start")).repartition(sources.sparkSession.sparkContext.defaultParallelism, "piece")
    planned = F.array().cast("array<struct<i:int,block:bigint,slot:bigint>>")
    fill = lambda state, _: take(state["state"], lambda slot, due, rest: F.struct(
        F.struct((slot + 1).alias("slot"), rest.alias("next")).alias("state"),
        F.array_append(state["slots"], F.struct(due["i"].alias("i"), due["done"].alias("block"), slot.alias("slot"))).alias("slots"),
    ))
    size = F.least(F.col("period"), F.col("all") - F.col("piece") * F.col("period"))
    filled = F.aggregate(steps(size), F.struct(F.col("start").alias("state"), planned.alias("slots")), fill, lambda state: state["slots"])
    return pieces.select("s", F.explode(filled).alias("x")).select(F.get("s", F.col("x.i"))["key"].alias("source_key"), "x.block", "x.slot")


def interleave(docs: DataFrame, weights: DataFrame, block: int = 16, period: int = 2048, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_position``: sorted by the latter they are the mixture.

    Within a source, documents follow a seeded hash of ``key``.  No document is
    dropped or repeated: once a source is used up its slots stay empty, and the
    others go on in their own rhythm.  Documents of sources without a positive
    weight have null places.  A null source is a source like any other.
    Existing columns of those two names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("mix_slot", "mix_position")]
    buckets = max(1, docs.count() // ROWS_IN_BUCKET)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 33)
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), _source_key(source).alias("_source"), order.alias("_order"), F.col(key).alias("_key"))
    placed = placed.withColumn("_bucket", F.shiftright(F.col("_order") * buckets, 31))
    counts = placed.groupBy("_source", "_bucket").count()
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    blocks = counts.groupBy(F.col("_source").alias("source_key")).agg(F.ceil(F.sum("count") / block).alias("blocks"))
    wanted = weights.where("weight > 0").groupBy(_source_key("source").alias("source_key")).agg(F.sum("weight").alias("weight"))
    slots = schedule(wanted.join(blocks, "source_key", "left").fillna(0, ["blocks"]), period)
    # A bucket takes the slots of its own blocks along, so its documents are dealt out only once.
    held = F.sequence(F.floor(F.col("_before") / block), F.floor((F.col("_before") + F.col("count") - 1) / block))
    places = starts.select("_source", "_bucket", "_before", F.explode(held).alias("block")).join(slots.withColumnRenamed("source_key", "_source"), ["_source", "block"])
    places = places.groupBy("_source", "_bucket", "_before").agg(F.array_sort(F.collect_list("slot")).alias("_slots"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "_key")
    ranked = placed.withColumn("_row_number", F.row_number().over(inside) - 1).join(places, ["_source", "_bucket"], "left")
    rank = F.col("_before") + F.col("_row_number")
    slot = F.get("_slots", (F.floor(rank / block) - F.floor(F.col("_before") / block)).cast("int"))
    return ranked.select("_row.*", slot.alias("mix_slot"), (slot * block + rank % block).alias("mix_position"))


def smoothed_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source") -> DataFrame:
    """Target weights that lift small sources: document counts to the power ``exponent``."""
    return docs.groupBy(F.col(source).alias("source")).count().select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return interleave(docs, smoothed_weights(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their places in the mixture."""
    return interleave(docs, smoothed_weights(docs))
