"""Streaming ingestion of session records.

Each session record is complete, so a micro-batch can be processed by the same
batch operators as the whole table.  ``foreachBatch`` writes every micro-batch
to its own folder ``epoch=<id>/attempt=<id>``; a reader takes one committed attempt
per epoch, so a batch replayed after a restart is never counted twice, and the
checkpoint guarantees no batch is lost.  Aggregates that span batches (running
sales counts) live in Spark's checkpointed state store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.context import job_path
from clickrank.operators import baselines as bl
from clickrank.operators import events as ev

EPOCH_PREFIX = "epoch="


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 32) -> DataFrame:
    """A streaming read of Parquet session files with an explicit schema.

    ``path`` is a folder that receives new files, or one file, which is watched
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hp) and fs.getFileStatus(hp).isFile():
        return reader.option("pathGlobFilter", hp.getName()).parquet(hp.getParent().toString())
    return reader.parquet(path)


def stream_dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(checkpoint, output) folders of a stream, keyed by its source's path, so a run after new files arrived reads only those."""
    base = job_path(spark, "streams", f"{name}-{hashlib.md5(source.encode()).hexdigest()[:16]}")
    return f"{base}/checkpoint", f"{base}/out"


def epoch_writer(out: str, build: Callable[[DataFrame], DataFrame], partition_by: str | None = None):
    """A foreachBatch function writing ``build(batch)`` to a fresh attempt folder of its epoch."""

    def write(batch: DataFrame, epoch: int) -> None:
        writer = build(batch).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{out}/{EPOCH_PREFIX}{epoch:012d}/attempt={uuid.uuid4().hex[:12]}")

    return write


def committed_epochs(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    """(epoch, path) with one committed attempt per epoch, in epoch order."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out}/{EPOCH_PREFIX}*/*/_SUCCESS")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for st in found:
        attempt = st.getPath().getParent()
        epoch = int(attempt.getParent().getName()[len(EPOCH_PREFIX):])
        path = attempt.toString()
        if epoch not in chosen or path < chosen[epoch]:
            chosen[epoch] = path
    return sorted(chosen.items())


def run_available(stream: DataFrame, checkpoint: str, write, mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_epochs(spark: SparkSession, out: str, schema) -> DataFrame:
    """The rows of all committed epochs below ``out``, whether or not they are partitioned further.

    Attempt folders without ``attempt=`` in their names, written by earlier versions, are read one by one.
    """
    paths = [p for _, p in committed_epochs(spark, out)]
    if not paths:
        return spark.createDataFrame([], schema)
    named = [p for p in paths if "/attempt=" in p]
    found = [spark.read.schema(schema).option("basePath", out).parquet(*named)] if named else []
    found += [spark.read.schema(schema).parquet(p) for p in paths if p not in named]
    return reduce(DataFrame.unionByName, [df.select(*schema.fieldNames()) for df in found])


def stream_top_sellers(spark: SparkSession, train_path: str, k: int = 10) -> DataFrame:
    """rank, item_id, n_buys: best sellers maintained from a stream of labelled sessions.

    Purchase counts are a streaming aggregation in the checkpointed state store;
    each batch writes the complete counts table, and the latest committed
    snapshot gives the top k.
    """
    checkpoint, out = stream_dirs(spark, "top_sellers", train_path)
    stream = read_stream(spark, train_path, schemas.TRAIN_SESSIONS)
    counts = stream.groupBy(F.col("item_bought").alias("item_id")).agg(F.count(F.lit(1)).alias("n_buys"))
    run_available(counts, checkpoint, epoch_writer(out, lambda b: b), mode="complete")
    epochs = committed_epochs(spark, out)
    schema = "item_id bigint, n_buys bigint"
    latest = spark.read.schema(schema).parquet(epochs[-1][1]) if epochs else spark.createDataFrame([], schema)
    top = latest.orderBy(F.desc("n_buys"), "item_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_buys"), "item_id")).cast("int").alias("rank"), "item_id", "n_buys")


def stream_session_events(spark: SparkSession, train_path: str, items: DataFrame) -> DataFrame:
    """The training event table built batch by batch from a stream of session records."""
    checkpoint, out = stream_dirs(spark, "session_events", train_path)
    stream = read_stream(spark, train_path, schemas.TRAIN_SESSIONS)

    def build(batch: DataFrame) -> DataFrame:
        return ev.prepared_events(batch, ev.session_language(batch, items), labelled=True)

    run_available(stream, checkpoint, epoch_writer(out, build, partition_by="lang_seq"))
    return read_epochs(spark, out, schemas.TRAIN_EVENTS)


def stream_session_recommendations(spark: SparkSession, test_path: str, train: DataFrame, k: int = 10) -> DataFrame:
    """seq, rank, item_id for each arriving test session: its padded most-viewed list or the top sellers."""
    checkpoint, out = stream_dirs(spark, "session_recommendations", test_path)
    sellers = bl.id_array(bl.top_sellers(train, k))
    stream = read_stream(spark, test_path, schemas.TEST_SESSIONS)

    def build(batch: DataFrame) -> DataFrame:
        lists = bl.most_viewed_lists(batch, k)
        return bl.to_long(bl.fill_lists(lists, batch, sellers))

    run_available(stream, checkpoint, epoch_writer(out, build))
    schema = schemas.StructType(
        [schemas.StructField("seq", schemas.LongType()), schemas.StructField("rank", schemas.IntegerType()), schemas.StructField("item_id", schemas.LongType())]
    )
    return read_epochs(spark, out, schema)
