"""Session helpers: building a local session and finding the shared work folder.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; only a local-mode session without it gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clickrank") -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, models and checkpoints written by jobs.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a new temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    path = tempfile.mkdtemp(prefix="clickrank-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder."""
    return "/".join([work_dir(spark), *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path below the work folder for one run of a job."""
    return job_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps do not compute it again."""
    path = run_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short key that changes when any input path, its size or its modification time changes."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        status = fs.getFileStatus(hp)
        summary = fs.getContentSummary(hp)
        parts.append(f"{hp.toUri()}|{summary.getLength()}|{status.getModificationTime()}")
    return hashlib.md5("\n".join(parts).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hp))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully committed (Spark writes ``_SUCCESS`` last)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")
