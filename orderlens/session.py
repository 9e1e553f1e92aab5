"""Spark session settings and the shared work folder.

On a cluster the session comes from the platform; ``apply_recommended_conf``
sets the runtime options the jobs are designed around.  ``local_session`` is
for tests and single-machine runs.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Runtime options the plans rely on (all can be changed per session).
RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small partitions, turn joins whose measured
    # side is small into broadcasts, and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Times are read and bucketed as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the few pandas steps.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "orderlens",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for tests and small runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or cut lineage keep their files
    under it.  It is set by the platform (or by a test) beforehand; a session
    without it falls back to a folder in its SQL warehouse directory.
    """
    sc = spark.sparkContext
    root = (
        sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    if not root:
        # The warehouse folder is the cluster's shared location for tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
        root = f"{warehouse.rstrip('/')}/_orderlens_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD/Dataset checkpoints at ``spark.checkpoint.dir`` and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet.

    Any other failure to read is raised, so that lost access never looks like an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        # The second condition: a folder that holds only what a broken-off first write left.
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` from a new Parquet folder in the shared work folder, for results that are read several times.

    Unlike a checkpoint it is compressed, and each reader takes only the columns it needs.
    """
    path = f"{checkpoint_root(df.sparkSession)}/orderlens/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def oldest_file(spark: SparkSession, path: str) -> str:
    """Name, time and size of the oldest file of a stored table; files added to the table leave it as it is."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    first = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    return str(first and tuple(first))


def job_folder(spark: SparkSession, job: str, source: str, streamed: str | None = None) -> str:
    """A stable folder for one job over one source: a rerun resumes or replaces it.

    For a job that reads the table ``streamed`` as a stream, the folder is
    another one once that table was replaced, so that its new rows do not pass
    for rows read before.
    """
    name = source.rstrip("/")
    if streamed:
        name += oldest_file(spark, f"{name}/{streamed}.parquet")
    tag = hashlib.sha1(name.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/orderlens/{job}/{tag}"
