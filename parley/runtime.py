"""Execution helpers: size-checked broadcasts and durable materialisation."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("parley")

# Largest side, in rows, that a join may ship whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; one job that stops
    reading once the bound is passed."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it holds at most
    ``max_rows`` rows; beyond that the join stays a shuffle join, which AQE
    may still turn into a broadcast once it has measured the real size.

    The check is one cheap job that stops reading once the bound is passed.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("side of %d+ rows kept as a shuffle join", n)
    return df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written
    there. Any other failure, such as a damaged file, is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    without one the job stops with an error, since executors would each write
    to a disk of their own. A local session that names none gets a private
    temporary folder for the rest of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parley-checkpoint-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession) -> str:
    """A new folder name under the shared checkpoint folder. What is written
    there is removed when the session's process ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/parley-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = target.getFileSystem(conf)
    files.mkdirs(target.getParent())
    files.deleteOnExit(target)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` exactly once and keep the rows in reliable storage.

    Model replies and decoded records are read by several outputs (mart,
    rejects, outcomes, counts); materialising them means every output sees the
    same rows and upstream work, a model call above all, never repeats. The
    rows are written as a Parquet table in a new folder under the session's
    checkpoint folder and read back: one job computes them (an RDD checkpoint
    would compute them a second time to write its files), a lost executor
    does not lose them, and later joins see their real size. The folder goes
    when the session's process ends.
    """
    spark = df.sparkSession
    path = run_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
