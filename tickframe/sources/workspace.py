"""Where jobs keep what they write.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job
writes under it, so published tables, lineage cuts and streaming checkpoints
survive the loss of any executor.  Only a local session without that setting
gets a fresh private folder of its own.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Unset is an error on a cluster.  A local session gets a new folder once,
    which it also registers as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        folder = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_DIRS[key] = folder
    return _LOCAL_DIRS[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tickframe-runs/{job}/{uuid.uuid4().hex}"


def published_result(df: DataFrame, job: str) -> DataFrame:
    """Write the result of ``job`` to a run folder and read it back, so that it outlives the job's scratch tables."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives ``keep(df, name)``, which writes a table to the shared folder and reads it back.

    What several branches of a plan need is then worked out once, and a lost
    executor costs no recomputation of it.  The tables are removed at the end
    of the block, so results that build on them must be written before.
    """
    folder = run_folder(spark, f"{job}-scratch")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
