"""Reading inputs and handing intermediate tables from one job to the next."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.sources.tables import read_table
from tickframe.sources.versions import file_system
from tickframe.sources.workspace import run_folder

#: Largest Arrow batch handed to a Python worker, so that long texts cannot fill its memory.
BATCH_BYTES, BATCH_ROWS = 4 << 20, 500
ROW_ID = "_row_id"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The folders that ``saved`` writes within the block, in order."""
    folders: list[str] = []
    token = _recorded.set(folders)
    try:
        yield folders
    finally:
        _recorded.reset(token)


def remove_tables(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that the same run wrote with ``saved`` and has no more use for."""
    for folder in folders:
        path, fs = file_system(spark, folder)
        fs.delete(path, True)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation of what went
    before), and the files give Spark the table's true size, so that it
    broadcasts the table only when it is small.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    if (recorded := _recorded.get()) is not None:
        recorded.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """``saved(make(), job)``; what ``make`` saved on the way is removed."""
    with recorded_tables() as tables:
        result = saved(make(), job)
    remove_tables(result.sparkSession, tables[:-1])
    if (recorded := _recorded.get()) is not None:
        recorded.append(tables[-1])
    return result


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``ROW_ID`` for every row, stored so that it stays the same however often it is read.

    A ``doc_id`` can be missing or repeated, so decisions about single rows are joined by this number.
    """
    return saved(docs.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session did.

    Workers on other machines look there too, and otherwise use what was
    installed or shipped with ``--py-files``.
    """
    env, here = spark.sparkContext.environment, str(Path(__file__).resolve().parents[2])
    known = env.get("PYTHONPATH", "").split(os.pathsep)
    if here not in known:
        env["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, here]))


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes as well as rows."""
    share_package(df.sparkSession)
    conf = df.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(work, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
