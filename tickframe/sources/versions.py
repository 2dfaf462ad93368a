"""Partitioned tables whose partitions change in one step.

Every write puts its rows into folders of their own, ``<partition>/version=<id>``,
and then records in ``_current`` which versions make up each partition.
Readers follow the newest record, so a job that stops at any point leaves each
partition as it was, and a table that is being read can be replaced.  Folders
no record names any more stay until someone removes them (see ``unused``).

One job at a time may write to a table.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

RECORDS, VERSION, NO_VALUE = "_current", "version", "__HIVE_DEFAULT_PARTITION__"
#: Partition folder -> names of the version folders that hold its rows; an empty name stands for files directly in it.
State = dict[str, list[str]]


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, sorted."""
    jvm_path, fs = file_system(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(jvm_path) or [])


def current(spark: SparkSession, path: str) -> tuple[int, State | None]:
    """Number and content of the newest complete record of the table at ``path``; (0, None) without any."""
    records = _found(spark, f"{path}/{RECORDS}/*.json")
    for record in reversed(records):
        jvm_path, fs = file_system(spark, record)
        stream = fs.open(jvm_path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return int(records[-1][-13:-5]), json.loads(text)
        except ValueError:
            continue  # its writer stopped half way
    return (int(records[-1][-13:-5]) if records else 0), None


def _record(spark: SparkSession, path: str, number: int, state: State) -> None:
    jvm_path, fs = file_system(spark, f"{path}/{RECORDS}/{number:08d}.json")
    stream = fs.create(jvm_path, False)  # fails if another job wrote the same record
    try:
        stream.write(bytearray(json.dumps(state, sort_keys=True), "utf-8"))
    finally:
        stream.close()


def _files_without_version(spark: SparkSession, path: str, by: tuple[str, ...]) -> State:
    """The partitions of a table that was written without versions."""
    files = _found(spark, "/".join([path, *[f"{c}=*" for c in by], "*.parquet"]))
    return {"/".join(f.split("/")[-1 - len(by):-1]): [""] for f in files}


def folder_of(by: tuple[str, ...], values: tuple) -> str:
    """The folder of one partition, as Spark names it (for dates, numbers and missing values)."""
    return "/".join(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(by, values, strict=True))


def write_version(rows: DataFrame, path: str, by: tuple[str, ...], replaced: Iterable[tuple] = (),
                  append: bool = False) -> list[str]:
    """Write ``rows`` as the new content of their partitions, then switch to it.

    Partitions named in ``replaced`` are switched as well, so those without
    rows become empty.  With ``append`` the rows join what the partitions
    hold.  Returns the folders of the partitions that received rows.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    number, state = current(spark, path)
    if state is None:
        state = _files_without_version(spark, path, by)
    folder = f"{VERSION}={name}"
    rows.withColumn(VERSION, F.lit(name)).write.mode("append").partitionBy(*by, VERSION).parquet(path)
    written = ["/".join(f.split("/")[-1 - len(by):-1]) for f in _found(spark, "/".join([path, *[f"{c}=*" for c in by], folder]))]
    for values in replaced:
        state.pop(folder_of(by, values), None)
    for partition in written:
        state[partition] = [*(state.get(partition, []) if append else []), folder]
    _record(spark, path, number + 1, state)
    return written


def read_current(spark: SparkSession, path: str, schema, state: State) -> DataFrame:
    """The rows that ``state`` names."""
    reader = spark.read.schema(schema).option("basePath", path)
    folders = [f"{path}/{p}/{v}" for p, versions in state.items() for v in versions if v]
    files = [f"{path}/{p}/*.parquet" for p, versions in state.items() if "" in versions]
    out = [reader.parquet(*paths).select(*schema.fieldNames()) for paths in (folders, files) if paths]
    if not out:
        return spark.createDataFrame([], schema)
    return out[0] if len(out) == 1 else out[0].unionByName(out[1])


def unused(spark: SparkSession, path: str, by: tuple[str, ...] = ("trade_dt",)) -> list[str]:
    """Version folders of the table at ``path`` that its newest record does not name.

    They belong to replaced partitions or stopped jobs and can be removed once no query reads them any more.
    """
    state = current(spark, path)[1] or {}
    return [f for f in _found(spark, "/".join([path, *[f"{c}=*" for c in by], f"{VERSION}=*"]))
            if f.split("/")[-1] not in state.get("/".join(f.split("/")[-1 - len(by):-1]), [])]
