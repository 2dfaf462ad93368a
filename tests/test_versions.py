"""Tables whose partitions are replaced in one step, also when a job stops on the way."""

import datetime as dt
import os

import pytest

from tickframe.schema import JOB_STATUS_SCHEMA
from tickframe.sources import versions
from tickframe.sources.tables import read_partitioned
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

SCHEMA = StructType([StructField("trade_dt", DateType()), StructField("n", IntegerType())])
MON, TUE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def rows(spark, path):
    return [(r["trade_dt"], r["n"]) for r in read_partitioned(spark, path, SCHEMA).orderBy("n").collect()]


def table(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_appended_rows_join_their_date(spark, tmp_path):
    path = str(tmp_path / "t")
    for n in (1, 2):
        versions.write_version(table(spark, (MON, n)), path, ("trade_dt",), append=True)
    assert rows(spark, path) == [(MON, 1), (MON, 2)]


def test_absent_table_is_empty(spark, tmp_path):
    assert read_partitioned(spark, str(tmp_path / "none"), JOB_STATUS_SCHEMA).count() == 0
