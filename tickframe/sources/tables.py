"""Readers for the tables the jobs consume.

A table is addressed by a root folder (any Hadoop file-system URI) and a
name.  ``<root>/<name>.parquet`` may be a single Parquet file or a folder of
part files; a date-partitioned table is a folder with ``trade_dt=`` children.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.schema import QUOTE_SCHEMA, TRADE_SCHEMA
from tickframe.sources.versions import current, file_system, read_current


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks", TRADE_SCHEMA)


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_ticks", QUOTE_SCHEMA)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table from its root, as it is at this moment.

    Always reading the root keeps the partition columns, and the explicit
    schema lets an empty or absent table load as an empty DataFrame.  Filters
    on ``trade_dt`` then prune folders (``PartitionFilters`` in the plan).
    Of tables written in versions, only the current ones are read.
    """
    state = current(spark, path.rstrip("/"))[1]
    if state is not None:
        return read_current(spark, path.rstrip("/"), schema, state)
    jvm_path, fs = file_system(spark, path)
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
