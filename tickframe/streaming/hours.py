"""Tables that streams maintain by business date and hour.

Ticks are only ever added: a batch appends its versions to the hours they
belong to, and readers keep the latest version of each event.  Results derived
from them are replaced hour by hour.  Both change in one step, so a stream that
stops half way through a batch leaves its tables as they were, and repeating
the batch adds nothing that readers see.
"""

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickframe.functions.timecols import epoch_seconds
from tickframe.sources.tables import read_partitioned
from tickframe.sources.versions import NO_VALUE, current, read_current, write_version

BY_HOUR = ("trade_dt", "hour")
#: A business date and a number of hours since 1970 (None: rows without a time).
Hour = tuple[dt.date | None, int | None]
NO_HOUR, LAST_HOUR = -(2 ** 31), 2 ** 31 - 1


def _with_hour(rows: DataFrame, time: str = "event_tm") -> DataFrame:
    """``rows`` with their hour, those of one hour brought together so that it gets few files."""
    return rows.withColumn("hour", F.floor(epoch_seconds(F.col(time)) / 3600).cast("int")).hint("rebalance", *BY_HOUR)


def _hours(folders: Iterable[str]) -> set[Hour]:
    """The hours that partition folders hold."""
    values = [[part.split("=", 1)[1] for part in folder.split("/")] for folder in folders]
    return {(None if day == NO_VALUE else dt.date.fromisoformat(day), None if hour == NO_VALUE else int(hour)) for day, hour in values}


def shifted(hours: set[Hour], by: int) -> set[Hour]:
    """The hours ``by`` later on the same dates."""
    return {(day, hour + by) for day, hour in hours if hour is not None}


def _within(hours: set[Hour]) -> Column:
    """Rows of the given hours, as a filter on folders."""
    found = F.lit(False)
    for day in {day for day, _ in hours}:
        known = [hour for d, hour in hours if d == day and hour is not None]
        inside = F.coalesce(F.col("hour").isin(known), F.lit(False)) | (F.col("hour").isNull() & F.lit((day, None) in hours))
        found = found | (F.col("trade_dt").eqNullSafe(F.lit(day).cast("date")) & inside)
    return found


def hours_of(spark: SparkSession, path: str) -> set[Hour]:
    """All hours that the table at ``path`` holds."""
    return _hours(current(spark, path)[1] or {})


def add_versions(ticks: DataFrame, path: str) -> set[Hour]:
    """Append ``ticks`` to the table at ``path``; returns the hours they belong to."""
    return _hours(write_version(_with_hour(ticks), path, BY_HOUR, append=True))


def replace_hours(rows: DataFrame, path: str, hours: set[Hour], time: str = "event_tm") -> None:
    """Replace ``hours`` of a derived table with those of ``rows`` that lie in them."""
    write_version(_with_hour(rows, time).where(_within(hours)), path, BY_HOUR, hours)


def _hourly(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("hour", IntegerType())])


def read_versions(spark: SparkSession, path: str, schema: StructType, hours: set[Hour] | None = None) -> DataFrame:
    """All versions in the table at ``path``, or those of the given hours."""
    rows = read_partitioned(spark, path, _hourly(schema))
    return (rows if hours is None else rows.where(_within(hours))).select(*schema.fieldNames())


def compact_hours(spark: SparkSession, path: str, schema: StructType, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the hours that several batches added to, keeping the ``latest`` version of each event.

    Run it while no stream writes to the table.
    """
    pieces = {folder: versions for folder, versions in (current(spark, path)[1] or {}).items() if len(versions) > 1}
    if pieces:
        write_version(_with_hour(latest(read_current(spark, path, schema, pieces))), path, BY_HOUR)
