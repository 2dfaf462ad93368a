"""The scheduled day: raw feed files to the enriched quotes of one business date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.operators import tracker
from tickframe.plans.analytics import enrich_quotes_for_date, publish_analytics
from tickframe.plans.loads import QUOTE_TABLE, STAGING_TABLE, TRADE_TABLE, ingest, publish_end_of_day
from tickframe.plans.tracking import today
from tickframe.schema import ANALYTICAL_SCHEMA, QUOTE_SCHEMA, TRADE_SCHEMA
from tickframe.sources.feeds import read_feed_files
from tickframe.sources.tables import read_partitioned
from tickframe.sources.workspace import scratch_tables


def run_day(spark: SparkSession, feed_root: str, out_root: str, day: dt.date | None = None,
            run_date: dt.date | None = None) -> DataFrame:
    """Ingest all feed files, publish trades and quotes, and enrich the quotes of ``day``.

    Everything is written under ``out_root``: staging, the daily trade and
    quote tables, the analytical table (of which only ``day`` is replaced) and
    the job log.  ``day`` defaults to the day before ``run_date`` (today by
    default).  Enrichment reads the published tables and starts only after
    ingestion succeeded.  Returns the enriched quotes of ``day``; while
    either job of the run date is marked running, nothing happens and no rows
    are returned.
    """
    run_date = run_date or today()
    day = day or run_date - dt.timedelta(days=1)
    log = f"{out_root}/job_status"
    jobs = [tracker.job_id(job, run_date) for job in (tracker.INGESTION_JOB, tracker.ANALYTICS_JOB)]
    if tracker.RUNNING in tracker.status_of(tracker.read_log(spark, log), jobs).values():
        return spark.createDataFrame([], ANALYTICAL_SCHEMA)
    with tracker.tracked(spark, log, tracker.INGESTION_JOB, run_date):
        csv, json = (read_feed_files(spark, feed_root, kind, numbered=False) for kind in ("csv", "json"))
        publish_end_of_day(spark, ingest(spark, csv, json, f"{out_root}/{STAGING_TABLE}"), out_root)
    with tracker.tracked(spark, log, tracker.ANALYTICS_JOB, run_date), scratch_tables(spark, "run-day") as keep:
        trades = read_partitioned(spark, f"{out_root}/{TRADE_TABLE}", TRADE_SCHEMA)
        quotes = read_partitioned(spark, f"{out_root}/{QUOTE_TABLE}", QUOTE_SCHEMA)
        published = publish_analytics(spark, enrich_quotes_for_date(trades, quotes, day, keep), out_root, [day])
    return published.where(F.col("trade_dt") == F.lit(day))
