"""Ingestion and end-of-day jobs: feed lines to staging, staging to daily tables."""

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickframe.operators import tracker
from tickframe.operators.decode import as_staged, decode_csv, decode_json
from tickframe.operators.dedup import QUOTE_VERSION_ORDER, TRADE_VERSION_ORDER, latest_quotes, latest_trades
from tickframe.operators.market import quotes_of, trades_of
from tickframe.operators.merge import changed_dates, merge_versions
from tickframe.plans.analytics import enrich_corrected, publish_analytics
from tickframe.plans.feeds import csv_lines, json_lines
from tickframe.plans.tracking import status_writes, today
from tickframe.schema import (INGESTED_SCHEMA, PUBLISHED_COLUMNS, QUOTE_SCHEMA, STAGED_SCHEMA,
                              TRADE_SCHEMA)
from tickframe.sources.sinks import write_by_date, write_staged
from tickframe.sources.tables import read_partitioned, read_table
from tickframe.sources.workspace import run_folder, scratch_tables

TRADE_TABLE, QUOTE_TABLE, STAGING_TABLE = "trade", "quote", "staging"
LEDGER_SCHEMA = StructType([StructField("file_path", StringType()), StructField("run", StringType())])


# ---------------------------------------------------------------- ingestion

def staged_rows(csv: DataFrame, json: DataFrame) -> DataFrame:
    """One staging row per feed line of both feeds (UNION ALL, repeats kept)."""
    return as_staged(decode_csv(csv), "csv").unionByName(as_staged(decode_json(json), "json"))


def ingest(spark: SparkSession, csv: DataFrame, json: DataFrame, staging_path: str) -> DataFrame:
    """Decode both feeds and replace the staging table; returns the staged rows."""
    write_staged(staged_rows(csv, json), staging_path)
    return read_partitioned(spark, staging_path, INGESTED_SCHEMA)


def ingest_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every CSV and JSON feed line decoded into staging under ``out_root``, bad lines routed to B."""
    folder = out_root or run_folder(spark, "ingest_feeds")
    return ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{folder}/{STAGING_TABLE}")


def ingest_new_files(spark: SparkSession, csv: DataFrame, json: DataFrame, staging_path: str,
                     ledger_path: str, run_id: str) -> DataFrame:
    """Ingest only feed files the ledger does not list yet, then list them.

    The staged rows of this run go to ``staging_path/run=<run_id>``; the
    ledger (file_path, run) is written after them, and readers take only runs
    the ledger names (see ``read_incremental_staging``).  A run that stops in
    between leaves rows no reader sees; its files are picked up again, and a
    retry under the same id replaces those rows.  A run that the ledger lists
    already is complete, so repeating it changes nothing.
    """
    ledger = read_partitioned(spark, ledger_path, LEDGER_SCHEMA)
    run_path = f"{staging_path}/run={run_id}"
    if ledger.where(F.col("run") == run_id).limit(1).count():
        return read_partitioned(spark, run_path, INGESTED_SCHEMA)
    done = ledger.select("file_path").distinct()
    new_csv = csv.join(done, "file_path", "left_anti")
    new_json = json.join(done, "file_path", "left_anti")
    rows = staged_rows(new_csv, new_json)
    write_staged(rows, run_path)
    files = new_csv.select("file_path").unionByName(new_json.select("file_path")).distinct()
    files.withColumn("run", F.lit(run_id)).write.mode("append").parquet(ledger_path)
    return read_partitioned(spark, run_path, INGESTED_SCHEMA)


def read_incremental_staging(spark: SparkSession, staging_path: str, ledger_path: str) -> DataFrame:
    """Staged rows of every run the ledger records as complete."""
    schema = StructType(list(INGESTED_SCHEMA.fields) + [StructField("run", StringType())])
    runs = read_partitioned(spark, ledger_path, LEDGER_SCHEMA).select("run").distinct()
    rows = read_partitioned(spark, staging_path, schema)
    return rows.join(runs, "run", "left_semi").drop("run")


def incremental_feed_ingest(spark: SparkSession, root: str, ingested: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows of the feed files not in ``ingested`` (none by default)."""
    folder = run_folder(spark, "incremental_feed_ingest")
    ledger_path = f"{folder}/ledger"
    if ingested:
        spark.createDataFrame([(p, "given") for p in ingested], LEDGER_SCHEMA) \
            .write.mode("append").parquet(ledger_path)
    return ingest_new_files(spark, csv_lines(spark, root), json_lines(spark, root),
                            f"{folder}/{STAGING_TABLE}", ledger_path, "r1")


# ------------------------------------------------------------- end of day

def corrected_trades(staged: DataFrame) -> DataFrame:
    """The latest version of each staged trade, as the seven trade columns."""
    return latest_trades(trades_of(staged))


def corrected_quotes(staged: DataFrame) -> DataFrame:
    """The latest version of each staged quote, as the ten quote columns."""
    return latest_quotes(quotes_of(staged))


def published(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trades and quotes as one table of published events tagged by ``rec_type``."""
    t = trades.withColumn("rec_type", F.lit("T"))
    q = quotes.withColumn("rec_type", F.lit("Q"))
    return t.unionByName(q, allowMissingColumns=True).select(*PUBLISHED_COLUMNS)


def publish_end_of_day(spark: SparkSession, staged: DataFrame, out_root: str, dates: Iterable[dt.date | None] = ()) -> DataFrame:
    """Publish corrected trade and quote tables by date; returns them read back.

    ``dates`` are replaced in both tables, also where they have no rows.
    """
    trade_path, quote_path = f"{out_root}/{TRADE_TABLE}", f"{out_root}/{QUOTE_TABLE}"
    write_by_date(corrected_trades(staged), trade_path, dates=dates)
    write_by_date(corrected_quotes(staged), quote_path, dates=dates)
    return published(read_partitioned(spark, trade_path, TRADE_SCHEMA),
                     read_partitioned(spark, quote_path, QUOTE_SCHEMA))


def _staged_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_events", STAGED_SCHEMA)


def end_of_day_trade_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Latest version of every staged trade, published as the daily trade table."""
    path = f"{out_root or run_folder(spark, 'end_of_day_trade_load')}/{TRADE_TABLE}"
    staged = _staged_events(spark, root).where(F.col("partition") == "T")
    write_by_date(corrected_trades(staged), path)
    return read_partitioned(spark, path, TRADE_SCHEMA)


def end_of_day_quote_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Latest version of every staged quote, published as the daily quote table."""
    path = f"{out_root or run_folder(spark, 'end_of_day_quote_load')}/{QUOTE_TABLE}"
    staged = _staged_events(spark, root).where(F.col("partition") == "Q")
    write_by_date(corrected_quotes(staged), path)
    return read_partitioned(spark, path, QUOTE_SCHEMA)


def resume_end_of_day(spark: SparkSession, staged: DataFrame, out_root: str) -> DataFrame:
    """Finish an end-of-day load that stopped part way through publishing.

    Each date present in staging is replaced as a whole in both tables, also
    where it has only trades or only quotes, so partial or duplicated files of
    a stopped run vanish; dates absent from staging stay as they are.  Running
    it again changes nothing.
    """
    # One row per business date.
    dates = staged.where(F.col("partition").isin("T", "Q")).select("trade_dt").distinct().collect()
    return publish_end_of_day(spark, staged, out_root, [r["trade_dt"] for r in dates])


def resume_end_of_day_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish all staged dates under ``out_root``, over whatever a stopped run left there."""
    return resume_end_of_day(spark, _staged_events(spark, root), out_root or run_folder(spark, "resume_end_of_day_load"))


# ------------------------------------------------------------ merges

def on_dates(days: Iterable[dt.date | None]) -> Column:
    """Rows of the given business dates; None among them selects rows without a date."""
    days = list(days)
    known = F.col("trade_dt").isin([F.lit(d) for d in days if d is not None])
    return F.coalesce(known, F.lit(False)) | (F.col("trade_dt").isNull() & F.lit(None in days))


def merged_batch(table: DataFrame, source: DataFrame, schema: StructType, order: list[str],
                 keep: Callable[[DataFrame, str], DataFrame], name: str) -> tuple[DataFrame, list[dt.date | None]]:
    """The dates that ``source`` versions change in ``table``, and the merged rows of these dates.

    Only the source's dates are read.  The merged rows are kept as ``name``
    (see ``scratch_tables``), so the merge is worked out once for both.  They
    are arranged by date, ready to be published without another shuffle.
    """
    source = source.select(*schema.fieldNames())
    # At most one row per business date.
    days = [r["trade_dt"] for r in source.select("trade_dt").distinct().collect()]
    merged = keep(merge_versions(table.where(on_dates(days)), source, order).hint("rebalance", "trade_dt"), name)
    changed = [r["trade_dt"] for r in changed_dates(merged).collect()]
    return merged.where(on_dates(changed)).select(*schema.fieldNames()), changed


def publish_merge(spark: SparkSession, table_path: str, source: DataFrame, schema, order) -> DataFrame:
    """Upsert ``source`` versions into the date-partitioned table at ``table_path``.

    Only the source's dates are read and merged, and of those only the ones
    that receive a new or changed row are rewritten (a missing date counts as
    a date).  Returns the table with one row per event key; repeats in
    untouched dates stay in their files.
    """
    with scratch_tables(spark, "publish-merge") as keep:
        merged, _ = merged_batch(read_partitioned(spark, table_path, schema), source, schema, order, keep, "merged")
        write_by_date(merged, table_path, compact=False)
    table = read_partitioned(spark, table_path, schema)
    return merge_versions(table, table.where(F.lit(False)), order).select(*schema.fieldNames())


def start_published(spark: SparkSession, root: str, table_path: str, name: str, schema: StructType) -> None:
    """Fill the published table at ``table_path`` with the ticks ``name``, unless it has rows already."""
    if not read_partitioned(spark, table_path, schema).limit(1).count():
        write_by_date(read_table(spark, root, name, schema), table_path)


def _merge_staged(spark: SparkSession, root: str, table_path: str, kind: str, name: str, schema, versions, order) -> DataFrame:
    staged = _staged_events(spark, root).where(F.col("partition") == kind)
    start_published(spark, root, table_path, name, schema)
    return publish_merge(spark, table_path, versions(staged), schema, order)


def merge_corrections_into_trades(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Upsert staged trade versions into the published trades under ``out_root``.

    A table that does not exist there yet starts as ``trade_ticks``.
    """
    path = f"{out_root or run_folder(spark, 'merge_corrections_into_trades')}/{TRADE_TABLE}"
    return _merge_staged(spark, root, path, "T", "trade_ticks", TRADE_SCHEMA, trades_of, TRADE_VERSION_ORDER)


def merge_corrections_into_quotes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Upsert staged quote versions into the published quotes under ``out_root``.

    A table that does not exist there yet starts as ``quote_ticks``.
    """
    path = f"{out_root or run_folder(spark, 'merge_corrections_into_quotes')}/{QUOTE_TABLE}"
    return _merge_staged(spark, root, path, "Q", "quote_ticks", QUOTE_SCHEMA, quotes_of, QUOTE_VERSION_ORDER)


# ------------------------------------------------------------ tracked runs

def _empty_published(spark: SparkSession) -> DataFrame:
    t = spark.createDataFrame([], TRADE_SCHEMA)
    q = spark.createDataFrame([], QUOTE_SCHEMA)
    return published(t, q)


def ingestion_run(spark: SparkSession, root: str, run_date: dt.date | None = None,
                  out_root: str | None = None) -> DataFrame:
    """The scheduled ingestion: feeds to staging, staging to the daily tables, tracked.

    Does nothing and returns no rows while the run date's ``data_ingestion``
    is marked running.  Status writes go to ``<out_root>/job_status``; the
    guard reads them together with the tracker's existing writes.
    """
    run_date = run_date or today()
    out_root = out_root or run_folder(spark, "ingestion_run")
    log = f"{out_root}/job_status"
    writes = status_writes(spark, root).unionByName(tracker.read_log(spark, log))
    jid = tracker.job_id(tracker.INGESTION_JOB, run_date)
    if tracker.status_of(writes, [jid])[jid] == tracker.RUNNING:
        return _empty_published(spark)
    with tracker.tracked(spark, log, tracker.INGESTION_JOB, run_date):
        staged = ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{out_root}/{STAGING_TABLE}")
        result = publish_end_of_day(spark, staged, out_root)
    return result


def reporter_reload(spark: SparkSession, root: str, run_date: dt.date | None = None,
                    out_root: str | None = None) -> DataFrame:
    """Rebuild the daily tables from the existing staging table, tracked as ``analytical_etl``.

    Runs only when the run date's ingestion succeeded and analytics is not
    running; otherwise returns no rows and writes nothing.
    """
    run_date = run_date or today()
    out_root = out_root or run_folder(spark, "reporter_reload")
    log = f"{out_root}/job_status"
    writes = status_writes(spark, root).unionByName(tracker.read_log(spark, log))
    ing = tracker.job_id(tracker.INGESTION_JOB, run_date)
    ana = tracker.job_id(tracker.ANALYTICS_JOB, run_date)
    status = tracker.status_of(writes, [ing, ana])
    if status[ing] != tracker.SUCCESS or status[ana] == tracker.RUNNING:
        return _empty_published(spark)
    with tracker.tracked(spark, log, tracker.ANALYTICS_JOB, run_date):
        result = publish_end_of_day(spark, _staged_events(spark, root), out_root)
    return result


def feeds_to_analytics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Raw feed lines to the analytical table in one job, all tables under ``out_root``.

    Decode and quarantine into staging, publish corrected trade and quote
    tables, then enrich every quote of every date from the published tables.
    Each step reads what the previous one wrote, so lineage stays short and
    a lost executor only repeats the current step.
    """
    folder = out_root or run_folder(spark, "feeds_to_analytics")
    staged = ingest(spark, csv_lines(spark, root), json_lines(spark, root), f"{folder}/{STAGING_TABLE}")
    publish_end_of_day(spark, staged, folder)
    trades = read_partitioned(spark, f"{folder}/{TRADE_TABLE}", TRADE_SCHEMA)
    quotes = read_partitioned(spark, f"{folder}/{QUOTE_TABLE}", QUOTE_SCHEMA)
    with scratch_tables(spark, "feeds_to_analytics") as keep:
        return publish_analytics(spark, enrich_corrected(trades, quotes, keep), folder)
