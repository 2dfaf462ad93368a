"""Raw feed files read back as line tables, and plan properties of the jobs."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tickframe.plans import analytics
from tickframe.sources.feeds import read_feed_files
from tickframe.sources.workspace import scratch_tables


def _write_files(root, table):
    t = pq.read_table(os.path.join(scale_dir("sf0.001"), f"{table}.parquet")).to_pylist()
    files = {}
    for r in t:
        files.setdefault(r["file_path"], []).append((r["line_no"], r["value"]))
    for path, lines in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(v for _, v in sorted(lines)) + "\n")
    return t


def test_feed_files_read_back_as_lines(spark, tmp_path):
    for kind in ("csv", "json"):
        table = _write_files(str(tmp_path), f"{kind}_feed_lines")
        got = read_feed_files(spark, str(tmp_path), kind)
        want = {(r["file_path"], r["line_no"]): r["value"] for r in table}
        have = {(r["file_path"], r["line_no"]): r["value"] for r in got.collect()}
        # Lines holding a line break inside the text cannot survive a text file.
        assert {k: v for k, v in have.items() if k in want and "\n" not in want[k] and "\r" not in want[k]} == \
            {k: v for k, v in want.items() if "\n" not in v and "\r" not in v}
        assert got.select("line_id").distinct().count() == got.count()


def test_large_file_split_keeps_line_numbers(spark, tmp_path):
    folder = tmp_path / "csv" / "2024-01-03"
    folder.mkdir(parents=True)
    with open(folder / "big.csv", "w") as f:
        for i in range(200000):
            f.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        got = read_feed_files(spark, str(tmp_path), "csv")
        assert got.rdd.getNumPartitions() > 1
        bad = got.where(F.col("value") != F.concat(F.lit("line "), (F.col("line_no") - 1).cast("string")))
        assert bad.count() == 0 and got.count() == 200000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark):
    root = scale_dir("sf0.001")
    plan = _plan(analytics.enrich_quotes(analytics.read_trades(spark, root), analytics.read_quotes(spark, root)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
                 "CartesianProduct"):
        assert node not in plan


def test_flagship_reads_and_reduces_each_table_once(spark):
    root, plans = scale_dir("sf0.001"), []
    with scratch_tables(spark, "test") as keep:
        def kept(df, name):
            plans.append(_plan(df))
            return keep(df, name)
        enriched = analytics.enrich_quotes(analytics.read_trades(spark, root), analytics.read_quotes(spark, root), kept)
        plans.append(_plan(enriched))
        count = enriched.count()
        files = enriched.inputFiles()
    text = "\n".join(plans)
    for table in ("trade_ticks", "quote_ticks"):
        assert len(re.findall(rf"FileScan parquet .*{table}", text)) == 1
    assert sum("_version_rank" in plan for plan in plans) == 2 and "_version_rank" not in plans[-1]
    assert count == analytics.latest_quotes(analytics.read_quotes(spark, root)).count()
    assert not any(os.path.exists(f.removeprefix("file://")) for f in files)
