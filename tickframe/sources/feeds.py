"""Reading raw feed files into tables of text lines.

A feed root holds ``csv/<arrival date>/<file>`` and ``json/<arrival date>/<file>``
with one record per line.  ``read_feed_files`` returns the same layout as
the feed line tables: ``line_id, file_path, line_no, value``.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_feed_files(spark: SparkSession, root: str, kind: str, numbered: bool = True) -> DataFrame:
    """Every line of every file under ``<root>/<kind>/*/*``.

    ``file_path`` is relative to ``root``.  A large file is read as several
    splits; line numbers come from each split's position in its file plus
    the line counts of the file's earlier splits, so no file is ever read
    whole by one task.  ``line_id`` is unique within the read.
    Unless ``numbered``, ``line_no`` is NULL and nothing is shuffled.
    """
    base = root.rstrip("/")
    raw = spark.read.text(f"{base}/{kind}/*/*").select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("line_id"))
    raw = raw.withColumn("file_path", F.regexp_extract("_path", f"({kind}/[^/]+/[^/]+)$", 1))
    if not numbered:
        return raw.select("line_id", "file_path", F.lit(None).cast("int").alias("line_no"), "value")
    chunks = raw.groupBy("_path", "_start").agg(F.min("line_id").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(chunks, ["_path", "_start"])
    line_no = (F.col("line_id") - F.col("_first") + F.col("_before") + 1).cast("int")
    return lines.select("line_id", "file_path", line_no.alias("line_no"), "value")
