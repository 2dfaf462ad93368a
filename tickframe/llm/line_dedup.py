"""Removing lines that many documents share.

Every line long enough to tell something is reduced to two 64-bit hashes of
its normalised text.  A grouped count finds the hashes that many documents
hold; only the positions of their lines travel back to the documents, which
are put together again from the positions that are left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from tickframe.llm.storage import saved

BLANKS = " \t\n\x0b\f\r"
KEY = ["key_1", "key_2"]
#: What tells documents apart: the id (a missing one is the smallest) and a hash of the text, as ids can repeat.
DOCUMENT = ["document", "text_hash"]


def _normalised(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("document"),
                       F.xxhash64("text").alias("text_hash"))


def line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """One row per line of at least ``min_length`` characters: its document, position and key."""
    texts = F.transform(_lines(F.col("text")), _normalised)
    lines = _identified(docs).select(*DOCUMENT, F.posexplode(texts).alias("position", "line"))
    # The second hash starts from another seed, so that both together have 128 bits.
    return lines.where(F.length("line") >= min_length).select(
        *DOCUMENT, "position", F.xxhash64("line").alias("key_1"), F.xxhash64(F.lit(1), "line").alias("key_2"))


def without_common_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` of every row of ``docs``.

    Lines end at ``\\n`` and are compared without blanks at their ends and
    with A-Z in lower case.  A line of at least ``min_length`` characters found
    in at least ``min_documents`` documents stays only in the document with the
    largest ``doc_id`` that holds it, there as often as it occurs.  ``kept``
    holds the lines that stay, joined by ``\\n``.

    A null or empty text is one empty line.  A missing ``doc_id`` is smaller
    than all others.  Rows with equal ``doc_id`` and text are one document; of
    different texts under one ``doc_id``, one keeps the line.
    """
    lines = saved(line_keys(docs, min_length), "line-keys")
    common = saved(
        lines.groupBy(*KEY).agg(F.countDistinct(*DOCUMENT).alias("documents"), F.max(F.struct(*DOCUMENT)).alias("keeper"))
        .where(F.col("documents") >= min_documents).select(*KEY, "keeper"), "common-lines")
    dropped = saved(
        lines.join(common, KEY).where(F.struct(*DOCUMENT) != F.col("keeper"))
        .groupBy(*DOCUMENT).agg(F.collect_set("position").alias("dropped")), "dropped-lines")
    text_lines = F.col("lines")
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(positions, lambda at: F.get(text_lines, at)), "\n"))
    return (_identified(docs).join(dropped, DOCUMENT, "left").withColumn("lines", _lines(F.col("text")))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept")))
