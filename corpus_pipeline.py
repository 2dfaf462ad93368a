"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on,
with the columns of ``docs``; the last one returns token ids.  Stages are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm import bpe, mixing, near_dedup, secrets_scan, toxicity
from tickframe.llm.storage import ROW_ID, numbered, read_documents, recorded_tables, remove_tables, saved, settled
from tickframe.sources.tables import read_table


def _by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of numbered documents, with the row number as id."""
    return docs.select(F.col(ROW_ID).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: Callable[[], DataFrame]) -> DataFrame:
    """The rows of numbered ``docs`` whose number is not a ``doc_id`` in ``rejected()``, usually the smaller part of all rows."""
    rows = settled(lambda: rejected().select(F.col("doc_id").alias("rejected_row")), "rejected")
    return docs.join(rows, F.col(ROW_ID) == F.col("rejected_row"), "left_anti").drop(ROW_ID)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    docs = numbered(docs)

    def rejected() -> DataFrame:
        model = toxicity.train(docs, read_table(spark, root, "labels"))
        return toxicity.toxicity_scores(_by_row(docs), model).where("predicted = 1")

    return _without(docs, rejected)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest ``doc_id`` (a missing one comes last)."""
    docs = numbered(docs)

    def rejected() -> DataFrame:
        groups = saved(near_dedup.duplicate_groups(_by_row(docs)).where("n_shingles > 0").select("doc_id", "component_id"), "near-groups")
        ids = docs.select(F.col(ROW_ID).alias("row"), F.col("doc_id").alias("id"))
        order = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
        first = (groups.join(ids, F.col("doc_id") == F.col("row")).groupBy("component_id")
                 .agg(F.min(order).alias("first")).select(F.col("first.row").alias("doc_id")))
        return groups.join(first, "doc_id", "left_anti")

    return _without(docs, rejected)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets_scan.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the proportions of the source weights; some appear once per epoch."""
    return mixing.mixed_documents(numbered(docs), row=ROW_ID).drop(ROW_ID)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with their number and a digest of the text decoded from them."""
    decoded = bpe.encode_documents(docs, decoded=True)
    return decoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one starts.

    What a stage reads, and what it writes on the way, is removed once its result is written.
    """
    docs = read_documents(spark, root)
    with recorded_tables() as results:
        for name, stage in STAGES:
            docs = settled(partial(stage, spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
            remove_tables(spark, results[:-1])
    return docs
