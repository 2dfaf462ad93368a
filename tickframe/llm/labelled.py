"""Bounded samples of labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: Column, limit: int) -> DataFrame:
    """``doc_id, label, text`` of at most ``limit`` labelled documents that are not held out.

    The sample is the documents with the smallest hashes of their ids, so it
    does not change between runs; rows without a label are left out.
    """
    chosen = (labels.select("doc_id", label.cast("int").alias("label")).where(F.col("label").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    # At most ``limit`` rows of two numbers, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
