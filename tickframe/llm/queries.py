"""The operators applied to whole tables: functions of ``(spark, root)``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.llm import (bpe, line_dedup, manifest, mixing, near_dedup, neighbours, quality_grade, quality_rules, repeats,
                           secrets_scan, token_counts, toxicity, whitening)
from tickframe.llm.storage import read_documents
from tickframe.sources.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(read_documents(spark, root))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules.quality_verdicts(read_documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles."""
    return near_dedup.duplicate_groups(read_documents(spark, root), width=4)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    decoded = bpe.encode_documents(read_documents(spark, root), decoded=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs = read_documents(spark, root)
    return toxicity.toxicity_scores(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, before and after long numbers are masked."""
    return token_counts.token_counts(read_documents(spark, root))


def grade_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality grade for every document: 0 poor, 1 well written but toxic, 2 well written and clean."""
    docs = read_documents(spark, root)
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    ratings = read_table(spark, root, "labels").select("doc_id", grade.alias("grade"))
    return quality_grade.quality_grades(docs, quality_grade.train(docs, ratings, n_grades=3))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every string in the documents that could be a secret, judged; the string itself is shown as a digest."""
    found = secrets_scan.scan(read_documents(spark, root))
    return found.select("doc_id", "position", F.length("finding").alias("length"), F.sha2("finding", 256).alias("finding_sha256"),
                        "probability", "is_secret")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes and more that occur elsewhere too."""
    left = repeats.without_repeats(read_documents(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document, its source and the whole dataset, and whether the document proves to belong to it.

    To show that changes are found, every fifth document is checked with its
    text in lower case.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    proofs = manifest.document_proofs(read_documents(spark, root), F.when(changed, lower).otherwise(F.col("text")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("way_up")), 256).alias("proof_sha256"),
                         manifest.folded(F.col("claimed_leaf"), F.col("way_up")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whitened(read_table(spark, root, "embeddings"))


def remove_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that at least five documents share."""
    left = line_dedup.without_common_lines(read_documents(spark, root))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
