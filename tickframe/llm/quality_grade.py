"""Quality grades by ordinal regression on hashed text.

A cumulative-link model: one weight per hashed text feature, shared by all
grades, gives a document a place on a line, and ordered thresholds cut that
line into grades.  This yields the expected grade and the probability of
reaching any grade, by which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickframe.llm.hashing import prefix_hash, span_hash, spans
from tickframe.llm.labelled import held_out, training_sample
from tickframe.llm.storage import as_bytes, map_texts

#: Buckets for byte trigrams; two more features follow them.
BUCKETS = 2048
#: Largest number of graded documents that the model is fitted on.
SAMPLE = 8_000


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams, of repeated neighbouring words and of repeated lines."""
    out = np.zeros(BUCKETS + 2, np.float32)
    data = np.frombuffer(text, np.uint8)
    if len(data) > 2:
        trigrams = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
        out[:BUCKETS] = np.bincount((trigrams * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS) / len(trigrams)
    words = span_hash(prefix_hash(data), *spans(data))
    lines = [line for line in text.split(b"\n") if line.strip()]
    out[BUCKETS] = np.count_nonzero(words[1:] == words[:-1]) / max(len(words), 1)
    out[BUCKETS + 1] = 1 - len(set(lines)) / max(len(lines), 1)
    return np.sqrt(out)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """Shared ``weights`` and ordered ``thresholds``; grade j or more has probability logistic(place - threshold j)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, rows: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 up, one row per document."""
        return _logistic((rows @ self.weights)[:, None] - self.thresholds)


def fit(rows: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 500, ridge: float = 0.02) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam on all rows.

    Thresholds are a first one plus positive gaps, so they stay in order.
    Without rows every document is as likely as not to reach each grade.
    """
    n_cuts = n_grades - 1
    if not len(rows):
        return OrdinalModel(np.zeros(BUCKETS + 2), np.zeros(n_cuts))
    value = np.concatenate([np.zeros(rows.shape[1]), [-1.0], np.zeros(n_cuts - 1)])
    first, second = np.zeros_like(value), np.zeros_like(value)
    at = np.arange(len(rows))
    for step in range(1, steps + 1):
        weights, gaps = value[:rows.shape[1]], np.exp(value[rows.shape[1] + 1:])
        cuts = value[rows.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = np.column_stack([np.zeros(len(rows)), _logistic(cuts - (rows @ weights)[:, None]), np.ones(len(rows))])
        low, high = below[at, grades], below[at, grades + 1]
        likely = np.maximum(high - low, 1e-9)
        # Slopes of the mean log-likelihood by place on the line and by threshold.
        by_cut = np.zeros((len(rows), n_cuts + 2))
        by_cut[at, grades + 1] = high * (1 - high) / likely
        by_cut[at, grades] -= low * (1 - low) / likely
        by_cut = by_cut[:, 1:-1].mean(axis=0)
        slope = np.concatenate([(low + high - 1) @ rows / len(rows) - ridge / len(rows) * weights, [by_cut.sum()],
                                [by_cut[j + 1:].sum() * gaps[j] for j in range(n_cuts - 1)]])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value = value + 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return OrdinalModel(value[:rows.shape[1]], value[rows.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(value[rows.shape[1] + 1:]))]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int) -> OrdinalModel:
    """Fit on ``ratings`` (``doc_id, grade`` from 0) of at most ``SAMPLE`` documents that are not held out."""
    def describe(batches):
        for batch in batches:
            rows = [features(text).astype(np.float16).tobytes() for text in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["grade", "features"])

    found = map_texts(training_sample(docs, ratings, F.col("grade"), SAMPLE), describe, "grade int, features binary").toArrow()
    rows = np.frombuffer(b"".join(found["features"].to_pylist()), np.float16).reshape(-1, BUCKETS + 2).astype(np.float32)
    return fit(rows, found["grade"].to_numpy(), n_grades)


def quality_grades(docs: DataFrame, model: OrdinalModel, keep_grade: int = 1, min_probability: float = 0.5) -> DataFrame:
    """``doc_id, held_out, expected_grade, reaches, kept`` of every row of ``docs``.

    ``reaches`` is the probability of ``keep_grade`` or better, and documents
    are kept from ``min_probability`` on.  Null and empty texts have no
    features and are never kept; repeated rows are graded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket

    def work(batches):
        for batch in batches:
            texts = as_bytes(batch["text"])
            rows = np.array([features(text) for text in texts]).reshape(-1, BUCKETS + 2)
            reach = shared.value.reaches(rows) * np.array([bool(t.strip()) for t in texts])[:, None]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(reach.sum(axis=1)), pa.array(reach[:, keep_grade - 1])],
                                             ["doc_id", "expected_grade", "reaches"])

    return (map_texts(docs.select("doc_id", "text"), work, "doc_id long, expected_grade double, reaches double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "expected_grade", "reaches",
                    (F.col("reaches") >= min_probability).alias("kept")))
