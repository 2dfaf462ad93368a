"""Toxicity scores learned by weak supervision.

Voters are lexicons (words and word beginnings that labelled toxic documents
use far more often than others, and a short list of common insults) and simple
patterns.  A generative label model estimates how often each voter is right and
how much voters repeat each other, and turns their votes into posterior labels.
A linear classifier over the lexicon's terms is trained on those and scores
every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickframe.llm.hashing import prefix_hash, span_hash, spans
from tickframe.llm.labelled import held_out, training_sample
from tickframe.llm.storage import map_texts, saved

#: Common English insults.
INSULTS = "clown disgusting dumb fool idiot jerk loser moron pathetic scum stupid trash worthless".split()
#: Largest number of labelled documents that the model learns from, and of terms in its lexicon.
SAMPLE, LEXICON = 20_000, 4_096
#: A term enters the lexicon when its documents' share of toxic ones is this unlikely by chance (natural logarithm).
EVIDENCE = 9.0
#: Word beginnings of these lengths in bytes are terms beside whole words; 0 stands for the whole word.
STEMS = (0, 4, 5, 6)
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True


def terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text in lower case, and for each its position in ``STEMS``."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    starts, ends = spans(data, LETTERS)
    prefix = prefix_hash(data)
    found, kinds = [], []
    for kind, length in enumerate(STEMS):
        long_enough = ends - starts > length
        first = starts[long_enough]
        found.append(span_hash(prefix, first, first + length if length else ends[long_enough]) ^ np.uint64(length))
        kinds.append(np.full(len(first), kind))
    return np.concatenate(found), np.concatenate(kinds)


def shouts(text: str) -> tuple[bool, bool]:
    """Pattern votes: mostly capitals; many exclamation marks."""
    letters = sum(map(str.isalpha, text))
    return sum(map(str.isupper, text)) > 0.4 * letters > 0, text.count("!") > 0.05 * len(text)


@dataclass
class Model:
    """Sorted term hashes with a weight each; a document's score is the logistic of ``bias`` plus its terms' weights."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        at = lookup(self.lexicon, terms(text)[0])
        return float(1 / (1 + np.exp(-self.bias - self.weights[at].sum())))


def lookup(lexicon: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Positions in ``lexicon`` of those terms that it holds, each once."""
    if not len(lexicon):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)
    return np.unique(at[lexicon[at] == found])


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of being toxic for each row of ``votes`` (documents by voters, 1 or 0).

    The given labels are one more voter, right 98 times in 100.  Each voter's
    rates of voting on toxic and on other documents are estimated by
    expectation-maximisation; voters that are correlated share their weight,
    so that ten copies of one lexicon count as one.
    """
    spread = votes.std(axis=0) > 0
    share = np.ones(votes.shape[1])
    if spread.any():
        centred = (votes[:, spread] - votes[:, spread].mean(axis=0)) / votes[:, spread].std(axis=0)
        share[spread] = 1 / (np.abs(centred.T @ centred) / len(votes)).sum(axis=0)
    told = np.where(labels == 1, np.log(0.98 / 0.02), np.log(0.02 / 0.98))
    posterior = np.where(labels == 1, 0.98, 0.02)
    for _ in range(rounds):
        rate = [(votes.T @ p + 0.5) / (p.sum() + 1) for p in (posterior, 1 - posterior)]
        odds = votes * np.log(rate[0] / rate[1]) + (1 - votes) * np.log((1 - rate[0]) / (1 - rate[1]))
        prior = (posterior.sum() + 0.5) / (len(posterior) + 1)
        posterior = 1 / (1 + np.exp(-np.clip(told + odds @ share + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, size: int, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on presence of terms, given as pairs of document and term."""
    weights, bias, momentum = np.zeros(size), -2.0, np.zeros(size + 1)
    for _ in range(steps):
        z = bias + np.bincount(rows, weights[columns], len(target))
        error = target - 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        gradient = np.append(np.bincount(columns, error[rows], size) - 0.3 * weights, error.sum())
        # Divided by the number of documents behind each weight, which makes one step size fit all.
        gradient /= np.append(np.bincount(columns, minlength=size) + 10, len(target))
        momentum = 0.8 * momentum + gradient
        weights, bias = weights + momentum[:-1], bias + momentum[-1]
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out (at most ``SAMPLE``)."""
    def describe(batches):
        for batch in batches:
            found, kinds, loud = [], [], []
            for text in batch["text"].to_pylist():
                hashes, kind = terms(text or "")
                hashes, first = np.unique(hashes, return_index=True)
                found.append(hashes.view(np.int64))
                kinds.append(kind[first])
                loud.append(shouts(text or ""))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.int64())), pa.array(kinds, pa.list_(pa.int32())),
                 pa.array(loud, pa.list_(pa.bool_()))], ["doc_id", "label", "terms", "kinds", "loud"])

    sample = saved(map_texts(training_sample(docs, labels, F.col("toxic"), SAMPLE), describe,
                             "doc_id long, label int, terms array<long>, kinds array<int>, loud array<boolean>"), "toxicity-sample")
    known = [np.frombuffer(w.encode(), np.uint8) for w in INSULTS]
    seeds = np.unique([span_hash(prefix_hash(w), np.array([0]), np.array([len(w)]))[0] for w in known])
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic:  # nothing to learn from: the known insults decide
        return Model(seeds, np.full(len(seeds), 4.0), -3.0)
    base = min(max(toxic / n, 1e-6), 1 - 1e-6)
    hits, all_ = F.col("hits"), F.col("n")
    surprise = (F.when(hits > 0, hits * F.log(hits / all_ / base)).otherwise(0.0)
                + F.when(all_ > hits, (all_ - hits) * F.log((all_ - hits) / all_ / (1 - base))).otherwise(0.0))
    telling = (sample.select("label", F.explode(F.arrays_zip("terms", "kinds")).alias("t"))
               .groupBy("t.terms", "t.kinds").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
               .where(hits > 2 * base * all_).withColumn("surprise", surprise).where(F.col("surprise") >= EVIDENCE)
               .orderBy(F.desc("surprise"), "terms").limit(LEXICON).collect())
    mined = np.array([r["terms"] for r in telling], np.int64).view(np.uint64)
    kind_of = dict(zip(mined.tolist(), [r["kinds"] for r in telling], strict=True))
    lexicon = np.unique(np.concatenate([mined, seeds]))
    # Of each sampled document only its terms in the lexicon come to the driver.
    wanted = F.array_intersect("terms", F.lit(lexicon.view(np.int64).tolist()))
    rows = sample.select("label", wanted.alias("found"), "loud").collect()
    document = np.repeat(np.arange(len(rows)), [len(r["found"]) for r in rows])
    column = np.searchsorted(lexicon, np.array([t for r in rows for t in r["found"]], np.int64).view(np.uint64))
    # Voters: the list of insults, mined terms by kind and in halves, and the two patterns.
    voter = [{len(STEMS) * 2} if t in set(seeds.tolist()) else set() for t in lexicon.tolist()]
    for i, t in enumerate(lexicon.tolist()):
        if t in kind_of:
            voter[i].add(2 * kind_of[t] + t % 2)
    votes = np.zeros((len(rows), 2 * len(STEMS) + 3))
    for d, c in zip(document.tolist(), column.tolist(), strict=True):
        for v in voter[c]:
            votes[d, v] = 1
    votes[:, -2:] = np.array([r["loud"] for r in rows], float).reshape(-1, 2)
    posterior = posterior_labels(votes, np.array([r["label"] for r in rows]))
    return Model(lexicon, *fit_linear(document, column, len(lexicon), posterior))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``score`` is the probability of being toxic, ``predicted`` whether it
    reaches 0.5.  Null and empty texts get the score of a text without any
    telling term; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most LEXICON terms

    def work(batches):
        for batch in batches:
            scores = [shared.value.score(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (map_texts(docs.select("doc_id", "text"), work, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
