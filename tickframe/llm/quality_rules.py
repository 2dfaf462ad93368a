"""Quality rules combined by a label model.

Simple rules about a text vote good, vote bad or abstain.  How far each rule
can be trusted is not set by hand: expectation-maximisation estimates every
rule's accuracy from the votes of the whole corpus, and a document is judged by its posterior probability of being good.
The corpus enters the model as counts of distinct vote patterns, at most
three to the power of the number of rules whatever its size.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tickframe.llm.hashing import IN_WORD, prefix_hash, run_hash, span_hash, spans
from tickframe.llm.storage import as_bytes, map_texts, saved

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER, LOWER = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
LOWER[97:123] = True
MARKS = np.zeros(256, bool)
MARKS[list(string.punctuation.encode())] = True
#: Bytes of letters and digits; every character beyond ASCII counts as one.
SPOKEN = np.zeros(256, bool)
SPOKEN[list((string.ascii_letters + string.digits).encode())] = True
SPOKEN[128:] = True
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
WINDOW = 8
#: Words of a window in which different words are counted: the share of different words falls with a text's length.
VARIETY_WINDOW = 100
#: What is believed of every rule before any vote is seen: how often it finds its defect in bad and in good documents.
FOUND = np.array([0.3, 0.003])
#: Weight of these beliefs and of the believed class balance, as shares of the corpus: the votes weigh more.
FOUND_WEIGHT, BALANCE_WEIGHT = np.array([0.01, 0.1]), 0.3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
            "n_distinct_words", "n_stutters", "n_marks", "n_bare_words", "n_window_words", "n_window_distinct")


def varied(words: np.ndarray) -> tuple[int, int]:
    """Words in all windows of ``VARIETY_WINDOW`` words, and the different words of each window.

    Windows follow each other; the last one ends with the text, so it may
    overlap the one before.  A shorter text is one window.
    """
    width = min(VARIETY_WINDOW, len(words))
    if not width:
        return 0, 0
    starts = np.append(np.arange(0, len(words) - width, width), len(words) - width)
    windows = np.sort(words[starts[:, None] + np.arange(width)], axis=1)
    return windows.size, len(starts) + np.count_nonzero(windows[:, 1:] != windows[:, :-1])


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = spans(data)
    words = span_hash(prefix_hash(data), starts, ends)
    spoken = np.append(0, np.cumsum(SPOKEN[data]))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = run_hash(words, WINDOW)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = 0
    if len(repeated):
        depth = np.zeros(len(words) + 1, np.int64)
        at = np.flatnonzero(np.isin(windows, repeated))
        depth[at] += 1
        depth[at + WINDOW] -= 1
        covered = np.count_nonzero(np.cumsum(depth))
    return (len(words), np.count_nonzero((IN_WORD & STARTS_CHARACTER)[data]), np.count_nonzero(SYMBOLS[data]),
            len(lines) - len(set(lines)), covered, len(lines), np.count_nonzero(UPPER[data]),
            np.count_nonzero(LOWER[data]), len(np.unique(words)), np.count_nonzero(words[1:] == words[:-1]),
            np.count_nonzero(MARKS[data]), np.count_nonzero(spoken[ends] == spoken[starts]), *varied(words))


def _measured(batches):
    for batch in batches:
        rows = np.array([measure(text) for text in as_bytes(batch["text"])], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows.T)], ["doc_id", *MEASURES])


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, "0").when(good, "1").otherwise("-")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """The voting rules over ``MEASURES``.

    They overlap: most defects show in two measures, and it is from rules that
    agree that the label model learns which ones to trust.
    """
    length = _share("word_chars", "n_words")
    symbols = _share("n_symbols", "n_words")
    duplicates = _share("n_dup_lines", "n_lines")
    capitals = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    stutters = _share("n_stutters", "n_words")
    variety = _share("n_window_distinct", "n_window_words")
    marks = _share("n_marks", "word_chars")
    bare = _share("n_bare_words", "n_words")
    # Capitals are counted among A-Z and a-z: a few acronyms say nothing about a text in another script.
    latin = F.col("n_upper") + F.col("n_lower") >= 0.5 * F.col("word_chars")
    return {
        "word_length": _vote(length.between(3, 10), (length < 2) | (length > 20)),
        "symbols": _vote(symbols < 0.02, symbols > 0.1),
        "duplicate_lines": _vote((duplicates == 0) & (F.col("n_lines") > 2), duplicates > 0.5),
        "capitals": _vote(latin & (capitals < 0.15), latin & (capitals > 0.4)),
        "stutters": _vote(stutters < 0.05, stutters > 0.2),
        "variety": _vote((variety > 0.4) & (F.col("n_words") >= 50), variety < 0.2),
        "marks": _vote(marks < 0.1, marks > 0.2),
        "bare_words": _vote(bare < 0.05, bare > 0.2),
    }


def fit_label_model(patterns: list[str], counts: list[int], good_share: float = 0.8,
                    rounds: int = 100) -> dict[str, float]:
    """Posterior probability of being good for every vote pattern.

    Dawid and Skene's model with two classes: given its class a document's
    votes are independent.  How often each rule finds its defect in either
    class, and the balance of the classes, are estimated from the votes.
    Beliefs (``FOUND``, and ``good_share`` for the balance) enter as
    pseudo-counts: they settle what a rule that agrees with no other means,
    while a rule that often contradicts the others loses its say.  No pattern
    at all gives an empty result.
    """
    if not patterns:
        return {}
    weight = np.asarray(counts, float)
    # An abstaining rule says nothing, so only the two kinds of votes are modelled: [pattern, rule, vote].
    votes = np.array([[(v == "0", v == "1") for v in p] for p in patterns], float)
    table = np.repeat(np.stack([FOUND, 1 - FOUND], axis=1)[:, None], votes.shape[1], axis=1)
    prior = np.array([1 - good_share, good_share])
    believed = table * FOUND_WEIGHT[:, None, None] * weight.sum()
    believed_balance = prior * BALANCE_WEIGHT * weight.sum()
    for _ in range(rounds):
        log = np.log(prior) + np.einsum("prv,crv->pc", votes, np.log(table))
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        mass = posterior * weight[:, None]
        table = np.einsum("pc,prv->crv", mass, votes) + believed
        table /= table.sum(axis=2, keepdims=True)
        prior = mass.sum(axis=0) + believed_balance
        prior /= prior.sum()
    return dict(zip(patterns, posterior[:, 1].tolist(), strict=True))


def quality_verdicts(docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``base_failed``, ``quality`` and ``kept`` of every row of ``docs``.

    A text with under 20 words, or with over 30% of its words inside repeated
    windows of eight, fails outright (``base_failed``); any other is kept if
    its posterior ``quality`` reaches ``min_quality``.  Null and empty texts
    have no words and so fail; repeated rows are judged each.
    """
    measured = saved(map_texts(docs.select("doc_id", "text"), _measured,
                               "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)), "quality-measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    voted = measured.withColumns({"base_failed": failed, "votes": F.concat(*rules().values())})
    seen = voted.groupBy("votes").count().collect()
    model = fit_label_model([r["votes"] for r in seen], [r["count"] for r in seen])
    posterior = F.create_map(*[F.lit(x) for pair in model.items() for x in pair]) if model else F.create_map()
    quality = F.try_element_at(posterior, F.col("votes")) if model else F.lit(0.0)
    return (voted.withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)).drop("votes"))
