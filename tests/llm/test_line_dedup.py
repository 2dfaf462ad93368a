"""Removal of shared lines against a plain-Python statement of its rule.  All texts are made up for the tests."""

import hashlib
import os
import random
import string
from tickframe.llm import line_dedup, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, min_length=40, min_documents=5):
    """``doc_id -> (lines, dropped, kept text)`` for texts with distinct ids."""
    holders = {}
    keys = {i: [line.strip(" \t\n\x0b\f\r").translate(LOWER) for line in (text or "").split("\n")] for i, text in rows}
    for i, own in keys.items():
        for key in own:
            if len(key) >= min_length:
                holders.setdefault(key, set()).add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[i], strict=True)
                if len(holders.get(key, ())) < min_documents or i == max(holders[key])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def result(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_texts():
    rng = random.Random(4)
    shared = [f"Copyright line number {k} of this ÉTÉ site, all rights reserved" for k in range(6)] + ["short line", "x" * 39, "Ä" * 40]
    texts = []
    for _ in range(60):
        lines = [rng.choice(["", "  ", "own " * 12 + str(rng.random()), *shared]) for _ in range(rng.randrange(1, 12))]
        texts.append("\n".join(rng.choice(["", " ", "\t", "\r"]) + rng.choice([line, line.upper(), line.lower()]) + rng.choice(["", "\x0b"])
                               for line in lines))
    return [*texts, None, "", "\n", "\n".join([shared[0]] * 3)]


def test_given_documents_match_the_plain_rule(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in queries.read_documents(spark, root).select("doc_id", "text").collect()]
    want = sorted((i, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for i, (n, dropped, text) in expected(rows).items())
    assert result(queries.remove_common_lines(spark, root)) == want


def test_missing_and_repeated_ids(spark):
    line = "a line that all of these documents share with each other"
    schema = "doc_id long, text string"
    rows = [(None, f"{line}\none"), (None, f"{line}\ntwo"), (1, line), (1, line), (2, line), (3, line)]
    got = line_dedup.without_common_lines(spark.createDataFrame(rows, schema)).collect()
    kept = [r["kept"] for r in got if r["doc_id"] == 3]
    assert len(got) == 6 and kept == [line] and sum(r["n_dropped"] for r in got) == 5
    # Four documents: the two equal rows under one id count once.
    few = line_dedup.without_common_lines(spark.createDataFrame(rows[1:], schema)).collect()
    assert sum(r["n_dropped"] for r in few) == 0
    # Without any id one document still keeps the line.
    none = line_dedup.without_common_lines(spark.createDataFrame([(None, f"{line}\n{k}") for k in range(5)], schema)).collect()
    assert sum(r["n_dropped"] for r in none) == 4
