"""Digest trees against a recursive statement of the rule.  All documents and changes to them are made up for the tests."""

import hashlib
import os
import string
import zlib

import pytest
from pyspark.sql import functions as F

from tickframe.llm import manifest, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string, lo long, children string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree_of(digests):
    """The top of the tree and, for every leaf, the digests beside its way up."""
    beside, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, covered) in enumerate(run):
                for i in covered:
                    beside[i] += [("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:]))]
        nodes = [(sha(*(d for d, _ in run)), [i for _, covered in run for i in covered]) for run in runs]
    return nodes[0][0], beside


def expected(rows):
    """Rows as the query returns them, for ``(doc_id, source, lang, n_chars, text)`` with distinct ids."""
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf(r) for r in sources[s]]) for s in names}
    root, above = tree_of([trees[s][0] for s in names])
    out = []
    for s, source_way in zip(names, above, strict=True):
        subroot, ways = trees[s]
        for row, way in zip(sources[s], ways, strict=True):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            fold = leaf((*row[:4], row[4].translate(LOWER)) if changed else row)
            for left, right in way + source_way:
                fold = sha(left, fold, right)
            out.append((row[0], leaf(row), subroot, root, sha(*(a + b for a, b in way + source_way)), fold, fold == root))
    return sorted(out)


def made_up_rows():
    rows = [(i, source, None if i % 7 == 0 else "en", i if i % 3 else None, text)
            for i, (source, text) in enumerate(
                [("big", f"Text {i} über") for i in range(300)] + [(None, "No source")] * 17 + [("lone", None)] + [("", "Empty Name")]
                + [(f"s{k}", "ONE") for k in range(20)])]
    return rows[::-1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_digests_match_the_recursive_rule(spark, tmp_path, partitions):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "x", "x", 1, "x") for r in rows], SCHEMA).repartition(partitions)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.prove_documents(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)
    assert 0 < sum(not r["verified"] for r in got) < len(rows) / 2


def test_given_documents_match_the_recursive_rule(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [tuple(r) for r in queries.read_documents(spark, root).select("doc_id", "source", "lang", "n_chars", "text").collect()]
    if len({r[1] for r in rows}) < len(rows):
        rows.sort(key=lambda r: r[0])
    assert sorted(tuple(r) for r in queries.prove_documents(spark, root).collect()) == expected(rows)


def test_odd_tables(spark):
    def proofs(rows):
        return manifest.document_proofs(spark.createDataFrame([(*r, "x", "x", 1, "x") for r in rows], SCHEMA)) \
            .withColumn("ok", manifest.folded(F.col("claimed_leaf"), F.col("way_up")) == F.col("root")).collect()

    assert proofs([]) == []
    single = proofs([(1, "web", "en", 3, "one")])
    assert single[0]["leaf"] == single[0]["subroot"] == single[0]["root"] and single[0]["way_up"] == []
    # Repeated rows and ids, missing ids: every row proves to belong.
    odd = proofs([(None, None, None, None, None)] * 20 + [(1, "web", "en", 3, "one")] * 20 + [(1, "web", "en", 3, "other")])
    assert len(odd) == 41 and all(r["ok"] for r in odd) and len({r["root"] for r in odd}) == 1
