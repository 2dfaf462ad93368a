"""Near-duplicate documents by similarity sketches.

A document is the set of its word shingles.  Documents with equal sets are one
class from the start.  Each class gets a sketch by hashed bin placement: in
every round each shingle falls into one bin of the sketch, the smallest hash of
the earliest round wins, and once two rounds per bin have passed every bin is
filled, so all coordinates exist even for tiny sets.  Sketches are cut into
bands; classes that share a band form clusters, inside which the full sets are
compared.  A cluster too large for one task is split into blocks, and every
pair of blocks is compared in a task of its own; a task returns links of a
spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.hashing import mix, prefix_hash, run_hash, span_hash, spans
from tickframe.llm.storage import as_bytes, map_texts, saved, share_package

#: 48 bands of 8 coordinates: two sets of similarity 0.8 share no band once in 6,000 cases.
BANDS, ROWS = 48, 8
SKETCH = BANDS * ROWS
_UNFILLED = np.uint64(2**64 - 1)
_ROUND_KEYS = mix(np.arange(1, 2 * SKETCH + 1, dtype=np.uint64))
#: Classes compared in one task.
BLOCK = 512


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``width``-word shingles, with A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    words = span_hash(prefix_hash(data), *spans(data))
    return np.unique(run_hash(words, min(width, len(words)))) if len(words) else words


def sketch(items: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` coordinates of a set that is not empty."""
    best = np.full(SKETCH, _UNFILLED)
    at_once = 1 + int(SKETCH * np.log(SKETCH)) // len(items)
    for start in range(0, 2 * SKETCH, at_once):
        rounds = np.arange(start, min(start + at_once, 2 * SKETCH), dtype=np.uint64)[:, None]
        hashes = mix(items[None, :] ^ _ROUND_KEYS[rounds.astype(np.int64)])
        # The second half of the rounds fills one given bin each.
        bins = np.where(rounds < SKETCH, ((hashes & np.uint64(0xFFFF)) * np.uint64(SKETCH)) >> np.uint64(16), rounds % SKETCH)
        np.minimum.at(best, bins.astype(np.int64).ravel(), ((rounds << np.uint64(48)) | (hashes >> np.uint64(16))).ravel())
        if best.max() != _UNFILLED:
            break
    return best


def bands(items: np.ndarray) -> np.ndarray:
    """One key per band of the sketch; equal keys mean equal coordinates in the same band."""
    rows = sketch(items).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in range(ROWS):
        key = mix(key ^ rows[:, column]) * np.uint64(0x9E3779B97F4A7C15)
    return key.view(np.int64)


def _signatures(width: int):
    def work(batches):
        for batch in batches:
            sizes, keys, rows = [], [], []
            for text in as_bytes(batch["text"]):
                items = shingles(text, width)
                sizes.append(len(items))
                keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                rows.append(bands(items) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"])
    return work


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it is connected with, by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    _, feature, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[feature] > 1
    feature, row = np.unique(feature[shared], return_inverse=True)[1], row[shared]
    order = np.argsort(feature, kind="stable")
    feature, row = feature[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (1 << 22) // len(sets))
    for start in range(0, int(feature[-1]) + 1 if len(feature) else 0, step):
        part = slice(*np.searchsorted(feature, [start, start + step]))
        member = np.zeros((len(sets), min(step, int(feature[-1]) + 1 - start)), np.float32)
        member[row[part], feature[part] - start] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None, :] - common
    link = 100 * common.astype(np.float64) >= percent * union
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        if first[i] < 0:
            first[i], frontier = i, np.array([i])
            while len(frontier):
                frontier = np.flatnonzero(link[frontier].any(axis=0) & (first < 0))
                first[frontier] = i
    return first


def _verify(width: int, percent: int):
    def work(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids, cluster = cell["doc_id"].to_numpy(), cell["cluster"].to_numpy()
        starts = np.flatnonzero(np.r_[True, cluster[1:] != cluster[:-1]])
        texts, a, b = cell["text"], [], []
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            sets = [shingles(t, width) for t in as_bytes(texts.slice(start, end - start))]
            first = linked(sets, percent)
            moved = np.flatnonzero(first != np.arange(len(first)))
            a.append(ids[start + moved])
            b.append(ids[start + first[moved]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return work


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked when their shingle sets (``width`` words) have at
    least ``percent`` % of their union in common; ``component_id`` is the
    smallest ``doc_id`` reachable by links, and the document of that id is
    ``kept``.  Null, empty and wordless texts have no shingles and link with
    nothing.  Rows that share a ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(map_texts(docs, _signatures(width), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                   "near-signatures")
    classes = saved(signed.where("n_shingles > 0").groupBy("set_key")
                    .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "near-classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    banded = saved(signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band")), "near-bands")
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    stars = banded.join(hubs.drop("last"), "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = connected_components(confirmed_links(docs, connected_components(stars), width, percent))
    groups = links.select(F.col("node").alias("first_id"), F.col("component"))
    copies = classes.where("copies > 1").select("set_key", "first_id")
    found = (signed.drop("bands").join(copies, "set_key", "left")
             .withColumn("first_id", F.coalesce("first_id", "doc_id")).join(groups, "first_id", "left")
             .withColumn("component_id", F.coalesce("component", "first_id")))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between documents of one cluster, confirmed on their full sets."""
    share_package(docs.sparkSession)
    heads = clusters.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct()
    members = heads.unionByName(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    small_cells = F.lit(1 + members.count() // BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # A small cluster shares a task with others; of a large one, each pair of blocks has a task.
    cells = F.when(F.col("blocks") == 1, F.array(F.struct(
        F.lit(-1).cast("long").alias("of"), F.pmod(F.xxhash64("cluster"), small_cells).alias("i"), F.lit(-1).cast("long").alias("j"))))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own)
    cells = cells.otherwise(F.transform(others, lambda k: F.struct(
        F.col("cluster").alias("of"), F.least(own, k).alias("i"), F.greatest(own, k).alias("j"))))
    placed = saved(members.join(sizes, "cluster").select("doc_id", "cluster", F.explode(cells).alias("cell")), "near-cells")
    return (docs.join(placed, "doc_id").groupBy("cell.of", "cell.i", "cell.j")
            .applyInArrow(_verify(width, percent), "a long, b long"))
