"""Removal of long passages that occur more than once.

A byte goes when some 200-byte string that covers it also starts elsewhere.
Not every suffix has to be sorted for that.  Each 200-byte string holds an
anchor, the 100-byte string in it with the smallest hash, and copies hold the
same one; so only anchors that occur twice matter.  Where everything around an
anchor is the same in another place, all strings through it are repeated.  For
the rest, near the ends of copied passages, the suffixes that start at the
anchors are sorted: tasks exchange front-coded sorted runs, loser trees merge
them, and the shared prefixes of neighbours, forwards and backwards, tell which
strings are repeated.  An anchor with more surroundings than one task should
merge, such as one in a licence text, is spread instead: the strings through
each of its places are hashed and counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickframe.llm.hashing import mix, prefix_hash, span_hash
from tickframe.llm.storage import as_bytes, map_texts, saved, share_package
from tickframe.llm.suffix_merge import common_prefixes, decoded, front_coded, merge_runs

WIDTH, GRAM = 200, 100
#: An anchor can start up to this many bytes after the string it stands for.
REACH = WIDTH - GRAM
_PLACE = np.uint64((1 << 28) - 1)
#: Stands for a missing ``doc_id`` in joins.
NO_ID = -(2**63)
#: Suffixes merged in one task, on average, and sorted into one run.
MERGED, RUN = 20_000, 50_000


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, their hashes, and hashes of all that strings through them can hold."""
    n = len(text)
    if n < WIDTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    prefix = prefix_hash(np.frombuffer(text, np.uint8))
    starts = np.arange(n - GRAM + 1)
    grams = span_hash(prefix, starts, starts + GRAM)
    # Smallest hash in every window of REACH + 1 grams, the leftmost of equal ones: running minima from both ends of blocks.
    keys = np.full(-(-len(grams) // (REACH + 1)) * (REACH + 1), np.uint64(2**64 - 1))
    keys[:len(grams)] = (grams & ~_PLACE) | starts.astype(np.uint64)
    blocks = keys.reshape(-1, REACH + 1)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - WIDTH + 1
    at = np.unique(np.minimum(back[:windows], ahead[REACH:REACH + windows]) & _PLACE).astype(np.int64)
    first, last = np.maximum(at - REACH, 0), np.minimum(at + WIDTH, n)
    clipped = ((at - first) * 256 + last - at).astype(np.uint64)
    return at, grams[at], mix(span_hash(prefix, first, last) ^ mix(clipped))


def _anchored(batches):
    for batch in batches:
        texts = as_bytes(batch["text"])
        found = [anchors(text) for text in texts]
        count = [len(at) for at, _, _ in found]
        if sum(count):
            at, grams, around = (np.concatenate(x) for x in zip(*found, strict=True))
            row = np.repeat(np.arange(len(texts)), count)
            length = np.repeat([len(t) for t in texts], count)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), batch["text_key"].take(pa.array(row)), pa.array(at.astype(np.int32)),
                 pa.array(np.maximum(at - REACH, 0).astype(np.int32)), pa.array(np.minimum(at + WIDTH, length).astype(np.int32)),
                 pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))],
                ["doc_id", "text_key", "at", "first", "last", "gram", "around"])


def _padded(pieces: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)


def _order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _runs(buckets: int):
    """Sort the suffixes at the given anchors and put them out as one front-coded run per bucket."""
    def flush(suffixes, before, keys):
        rows, keys = _padded(suffixes, WIDTH), np.array(keys, np.int64).reshape(-1, 2)
        order = _order(rows)
        order = order[np.argsort(keys[order, 0] % buckets, kind="stable")]
        bucket = keys[order, 0] % buckets
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(order)]
        out = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            part = order[low:high]
            sizes = np.array([(len(before[i]), len(suffixes[i])) for i in part], np.uint8)
            out.append((int(bucket[low]), *front_coded(rows[part]), _padded([before[i] for i in part], REACH).tobytes(),
                        sizes.tobytes(), keys[part].tobytes()))
        names = ["bucket", "shared", "rest", "before", "sizes", "keys"]
        kinds = [pa.int64(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    def work(batches):
        suffixes, before, keys = [], [], []
        for batch in batches:
            for text, places in zip(as_bytes(batch["text"]), batch["places"].to_pylist(), strict=True):
                for place in places:
                    at = place["at"]
                    suffixes.append(text[at:at + WIDTH])
                    before.append(text[max(0, at - REACH):at][::-1])
                    keys.append((place["gram"], place["around"]))
                if len(suffixes) >= RUN:
                    yield flush(suffixes, before, keys)
                    suffixes, before, keys = [], [], []
        if suffixes:
            yield flush(suffixes, before, keys)
    return work


def repeated_offsets(shared: np.ndarray, before: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order: the least and most bytes before each at which a repeated string starts (most -1: none).

    ``shared`` holds the prefix lengths shared with the suffix before,
    ``before`` the bytes in front of each suffix, backwards, and ``sizes`` how
    many bytes there are in front of it and from it on.
    """
    n = len(shared)
    backwards = _order(before)
    shared_back = common_prefixes(before[backwards])
    least, most, group = np.full(n, REACH + 1), np.full(n, -1), np.empty(n, np.int64)
    for offset in range(REACH + 1):
        # Strings are equal when the suffixes agree for what is left of them, and the bytes in front for `offset`.
        group[backwards] = np.cumsum(shared_back < offset)
        key = np.cumsum(shared < WIDTH - offset) * (n + 1) + group
        fits = np.flatnonzero((sizes[:, 0] >= offset) & (sizes[:, 1] >= WIDTH - offset))
        order = fits[np.argsort(key[fits], kind="stable")]
        same = key[order[1:]] == key[order[:-1]]
        hit = np.union1d(order[1:][same], order[:-1][same])
        least[hit] = np.minimum(least[hit], offset)
        most[hit] = offset
    return least, most


def _merge(bucket: pa.Table) -> pa.Table:
    rows = bucket.to_pylist()
    order, shared = merge_runs([(decoded(r["shared"], r["rest"], WIDTH), r["shared"]) for r in rows])
    start = np.cumsum([0, *(len(r["shared"]) for r in rows)])
    place = np.array([start[run] + i for run, i in order])

    def joined(name: str, kind, width: int) -> np.ndarray:
        return np.frombuffer(b"".join([r[name] for r in rows]), kind).reshape(-1, width)[place]

    least, most = repeated_offsets(np.array(shared), joined("before", np.uint8, REACH), joined("sizes", np.uint8, 2).astype(np.int64))
    keys, found = joined("keys", np.int64, 2), most >= 0
    return pa.table({"gram": keys[found, 0], "around": keys[found, 1], "least": least[found].astype(np.int32),
                     "most": most[found].astype(np.int32)})


def _strings_through(batches):
    """A hash of every 200-byte string through the given anchors, with the number of bytes it has before the anchor."""
    before = np.arange(REACH + 1)
    for batch in batches:
        for text, places in zip(as_bytes(batch["text"]), batch["places"].to_pylist(), strict=True):
            prefix = prefix_hash(np.frombuffer(text, np.uint8))
            for low in range(0, len(places), 1000):
                part = places[low:low + 1000]
                at, gram, around = (np.array([p[name] for p in part], np.int64) for name in ("at", "gram", "around"))
                starts = at[:, None] - before
                row, offset = np.nonzero((starts >= 0) & (starts + WIDTH <= len(text)))
                first = starts[row, offset]
                # Strings count as equal only with the anchor in the same place, so that none is counted twice where it stands.
                string = mix(span_hash(prefix, first, first + WIDTH) ^ mix(gram.view(np.uint64)[row] + offset.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[row]), pa.array(around[row]), pa.array(offset.astype(np.int32)), pa.array(string.view(np.int64))],
                    ["gram", "around", "before", "string"])


def _texts_at(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """``text, places``: for every kind of surroundings one text that holds it, and where."""
    places = (kinds.groupBy("one.doc_id", "one.text_key")
              .agg(F.collect_list(F.struct("one.at", "gram", "around")).alias("places")))
    # Repeated rows would bring the same anchor twice.
    return docs.join(places, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).select("text", "places")


def _counted(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """What ``_merge`` finds, by counting hashed strings; no task holds all surroundings of an anchor."""
    strings = saved(map_texts(_texts_at(docs, kinds), _strings_through, "gram long, around long, before int, string long"), "hot-strings")
    again = saved(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "hot-repeats")
    return (strings.join(again, "string", "left_semi").groupBy("gram", "around")
            .agg(F.min("before").alias("least"), F.max("before").alias("most")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end``: stretches of ``docs`` (with ``text_key``) that repeated strings cover; they may overlap."""
    found = saved(map_texts(docs, _anchored, "doc_id long, text_key long, at int, first int, last int, gram long, around long"), "anchors")
    # Written first: a join in the same stage as the count could not split the places of a very common anchor.
    twice = saved(found.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
                  .where("n > 1").select("gram", (F.col("low") == F.col("high")).alias("alike")), "repeated-anchors")
    shared = saved(found.join(twice, "gram"), "shared-anchors")
    open_ = shared.where("not alike")
    kinds = saved(open_.groupBy("gram", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "at")).alias("one")), "anchor-kinds")
    # Anchors with more surroundings than a task merges on average; there is at most one for every MERGED kinds.
    hot = saved(kinds.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > MERGED).select("gram"), "hot-anchors")
    merged = kinds.join(hot, "gram", "left_anti")
    buckets = 1 + merged.count() // MERGED
    runs = map_texts(_texts_at(docs, merged), _runs(buckets),
                     "bucket long, shared binary, rest binary, before binary, sizes binary, keys binary")
    partly = runs.groupBy("bucket").applyInArrow(_merge, "gram long, around long, least int, most int")
    if not hot.isEmpty():
        partly = partly.unionByName(_counted(docs, kinds.join(hot, "gram", "left_semi")))
    judged = saved(kinds.select("gram", "around", "copies").join(partly, ["gram", "around"], "left")
                   .where("copies > 1 or most is not null"), "repeated-kinds")
    whole = F.col("copies") > 1
    ends = open_.join(judged, ["gram", "around"]).select(
        "doc_id", "text_key", F.when(whole, F.col("first")).otherwise(F.col("at") - F.col("most")).alias("start"),
        F.when(whole, F.col("last")).otherwise(F.col("at") - F.col("least") + WIDTH).alias("end"))
    return ends.unionByName(shared.where("alike").select("doc_id", "text_key", F.col("first").alias("start"), F.col("last").alias("end")))


def _cut(batches):
    for batch in batches:
        out = []
        for text, spans in zip(as_bytes(batch["text"]), batch["spans"].to_pylist(), strict=True):
            depth = np.zeros(len(text) + 1, np.int64)
            if spans:
                np.add.at(depth, [s["start"] for s in spans], 1)
                np.add.at(depth, [s["end"] for s in spans], -1)
            gone = np.cumsum(depth)[:-1] > 0
            edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
            out.append((len(text), int(gone.sum()), edges, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every row of ``docs``.

    ``kept`` holds the remaining UTF-8 bytes.  All copies of a repeated string
    go, the first included, and matches never cross documents.  Null and empty
    texts have no bytes, and texts under 200 bytes stay whole; a repeated row
    repeats all its strings.
    """
    share_package(docs.sparkSession)
    docs = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("text_key", F.xxhash64("text")))
    spans = repeated_spans(docs).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    left = map_texts(docs.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans"), _cut,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
