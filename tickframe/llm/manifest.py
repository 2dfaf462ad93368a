"""A Merkle tree over documents, with the proof that each one belongs to it.

The leaves of a source are ranked by ``doc_id``; each node of its tree is
labelled with the interval of leaf ranks it covers.  A node's ancestors are then
the nodes whose intervals contain its own, found level by level with a join on
the interval's bucket, and its siblings are what remains of the parent's
interval without it.  The tops of all sources are the leaves of one more tree,
whose top is the digest of the whole dataset.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickframe.llm.storage import saved

#: Nodes that one digest covers.
FANOUT = 16
STEP = "struct<left string, right string>"


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(text: Column) -> Column:
    """Digest of a document with the given ``text``: every field with its length in bytes, ``-`` for a missing one."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]))


def ranked(rows: DataFrame, tree: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) within ``tree`` by ``order``, and the tree's number of ``leaves``.

    Rows are dealt to tasks by ranges of the whole order, so a tree that holds
    most rows is spread over many tasks; only the number of rows per tree and
    task is summed up in one place.
    """
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    numbered = saved(sorted_rows.withColumn("number", F.monotonically_increasing_id()), name)
    part = F.shiftright("number", 33).alias("part")
    parts = numbered.groupBy(tree, part).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(tree).orderBy("part")
    offset = F.sum("rows").over(before) - F.col("rows") - F.col("first")
    parts = parts.select(tree, "part", offset.alias("offset"), F.sum("rows").over(Window.partitionBy(tree)).alias("leaves"))
    return (numbered.withColumn("part", part).join(parts, [tree, "part"])
            .withColumn("rank", F.col("number") + F.col("offset")).drop("number", "part", "offset"))


def _bucket(level: int) -> Column:
    """Which node of ``level`` covers the interval that starts at ``lo``."""
    return F.floor(F.col("lo") / F.lit(FANOUT ** level)).cast("long")


def build_levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The nodes of all trees, one table per level: ``tree, lo, hi, digest, width``, above the leaves also ``children``.

    ``leaves`` holds ``tree, rank, digest, leaves`` and any other columns.
    ``lo`` and ``hi`` bound the leaf ranks that a node covers, ``width`` is the
    number of nodes of its tree on this level (1: the top), and ``children``
    lists the nodes right below.
    """
    levels = [leaves.withColumn("lo", F.col("rank")).withColumnsRenamed({"rank": "hi", "leaves": "width"})]
    widest = levels[0].agg(F.max("width")).first()[0] or 0
    while widest > 1:
        runs = (levels[-1].where("width > 1").groupBy("tree", _bucket(len(levels)).alias("bucket"))
                .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"), F.max("width").alias("width")))
        levels.append(saved(runs.select(
            "tree", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            _digest(F.array_join("children.digest", "")).alias("digest"),
            F.ceil(F.col("width") / FANOUT).cast("long").alias("width"), "children"), f"{name}-level"))
        widest = -(-widest // FANOUT)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the top node of every tree."""
    found = [level.where("width = 1").select("tree", "digest") for level in levels]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _below(parents: DataFrame, nodes: DataFrame, level: int, carried: list[str]) -> DataFrame:
    """``nodes`` of ``level`` with what their parents carry; the nodes beside them come first on their way up."""
    inherited = [c for c in carried if c != "way_up"]
    above = parents.select("tree", _bucket(level + 1).alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                           F.col("children").alias("family"), F.col("way_up").alias("above"), *inherited)
    lo, hi = F.col("lo"), F.col("hi")
    joined = (nodes.withColumn("bucket", _bucket(level + 1)).join(above, ["tree", "bucket"])
              .where((F.col("from") <= lo) & (hi <= F.col("to"))))
    step = F.struct(F.array_join(F.filter("family", lambda node: node["hi"] < lo)["digest"], "").alias("left"),
                    F.array_join(F.filter("family", lambda node: node["lo"] > hi)["digest"], "").alias("right"))
    return joined.select(*nodes.columns, F.concat(F.array(step), "above").alias("way_up"), *inherited)


def ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``way_up``: the digests left and right of each node between the leaf and the root.

    ``tops`` holds ``tree, way_up`` and any other columns of the top of every
    tree; the leaves get these columns too.
    """
    carried, reached = [c for c in tops.columns if c != "tree"], None
    for level in reversed(range(len(levels))):
        found = levels[level].where("width = 1").join(tops, "tree").select(*levels[level].columns, *carried)
        if reached is not None:
            found = found.unionByName(_below(reached, levels[level].where("width > 1"), level, carried))
        reached = found
    return reached


def folded(leaf: Column, way_up: Column) -> Column:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    return F.aggregate(way_up, leaf, lambda node, step: _digest(F.concat(step["left"], node, step["right"])))


def proof_text(way_up: Column) -> Column:
    """All digests beside a leaf's way up, level by level, left to right."""
    return F.array_join(F.transform(way_up, lambda step: F.concat(step["left"], step["right"])), "")


def document_proofs(docs: DataFrame, claimed_text: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, way_up, claimed_leaf`` of every row of ``docs``.

    ``leaf`` is the digest of the whole row, ``subroot`` that of its source and
    ``root`` that of all documents.  ``way_up`` lists the digests beside the
    row's own on every level, which prove that it belongs to ``root``.
    ``claimed_leaf`` is the digest that the row has with ``claimed_text``
    instead of its text; it leads to ``root`` only if nothing was changed.

    Sources are ordered by the bytes of their names, a missing one first;
    within a source a missing ``doc_id`` comes first and rows with equal ids are
    ordered by their digests.  Without documents there are no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = saved(docs.select("doc_id", tree.alias("tree"), leaf_digest(F.col("text")).alias("digest"),
                               leaf_digest(F.col("text") if claimed_text is None else claimed_text).alias("claimed_leaf")), "manifest-leaves")
    levels = build_levels(ranked(leaves, "tree", ["doc_id", "digest"], "manifest-ranked"), "manifest")
    sources = saved(tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "manifest-subroots")
    upper = build_levels(ranked(sources, "tree", ["name"], "manifest-sources"), "manifest-source")
    root = tops(upper).select("tree", F.array().cast(f"array<{STEP}>").alias("way_up"), F.col("digest").alias("root"))
    source_tops = saved(ways_up(upper, root).select(F.col("name").alias("tree"), "way_up", "root", F.col("digest").alias("subroot")),
                        "manifest-source-ways")
    return ways_up(levels, source_tops).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "way_up", "claimed_leaf")
