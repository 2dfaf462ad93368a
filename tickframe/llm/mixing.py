"""Mixing sources to target weights.

Documents get hash-random keys.  Within a source they are ordered by key, the
running sum of their sizes is found in two steps (over key ranges, then inside
the one range where the budget ends), and the mix takes documents up to the
point where the source's budget is used up, after as many whole epochs as fit.
Only one row per source describes the cut, so no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickframe.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that a key range holds on average.
RANGE_ROWS = 8192
MAX_EPOCHS = 3


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``size`` in words, and a key from 0 to 2**62 - 1 that depends on the document alone.

    The text counts too, so that rows with a missing or repeated ``doc_id`` have keys of their own.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"size": size, "mix_key": F.shiftrightunsigned(key, 2)})


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Words each source shall give, from ``source, source_size, n_docs``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    share the words of all sources.  No target passes ``MAX_EPOCHS`` times its
    source; the excess goes to the others by weight.  With sources ordered by
    the level at which they fill up, the common level is the largest one that
    any prefix of full sources implies.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    full = F.col("source_size") * F.lit(float(MAX_EPOCHS))
    by_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes.withColumn("weight", weight)
            .withColumn("full_level", full / F.col("weight"))
            .withColumn("level", rest / open_weight)
            .withColumn("target", F.least(full, F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "full_level", "level"))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source: its target, whole ``epochs``, and where the last, partial one ends.

    Documents with a key below ``cut_key`` are taken once more; the one at
    ``cut_key`` gives ``cut_words`` more words.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = saved(
        source_targets(sizes, weights).withColumn("epochs", epochs)
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumn("range_width", F.ceil(F.lit(float(1 << 62)) / F.ceil(F.col("n_docs") / RANGE_ROWS)).cast("long")),
        "mixing-sources")
    named = sources.select(F.col("source").alias("of"), "rest", "range_width")
    keyed = (sized.join(named, F.col("source").eqNullSafe(F.col("of"))).where("rest > 0")
             .withColumn("key_range", F.floor(F.col("mix_key") / F.col("range_width"))))

    def crossing(df: DataFrame, group: list[str], key: str, start: F.Column) -> DataFrame:
        """The row of each group in whose size the remaining budget ends."""
        ahead = Window.partitionBy(*group).orderBy(key)
        end = start + F.sum("words").over(ahead)
        return (df.withColumn("end", end).withColumn("start", F.col("end") - F.col("words"))
                .where((F.col("start") < F.col("rest")) & (F.col("end") >= F.col("rest"))))

    ranges = crossing(keyed.groupBy("source", "rest", "key_range").agg(F.sum("size").alias("words")),
                      ["source"], "key_range", F.lit(0))
    ranges = ranges.select(F.col("source").alias("in_source"), F.col("key_range").alias("in_range"),
                           F.col("start").alias("range_start"))
    inside = (keyed.join(ranges, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("key_range") == F.col("in_range")))
              .groupBy("source", "rest", "range_start", "mix_key")
              .agg(F.sum("size").alias("words"), F.count("*").alias("copies")))
    cuts = crossing(inside, ["source"], "mix_key", F.col("range_start")).select(
        F.col("source").alias("of"), F.col("mix_key").alias("cut_key"),
        F.floor((F.col("rest") - F.col("start")) / F.col("copies")).alias("cut_words"))
    return saved(
        sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "cut_key", "cut_words"),
        "mixing-plan")


def taken_words(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every row of ``docs``.

    ``taken`` counts repeats: a document in a source taken 2.4 times gives two
    or three times its words.  A source's last document is cut where the
    budget ends, so the source's taken words are its rounded target.  Null and
    empty texts have size 0 and give nothing; rows of a null source form a
    source of their own.  Rows equal in ``doc_id`` and text are taken alike, so
    where the budget ends among n of them, up to n - 1 words are left over.
    """
    sized = saved(_sized(docs.select("doc_id", "text", "source"), seed).drop("text"), "mixing-sizes")
    return _with_taken(sized, mixing_plan(sized, weights)).select("doc_id", "size", "source_size", "target", "taken")


def _with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    last = (F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
            .when(F.col("mix_key") == F.col("cut_key"), F.least("size", "cut_words")).otherwise(0))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("taken", F.col("epochs") * F.col("size") + last).drop("plan_source"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0, row: str = "doc_id") -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row per epoch of a document.

    The document in which a source's budget ends appears once more with only
    the words that still fit (``n_chars`` follows, where there is such a column).
    ``row`` names the column that tells rows apart.
    """
    columns = docs.columns
    sizes = saved(_sized(docs.select(F.col(row).alias("doc_id"), "text", "source"), seed).drop("text"), "mixing-sizes")
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(row).alias("doc_id"), "text", "source")
    rows = _with_taken(_sized(inner, seed), mixing_plan(sizes, weights)).where("taken > 0")
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = rows.select("doc", "taken", "size", F.explode(F.sequence(F.lit(1), copies)).alias("epoch"))
    words = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words >= F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.greatest(words, F.lit(1)).cast("int")), ""))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {})
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns])
