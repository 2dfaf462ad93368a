"""Upserting new event versions into a published table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tickframe.schema import EVENT_KEY


def merge_versions(target: DataFrame, source: DataFrame, order: Sequence[str],
                   source_wins_ties: bool = True) -> DataFrame:
    """Target rows upserted with source rows: one row per event key of either.

    The kept row has the greatest ``arrival_tm`` (NULL loses); on a tie a
    source row beats a target row, then the greatest ``order`` columns win,
    NULLs last.  Exact repeats collapse.  The result carries ``_from_source``
    (the winner came from the source) and ``_changed`` (it differs from the
    version the target held for the key).

    With ``source_wins_ties`` off, equal arrivals are decided by the
    ``order`` columns alone, so the result does not depend on which rows came
    in which batch (the end-of-day rule).

    Both choices are grouped maxima over structs (NULL sorts lowest), so
    Spark combines them before the shuffle and even a key with a huge number
    of copies costs one row per task.  ``order`` must start with
    ``arrival_tm``; the event key and ``order`` together are all columns.
    """
    rest = [c for c in order if c != "arrival_tm"]
    version = [F.col("arrival_tm")] + [F.col(c) for c in rest]
    t = target.select(*EVENT_KEY, *order, F.lit(0).alias("_src"))
    s = source.select(*EVENT_KEY, *order, F.lit(1).alias("_src"))
    values = [F.col(c).alias(f"v{i}") for i, c in enumerate(rest)]
    ranked = ([F.col("_src").alias("src")] + values) if source_wins_ties else (values + [F.col("_src").alias("src")])
    best = t.unionByName(s).groupBy(*EVENT_KEY).agg(
        F.max(F.struct(F.col("arrival_tm").alias("a"), *ranked)).alias("_win"),
        F.max(F.when(F.col("_src") == 0, F.struct(*[c.alias(f"v{i}") for i, c in enumerate(version)])))
        .alias("_old"))
    winner = F.struct(F.col("_win.a").alias("v0"), *[F.col(f"_win.v{i}").alias(f"v{i + 1}")
                                                     for i in range(len(rest))])
    return best.select(
        *EVENT_KEY, F.col("_win.a").alias("arrival_tm"),
        *[F.col(f"_win.v{i}").alias(c) for i, c in enumerate(rest)],
        (F.col("_win.src") == 1).alias("_from_source"),
        (F.col("_old").isNull() | ~F.col("_old").eqNullSafe(winner)).alias("_changed"))


def changed_dates(merged: DataFrame) -> DataFrame:
    """Business dates that receive a new or changed row."""
    return merged.where(F.col("_changed")).select("trade_dt").distinct()
