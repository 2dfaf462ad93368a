"""Time-series operators: trailing averages, as-of matching, forward fill.

The two hot spots of market data are a symbol that carries a large share of
all rows and a day with a long series.  The operators below never put a whole
series into one task:

* the trailing average first reduces trades to one row per symbol and whole
  second (a partial aggregate before the shuffle), so the window that follows
  sees at most 86,400 rows per symbol and day however many trades there are;
* the as-of match splits each series into time buckets, resolves matches
  inside a bucket with a window, and puts the last earlier match in front of
  each bucket, from a per-bucket summary that is again bounded by the clock.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickframe.functions.decimals import with_exact_mean
from tickframe.functions.timecols import epoch_micros, epoch_seconds

# Buckets of rows without a time start here; they sort before every real
# bucket, as NULL times sort first.
NO_TIME_BUCKET = -(2 ** 62)
# Range of sequence numbers that shares a bucket among rows without a time.
NO_TIME_RANGE = 1024


def moving_average(trades: DataFrame, by: Sequence[str] = ("trade_dt", "symbol"),
                   time: str = "event_tm", value: str = "trade_pr", seconds: int = 1800,
                   out: str = "mov_avg_pr") -> DataFrame:
    """Trailing mean of ``value`` over whole seconds ``[s - seconds, s]``.

    Every row gets the exact mean (decimal(22,8), half-up) of the values of
    its ``by`` group whose whole second lies in the inclusive frame, so rows
    in one second share one average and see later rows of that second.  Rows
    without a time average over all time-less rows of their group.

    The frame sum is the difference of two running sums over the per-second
    table, which is linear in the number of seconds instead of seconds times
    frame length.
    """
    by = list(by)
    sec = "_sec"
    with_sec = trades.withColumn(sec, epoch_seconds(F.col(time)))
    per_second = (with_sec.groupBy(*by, sec)
                  .agg(F.sum(value).alias("_s"), F.count(value).alias("_n")))
    spec = Window.partitionBy(*by, F.col(sec).isNull()).orderBy(sec)
    upto = spec.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = spec.rangeBetween(Window.unboundedPreceding, -(seconds + 1))
    timed = F.col(sec).isNotNull()
    frame_s = F.when(timed, F.sum("_s").over(upto) - F.coalesce(F.sum("_s").over(before), F.lit(0))) \
        .otherwise(F.col("_s"))
    frame_n = F.when(timed, F.sum("_n").over(upto) - F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .otherwise(F.col("_n"))
    keys = by + [sec]
    frames = per_second.select(*[F.col(c).alias("_k" + c) for c in keys],
                               frame_s.alias("_fs"), frame_n.alias("_fn"))
    averages = with_exact_mean(frames, "_fs", "_fn", out).drop("_fs", "_fn")
    cond = [F.col(c).eqNullSafe(F.col("_k" + c)) for c in keys]
    joined = with_sec.join(averages, cond, "left")
    return joined.select(*trades.columns, out)


def _bucket(order: Sequence[str], bucket_seconds: int) -> Column:
    """Bucket of a row in a series ordered by a time and an integer sequence number.

    Buckets follow that order.  Rows without a time are cut by ranges of their
    sequence number, so that no task gets all of them.
    """
    time, sequence = order
    untimed = F.floor(F.col(sequence) / F.lit(NO_TIME_RANGE)).cast("long") + F.lit(NO_TIME_BUCKET + 2 ** 61)
    return F.coalesce(F.floor(epoch_seconds(F.col(time)) / F.lit(bucket_seconds)).cast("long"),
                      untimed, F.lit(NO_TIME_BUCKET).cast("long"))


def asof_backward(left: DataFrame, right: DataFrame, by: Sequence[str], order: Sequence[str],
                  values: Sequence[str], out: str = "_match", right_first_on_tie: bool = True,
                  bucket_seconds: int = 3600, series: DataFrame | None = None) -> DataFrame:
    """Attach to each left row the last right row at or before it.

    Rows are compared within ``by`` on the ``order`` columns (ascending, NULLs
    first).  When the whole order ties, ``right_first_on_tie`` decides
    whether the right row counts as earlier (at or before) or later (strictly
    before).  The result is ``left`` plus a struct column ``out`` holding the
    matched right row's ``order`` and ``values`` columns, NULL when there is
    none.  No tolerance limits the distance.

    ``series`` optionally holds per-``by`` attributes (for example a prior
    close), one row per ``by``; its columns are attached through the same
    per-bucket table, so they cost no extra shuffle of the left rows.

    Every row is shuffled once.  The per-bucket table takes a row for each
    bucket with rows, so buckets should be long enough to hold many of them.

    A NULL in a ``by`` column matches nothing; ``order`` is a time and an
    integer sequence number.
    """
    by, order, values = list(by), list(order), list(values)
    right = right.dropna(subset=by)
    bucket = "_bucket"
    kind = "_kind"
    state_fields = order + values
    left_kind, right_kind = (1, 0) if right_first_on_tie else (0, 1)

    r = right.select(
        *by, *order,
        _bucket(order, bucket_seconds).alias(bucket),
        F.lit(right_kind).alias(kind),
        F.struct(*[F.col(c) for c in state_fields]).alias("_state"),
    )
    l_rows = left.withColumn(bucket, _bucket(order, bucket_seconds)) \
                 .withColumn(kind, F.lit(left_kind))
    timeline = l_rows.unionByName(r, allowMissingColumns=True)

    # One row per (series, bucket) holding any row: the last right row inside
    # the bucket (left rows carry no state, which max ignores), then the last
    # one of all earlier buckets.  Partial aggregation keeps this small.
    buckets = timeline.groupBy(*by, bucket).agg(F.max("_state").alias("_last"))
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*by, bucket, F.last("_last", ignorenulls=True).over(earlier).alias("_state"))
    series_cols: list[str] = []
    if series is not None:
        series_cols = [c for c in series.columns if c not in by]
        carry = carry.join(series, by, "left")

    # What a bucket starts with is one more row of it, before all others: its
    # order columns are NULL and its kind is the lowest.
    first = carry.dropna("all", subset=["_state", *series_cols]).withColumn(kind, F.lit(-1))
    within = Window.partitionBy(*by, bucket) \
        .orderBy(*[F.col(c).asc_nulls_first() for c in order], F.col(kind)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = timeline.unionByName(first, allowMissingColumns=True).withColumns(
        {out: F.last("_state", ignorenulls=True).over(within),
         **{c: F.last(c, ignorenulls=True).over(within) for c in series_cols}})
    return matched.where(F.col(kind) == left_kind).select(*left.columns, out, *series_cols)


def sessions(df: DataFrame, by: Sequence[str], time: str, value: str, gap_seconds: int) -> DataFrame:
    """Activity sessions of each ``by`` group: ``start, end, n, high, low`` of ``value``.

    A row more than ``gap_seconds`` (at least 1) after the previous one starts
    a new session; rows without a time are left out.  No session can break
    inside a second, so rows are first reduced to one per second, and the
    window sees at most 86,400 rows per group and day.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    t, v = F.col(time), F.col(value)
    per_second = df.where(t.isNotNull()).groupBy(*by, epoch_seconds(t).alias("_s")).agg(
        F.min(t).alias("start"), F.max(t).alias("end"), F.count(F.lit(1)).alias("n"),
        F.max(v).alias("high"), F.min(v).alias("low"))
    in_order = Window.partitionBy(*by).orderBy("_s")
    quiet = epoch_micros(F.col("start")) - epoch_micros(F.lag("end").over(in_order))
    numbered = per_second.withColumn("_new", (quiet > F.lit(gap_seconds * 1_000_000)).cast("long")) \
        .withColumn("_session", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
    return numbered.groupBy(*by, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"),
        F.max("high").alias("high"), F.min("low").alias("low")).drop("_session")


def latest_per_member(df: DataFrame, by: Sequence[str], order: Sequence[str], member: str, values: Sequence[str],
                      out: str = "_latest", bucket_seconds: int = 60) -> DataFrame:
    """For every row, each member's latest row at or before it within ``by``.

    Gives one row per row of ``df`` and member (for example per exchange) that
    has such a row, itself included: the columns of ``df``, the member as
    ``of``, and a struct ``out`` of that member's ``order`` and ``values``.
    Rows without any member keep one row with both NULL; a NULL member counts
    for no row.

    Like ``asof_backward`` the series is cut into time buckets, with one
    carried-in state per bucket and member, so any number of members is only
    a matter of more rows.
    """
    by, order = list(by), list(order)
    rows = df.withColumn("_b", _bucket(order, bucket_seconds))
    state = F.struct(*[F.col(c) for c in [*order, *values]])
    last = rows.where(F.col(member).isNotNull()).groupBy(*by, "_b", F.col(member).alias("of")).agg(F.max(state).alias("_last"))
    since = last.groupBy(*by, "of").agg(F.min("_b").alias("_since"))
    earlier = Window.partitionBy(*by, "of").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.select(*by, "_b").distinct().join(since, by).where(F.col("_since") <= F.col("_b"))
               .join(last, [*by, "_b", "of"], "left")
               .select(*by, "_b", "of", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    # A range frame: rows of other members tied on the whole order count as
    # at or before.
    within = Window.partitionBy(*by, "_b", "of").orderBy(*[F.col(c).asc_nulls_first() for c in order]) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.last(F.when(F.col(member) == F.col("of"), state), ignorenulls=True).over(within)
    found = rows.join(carried, [*by, "_b"], "left").withColumn(out, F.coalesce(own, F.col("_carry")))
    return found.where(F.col(out).isNotNull() | F.col("of").isNull()).select(*df.columns, "of", out)


def ewma(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, alpha: float,
         bucket_seconds: int = 60, out: str = "ewma") -> DataFrame:
    """Exponentially weighted average of ``value`` along ``order`` within ``by``, in doubles.

    The first row of a group has its own value; each later one
    ``alpha * value + (1 - alpha) * previous``.  The recurrence is evaluated
    as a scan in three bounded steps instead of one pass over the group:

    1. a global row index per group from row numbers inside time buckets plus
       the row counts of earlier buckets;
    2. fixed-size chunks of that index, each solved in closed form with a
       running sum (the chunk length keeps the weights within double range);
    3. each chunk's start value from the two chunks before it; older chunks
       weigh less than ``exp(-300)`` and vanish in double precision.
    """
    import math

    by, order = list(by), list(order)
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    if alpha == 1:
        return df.withColumn(out, F.col(value).cast("double"))
    decay = 1.0 - alpha
    chunk = max(1, int(300 / -math.log(decay)))

    rows = df.withColumn("_b", _bucket(order, bucket_seconds))
    in_bucket = Window.partitionBy(*by, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = rows.withColumn("_k", F.row_number().over(in_bucket))
    sizes = rows.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    rows = rows.join(sizes.select(*by, "_b", "_off"), by + ["_b"])
    rows = rows.withColumn("_i", F.col("_off") + F.col("_k") - 1)            # 0-based index
    rows = rows.withColumn("_c", F.floor(F.col("_i") / F.lit(chunk))) \
               .withColumn("_j", F.col("_i") - F.col("_c") * F.lit(chunk) + 1)  # 1..chunk
    x = F.col(value).cast("double")
    in_chunk = Window.partitionBy(*by, "_c").orderBy("_j")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Local solution with start value 0: alpha * sum(x_i * d^(j - i)).
    rows = rows.withColumn("_s", F.lit(alpha) * F.sum(x * F.pow(F.lit(decay), -F.col("_j"))).over(running))
    rows = rows.withColumn("_local", F.pow(F.lit(decay), F.col("_j")) * F.col("_s"))
    ends = rows.groupBy(*by, "_c").agg(
        F.max(F.struct("_j", "_local")).alias("_end"),
        F.min(F.struct("_i", x.alias("x"))).alias("_first"))
    over_chunks = Window.partitionBy(*by).orderBy("_c")
    a1 = F.pow(F.lit(decay), F.lag("_end._j", 1).over(over_chunks))
    b1 = F.lag("_end._local", 1).over(over_chunks)
    b2 = F.lag("_end._local", 2).over(over_chunks)
    first_x = F.first("_first.x").over(over_chunks.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = (F.when(F.col("_c") == 0, first_x)
              .when(F.col("_c") == 1, b1 + a1 * first_x)
              .otherwise(b1 + a1 * b2))
    starts = ends.select(*by, "_c", start.alias("_y0"))
    rows = rows.join(starts, by + ["_c"])
    result = rows.withColumn(out, F.pow(F.lit(decay), F.col("_j")) * F.col("_y0") + F.col("_local"))
    return result.drop("_b", "_k", "_off", "_i", "_c", "_j", "_s", "_local", "_y0")
