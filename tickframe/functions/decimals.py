"""Exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for whole decimals ``a`` and positive ``b``.

    Spark divides decimals at a bounded scale with half-up rounding, so the
    floor of that quotient can be one too high just below an integer; the
    remainder check corrects it.  ``a`` and ``b`` should be plain column
    references, as each appears more than once.
    """
    q0 = F.floor(a / b).cast("decimal(38,0)")
    return F.when(a - q0 * b < 0, q0 - 1).otherwise(q0).cast("decimal(38,0)")


def with_exact_mean(df: DataFrame, total: str, count: str, out: str, in_scale: int = 4,
                    out_scale: int = 8, out_type: str = "decimal(22,8)") -> DataFrame:
    """Add ``out`` = ``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` is an exact decimal sum of values with ``in_scale`` places and
    ``count`` their number; ``out`` is NULL when ``count`` is 0.  Spark's own
    decimal average divides at an intermediate scale and casts afterwards,
    which can round twice; this works on whole units so the result is the
    correctly rounded mean.  Each step is its own projection so that no
    sub-expression is evaluated more than once per row.
    """
    shift = 10 ** (out_scale - in_scale)
    step = df.withColumns({
        "_mn": F.col(count).cast("decimal(20,0)"),
        "_mu": (F.col(total) * F.lit(10 ** in_scale)).cast("decimal(38,0)"),
    })
    step = step.withColumn("_mq0", F.floor(F.col("_mu") / F.col("_mn")).cast("decimal(38,0)"))
    step = step.withColumn("_mr0", (F.col("_mu") - F.col("_mq0") * F.col("_mn")).cast("decimal(38,0)"))
    # floor(units / n) and the remainder 0 <= r < n
    step = step.withColumns({
        "_mq": F.when(F.col("_mr0") < 0, F.col("_mq0") - 1).otherwise(F.col("_mq0")).cast("decimal(38,0)"),
        "_mr": F.when(F.col("_mr0") < 0, F.col("_mr0") + F.col("_mn")).otherwise(F.col("_mr0"))
                .cast("decimal(38,0)"),
        "_m2n": (F.col("_mn") * F.lit(2)).cast("decimal(38,0)"),
    })
    step = step.withColumn("_msr", (F.col("_mr") * F.lit(2 * shift)).cast("decimal(38,0)"))
    # Round q + r/n to out_scale places, ties away from zero.
    step = step.withColumns({
        "_mup": (F.col("_msr") + F.col("_mn")).cast("decimal(38,0)"),
        "_mdn": (F.col("_mn") - F.col("_msr")).cast("decimal(38,0)"),
    })
    step = step.withColumns({
        "_mup": _floor_div(F.col("_mup"), F.col("_m2n")),
        "_mdn": -_floor_div(F.col("_mdn"), F.col("_m2n")),
    })
    frac = F.when(F.col("_mu") >= 0, F.col("_mup")).otherwise(F.col("_mdn"))
    # (37 - s) + s + 1 = 38 digits: the product keeps all out_scale places.
    whole = (F.col("_mq") * F.lit(shift) + frac).cast(f"decimal({37 - out_scale},0)")
    value = (whole * F.lit(Decimal(1).scaleb(-out_scale))).cast(out_type)
    step = step.withColumn(out, F.when(F.col(count) > 0, value))
    return step.drop("_mn", "_mu", "_mq0", "_mr0", "_mq", "_mr", "_m2n", "_msr", "_mup", "_mdn")
