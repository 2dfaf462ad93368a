"""Column expressions built only from Spark's own functions (JVM side, codegen)."""
from tickframe.functions.timecols import epoch_micros, epoch_seconds, floor_to, from_epoch_seconds
from tickframe.functions.decimals import with_exact_mean

__all__ = ["epoch_micros", "epoch_seconds", "floor_to", "from_epoch_seconds", "with_exact_mean"]
