"""Exact means, reproducible rounding and modal gaps as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.functions.parsing import _col, nan_to_null

# Fractions are summed as 64-bit integers in units of 1e-8.
FRACTION_UNITS = 100_000_000


def exact_sum(c: Column | str, times: Column | int = 1) -> Column:
    """Sum of a double column, each value taken ``times`` times; NULL and NaN are skipped.

    Whole parts and fractions are summed apart. Whole numbers add up exactly in doubles
    and fractions in longs, so the sum doesn't depend on how rows were split across
    partitions (whole parts beyond 2**53 in total are rounded), and no value is too large.
    :func:`merged_sum` adds such sums up, :func:`mean_of` takes their mean.
    """
    value = nan_to_null(c)
    whole = F.rint(value)
    # The fraction of an infinite value isn't a number.
    fraction = F.rint(F.nanvl(value - whole, F.lit(0.0)) * F.lit(float(FRACTION_UNITS))).cast("long")
    return F.struct(F.sum(whole * times).alias("whole"), F.sum(fraction * times).alias("fraction"))


def merged_sum(total: Column | str) -> Column:
    """Sum of several groups' :func:`exact_sum`."""
    return F.struct(F.sum(_col(total)["whole"]).alias("whole"),
                    F.sum(_col(total)["fraction"]).alias("fraction"))


def exact_count(c: Column | str) -> Column:
    """Values counted by :func:`exact_sum`."""
    return F.count(nan_to_null(c))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from an :func:`exact_sum` and its :func:`exact_count`; NULL for none."""
    units = F.lit(float(FRACTION_UNITS))
    total = _col(total)
    value = (total["whole"] * units + total["fraction"].cast("double")) / units
    return F.try_divide(value, _col(count).cast("double"))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Scale, round half to even on the double, scale back (NumPy style).

    ``0.575`` gives ``0.57`` because the double is just below the half, where
    ``round`` and ``bround`` on a decimal would give ``0.58``.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def gaps_of_sorted(sorted_values: Column | str) -> Column:
    """Differences between consecutive elements of a sorted array."""
    a = _col(sorted_values)
    n = F.size(a)
    return F.zip_with(F.slice(a, 2, F.greatest(n - 1, F.lit(0))),
                      F.slice(a, 1, F.greatest(n - 1, F.lit(0))),
                      lambda later, earlier: later - earlier)


def modal_value(sorted_values: Column | str, zeros: Column | int | None = None) -> Column:
    """Most frequent element of an ascending array, ties to the smaller value.

    ``zeros`` adds that many extra occurrences of 0 ahead of the array (used for
    gaps between repeated readings, which are all 0 and smaller than any other
    gap). Returns NULL when there is nothing to count.
    """
    a = _col(sorted_values)
    z = F.lit(0) if zeros is None else (F.lit(zeros) if isinstance(zeros, int) else zeros)
    z = z.cast("long")
    init = F.struct(
        F.when(z > 0, F.lit(0).cast("long")).alias("best"),
        z.alias("best_n"),
        F.when(z > 0, F.lit(0).cast("long")).alias("cur"),
        z.alias("cur_n"),
    )

    def step(acc, x):
        x = x.cast("long")
        cur_n = F.when(acc["cur"] == x, acc["cur_n"] + 1).otherwise(F.lit(1).cast("long"))
        better = cur_n > acc["best_n"]
        return F.struct(
            F.when(better, x).otherwise(acc["best"]).alias("best"),
            F.when(better, cur_n).otherwise(acc["best_n"]).alias("best_n"),
            x.alias("cur"),
            cur_n.alias("cur_n"),
        )

    return F.aggregate(a, init, step, lambda acc: acc["best"])


def modal_count(sorted_values: Column | str, zeros: Column | int | None = None) -> Column:
    """Occurrences of the value :func:`modal_value` returns (0 when none)."""
    a = _col(sorted_values)
    z = F.lit(0) if zeros is None else (F.lit(zeros) if isinstance(zeros, int) else zeros)
    z = z.cast("long")
    init = F.struct(z.alias("best_n"),
                    F.when(z > 0, F.lit(0).cast("long")).alias("cur"),
                    z.alias("cur_n"))

    def step(acc, x):
        x = x.cast("long")
        cur_n = F.when(acc["cur"] == x, acc["cur_n"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(F.greatest(acc["best_n"], cur_n).alias("best_n"),
                        x.alias("cur"), cur_n.alias("cur_n"))

    return F.aggregate(a, init, step, lambda acc: acc["best_n"])
