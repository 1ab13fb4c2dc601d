"""Numeric helpers shared by the rating jobs and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale that item-based predictions are clamped to.
RATING_MIN = 1.0
RATING_MAX = 5.0

# Relative tolerance under which a Pearson radicand counts as zero.  Sums of
# fractional ratings lose precision in the moment formula, so an exact test
# for zero would turn constant columns into huge noisy weights.
RADICAND_TOLERANCE = 1e-12


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(c, digits)


def quantize(c: Column, digits: int = 6) -> Column:
    """Round a prediction half up to ``digits`` decimals before scoring it,
    so that float noise from summation order cannot move it across a bucket
    edge."""
    scale = float(10 ** digits)
    rounded = F.floor(c * scale + F.lit(0.5)) / F.lit(scale)
    # floor() yields a 64-bit integer: keep NaN, infinities and values too
    # large to need rounding as they are.
    return F.when(F.isnan(c) | (F.abs(c) >= F.lit(1e12)), c).otherwise(rounded)


def clamp_ratio(num: Column, den: Column, low: float = RATING_MIN, high: float = RATING_MAX) -> Column:
    """The clamped weighted average ``num / den``; 1.0 when there is no
    denominator or it is zero."""
    ratio = num / den
    return (
        F.when(den.isNull() | (den == 0), F.lit(low))
        .otherwise(F.greatest(F.lit(low), F.least(F.lit(high), ratio)))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or zero."""
    return F.when(den.isNotNull() & (den != 0), num / den)


def pearson_from_moments(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
                         tolerance: float = RADICAND_TOLERANCE) -> Column:
    """Pearson correlation from the six co-moment sums.

    ``(n*Sxy - Sx*Sy) / (sqrt(n*Sxx - Sx^2) * sqrt(n*Syy - Sy^2))``, and 0.0 when
    either radicand is at most ``tolerance * n * S..`` -- so a single co-rater,
    or a side with no variance, gives 0.0.
    """
    rx = n * sxx - sx * sx
    ry = n * syy - sy * sy
    degenerate = (rx <= F.lit(tolerance) * n * sxx) | (ry <= F.lit(tolerance) * n * syy)
    return F.when(degenerate, F.lit(0.0)).otherwise((n * sxy - sx * sy) / (F.sqrt(rx) * F.sqrt(ry)))


def error_bucket(abs_error: Column, buckets: int = 5) -> Column:
    """One-star error bucket: k for k <= e < k+1, the last bucket for larger
    errors and NaN."""
    last = buckets - 1
    return (
        F.when(F.isnan(abs_error) | (abs_error >= last), F.lit(last))
        .otherwise(F.floor(abs_error).cast("int"))
    )


def java_double_text(c: Column) -> Column:
    """A double as JVM text: plain for 1e-3 <= |x| < 1e7, else scientific."""
    return c.cast("string")
