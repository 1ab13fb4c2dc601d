"""Survey salary cleaning and the two legacy integer-conversion rules.

Survey answers arrive as free text.  A salary is *usable* when its text is not
NULL and is neither the form's missing marker ``NA`` nor a bare ``0``; the test
is on text, so ``00`` and ``0.00`` are usable.  The annual amount follows the
pay period:

* ``Monthly`` and ``Weekly`` amounts are read as a 64-bit float, multiplied by
  12 or 52, saturated to the 32-bit range and truncated toward zero.
* Every other period (``Yearly``, unknown text, NULL) reads the text as an
  integer: the fraction is dropped, and a value past 32 bits has no amount.

Both rules are written with ``try_cast`` and explicit guards so that they give
the same answers whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salary texts that mean "no salary" in the survey form.
MISSING_SALARY_TEXTS = ["NA", "0"]

# Pay-period text that the form uses for "not answered"; it reads as yearly.
PERIOD_NOT_ANSWERED = "NA"
DEFAULT_PERIOD = "Yearly"

# Multipliers from a pay period to a year.  Period names are case-sensitive.
PERIODS_PER_YEAR = {"Monthly": 12, "Weekly": 52}

# Patterns end with \z (the very end of the text): a Java-regex "$" would also
# accept text that ends in a line break.

# Text accepted by the integer rule: optional sign, digits with an optional dot
# and fraction, or a bare fraction.
INTEGER_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)\z"

# Text accepted by the float rule: an ASCII decimal with an optional exponent,
# surrounded by any number of spaces.
FLOAT_TEXT_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def strip_commas(c: Column) -> Column:
    """Remove every comma; nothing else changes (no trimming, no case folding)."""
    return F.regexp_replace(c, ",", "")


def is_usable_salary(c: Column) -> Column:
    """True when the salary text is present and not a missing marker."""
    return c.isNotNull() & ~c.isin(*MISSING_SALARY_TEXTS)


def pay_period(salary_type: Column) -> Column:
    """The pay period: ``NA`` reads as ``Yearly``; NULL stays NULL."""
    return F.when(salary_type == PERIOD_NOT_ANSWERED, F.lit(DEFAULT_PERIOD)).otherwise(salary_type)


def lenient_int(text: Column) -> Column:
    """Read decimal text as a 32-bit integer, dropping any fraction.

    Text that is not a plain decimal gives NULL, an empty or sign-only whole
    part gives 0, and a whole part outside 32 bits gives NULL.
    """
    whole = F.regexp_replace(text, r"[.][0-9]*\z", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), whole.try_cast("int"))


def saturating_int(x: Column) -> Column:
    """Convert a double to a 32-bit integer: NaN gives 0, values saturate,
    fractions truncate toward zero, NULL stays NULL."""
    clamped = F.greatest(F.lit(float(INT32_MIN)), F.least(F.lit(float(INT32_MAX)), x))
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(x), F.lit(0))
        .otherwise(clamped.cast("int"))
    )


def lenient_double(text: Column) -> Column:
    """Read an ASCII decimal (optional exponent, surrounding spaces) as a double."""
    return F.when(text.rlike(FLOAT_TEXT_PATTERN), F.trim(text).try_cast("double"))


def annualize_salary(text: Column, period: Column) -> Column:
    """The 32-bit annual amount of a cleaned salary text for a pay period."""
    factor = None
    for name, k in PERIODS_PER_YEAR.items():
        factor = (F.when(period == name, F.lit(k)) if factor is None
                  else factor.when(period == name, F.lit(k)))
    scaled = saturating_int(lenient_double(text) * factor)
    return F.when(factor.isNotNull(), scaled).otherwise(lenient_int(text))


def quarantine_reason(text: Column, period: Column) -> Column:
    """Why a usable salary yields no annual amount.

    ``out_of_range`` is a well-formed integer text whose whole part lies past
    32 bits under the integer rule; anything else is ``not_a_number``.
    """
    periodic = period.isin(*PERIODS_PER_YEAR.keys())
    integer_rule_shape = text.rlike(INTEGER_TEXT_PATTERN) & ~F.coalesce(periodic, F.lit(False))
    return F.when(integer_rule_shape, F.lit("out_of_range")).otherwise(F.lit("not_a_number"))
