"""Money arithmetic: cents, tax and exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: Column | str, precision: int = 10) -> Column:
    """A double amount as ``decimal(precision, 2)``, rounded half away from zero.

    Rounding works on the amount's shortest decimal form, so 2.675 gives 2.68, as a
    database does when it stores the text of a floating-point parameter.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision + 2},2)").try_cast(f"decimal({precision},2)")


def tax_on(amount: Column | str, rate: float = 0.05) -> Column:
    """``rate`` times a double amount, rounded to cents by the product's exact binary value.

    Ties go to the even cent, as floating-point rounding does: 2.50 gives 0.12 and
    10.10 gives 0.51.  ``format_number`` formats the exact binary value with
    half-even rounding, which is that rule.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    text = F.call_function("format_number", a * F.lit(rate), F.lit("0.00"))
    return text.try_cast("decimal(10,2)")


def rounded_ratio(num: Column, den: Column, places: int, precision: int = 20) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Works in integer arithmetic (``div``), so no intermediate rounding can move a
    value across a tie.  Null when the denominator is null or zero.
    """
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    scale = 10**places
    # round(|n/d| * scale) half up == floor((2*|n|*scale + |d|) / (2*|d|))
    whole = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * scale) + F.abs(d),
        F.abs(d) * F.lit(2),
    )
    signed = F.when(F.signum(n) * F.signum(d) < 0, -whole).otherwise(whole)
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        value.cast(f"decimal({precision},{places})")
    )


def round_double(col: Column | str, places: int) -> Column:
    """A double rounded half away from zero to ``places`` decimals, by its actual value.

    ``round`` on a double rounds its shortest decimal text, so 0.5 * 37.37 (stored
    as 18.68499...) would become 18.69; scaling first keeps the stored value, so
    it becomes 18.68, while a true tie such as 0.125 still rounds away from zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)
