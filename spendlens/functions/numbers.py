"""Locale numbers.

The source files write numbers in the Argentine locale: ``.`` groups thousands and
``,`` marks decimals. The rule is applied literally: every ``.`` is deleted and
``,`` becomes the decimal point, so ``7.345,04`` and ``7345,04`` are 7345.04 while a
dot-decimal ``7345.04`` is read as 734504 (and ``1.430`` as 1430, which the exchange
rate file needs). Anything that is not then a number becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import clean_text


def _locale_to_plain(col: Column) -> Column:
    return F.replace(F.replace(col, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def locale_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Parse locale text into ``decimal(precision, scale)``, rounding half-up; else null."""
    c = clean_text(col)
    return _locale_to_plain(c).try_cast(f"decimal({precision},{scale})")


def locale_percent(col: Column | str, precision: int = 13, scale: int = 9) -> Column:
    """Parse a locale percentage such as ``3,5%`` into the fraction 0.035."""
    c = F.replace(clean_text(col), F.lit("%"), F.lit(""))
    wide = _locale_to_plain(c).try_cast("decimal(30,12)")
    return F.try_divide(wide, F.lit(100)).try_cast(f"decimal({precision},{scale})")


def month_id_from_text(col: Column | str) -> Column:
    """Read a trimmed ``YYYYMM`` text as a ``bigint`` month id; else null."""
    return clean_text(col).try_cast("bigint")
