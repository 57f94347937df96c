"""Day-first dates, month ids and the price-index timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import clean_text

# A day-first date: 1-2 digit day, 1-2 digit month, 4-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# The price-index timestamp: ISO date, 1-2 digit hour, minutes and seconds.
INDEX_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def day_first_date(col: Column | str) -> Column:
    """Parse ``d/M/yyyy`` or ``dd/MM/yyyy`` into a date; impossible days give null.

    ISO dates, two-digit years and anything else also give null.
    """
    c = clean_text(col)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def month_id(date_col: Column | str) -> Column:
    """``year * 100 + month`` of a date as ``bigint``; null for a null date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 100 + F.month(d)).cast("bigint")


def index_timestamp(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd H:mm:ss`` into a timestamp without time zone; else null.

    The parts are assembled directly, so the session time zone plays no role.
    """
    c = clean_text(col)
    parts = F.split(c, r"[- :]")
    stamp = F.try_make_timestamp_ntz(
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        F.get(parts, 2).try_cast("int"),
        F.get(parts, 3).try_cast("int"),
        F.get(parts, 4).try_cast("int"),
        F.get(parts, 5).try_cast("decimal(16,6)"),
    )
    return F.when(c.rlike(INDEX_TIMESTAMP_PATTERN), stamp)
