"""Text cleaning.

Source files pad values with spaces and tabs, so trimming removes the ASCII white
space set, not only the space character that Spark's ``trim`` handles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text value.
WHITESPACE = " \t\n\r\f\u000b"


def clean_text(col: Column | str) -> Column:
    """Strip leading and trailing white space; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = clean_text(col)
    return c.isNull() | (c == F.lit(""))


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Accents are kept. Words start only after a space, so ``santa-fe`` gives
    ``Santa-fe``.
    """
    return F.initcap(F.col(col) if isinstance(col, str) else col)
