"""Format checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import clean_text

# Argentine tax id: 2 digits, dash, 7 or 8 digits, dash, 1 digit (format only).
TAX_ID_PATTERN = r"^[0-9]{2}-[0-9]{7,8}-[0-9]\z"


def tax_id_is_valid(col: Column | str) -> Column:
    """True for a well-formed tax id, false otherwise, null when the id is null."""
    return clean_text(col).rlike(TAX_ID_PATTERN)
