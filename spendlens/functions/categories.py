"""Purchasing categories.

Suppliers spell their category in many ways. The upper-cased, trimmed text is
looked up in the table below; anything else is title-cased and kept as its own
category. Accents are not folded, apart from the two unaccented spellings listed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import clean_text, title_case

# Upper-cased spelling -> canonical category (six categories, eight spellings).
CANONICAL_CATEGORIES = {
    "HARDWARE": "Hardware",
    "CONSULTORÍA": "Consultoría",
    "CONSULTORIA": "Consultoría",
    "LIMPIEZA": "Limpieza",
    "CATERING": "Catering",
    "MANTENIMIENTO": "Mantenimiento",
    "LIBRERÍA": "Librería",
    "LIBRERIA": "Librería",
}


def canonical_category(col: Column | str) -> Column:
    """Canonical category of a raw spelling; null stays null, empty stays empty."""
    c = clean_text(col)
    lookup = F.create_map(*[F.lit(x) for kv in CANONICAL_CATEGORIES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.upper(c)), title_case(c))
