"""Column expressions shared by the jobs. Everything here returns a ``Column``."""

from spendlens.functions.text import clean_text, title_case, is_blank
from spendlens.functions.numbers import locale_decimal, locale_percent, month_id_from_text
from spendlens.functions.dates import day_first_date, month_id, index_timestamp
from spendlens.functions.categories import CANONICAL_CATEGORIES, canonical_category
from spendlens.functions.labels import (
    feasibility_tier,
    alert_severity,
    concentration_risk,
    hhi_label,
    favoritism_severity,
    candidacy_status,
    TOP_CANDIDATE,
)
from spendlens.functions.validation import tax_id_is_valid

__all__ = [
    "clean_text",
    "title_case",
    "is_blank",
    "locale_decimal",
    "locale_percent",
    "month_id_from_text",
    "day_first_date",
    "month_id",
    "index_timestamp",
    "CANONICAL_CATEGORIES",
    "canonical_category",
    "feasibility_tier",
    "alert_severity",
    "concentration_risk",
    "hhi_label",
    "favoritism_severity",
    "candidacy_status",
    "TOP_CANDIDATE",
    "tax_id_is_valid",
]
