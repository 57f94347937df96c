"""Invoice ids delivered more than once with contents that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import clean_text, is_blank, locale_decimal
from spendlens.operators.common import smallest_first
from spendlens.sources.raw import RAW_COLUMNS


def invoice_conflicts(raw: DataFrame) -> DataFrame:
    """One row per invoice id whose trimmed rows differ, with the amount that staging keeps.

    Values are compared as text, so ``7345`` and ``7345,00`` differ, and null differs from any text.
    Equal rows are counted together first. ``kept_usd`` is the amount of the smallest row, the one
    that staging picks; ``min_usd`` and ``max_usd`` show what was at stake.
    """
    columns = [name for name in RAW_COLUMNS["facturas"] if name != "id_factura"]
    rows = raw.filter(~is_blank("id_factura")).select(*(clean_text(name).alias(name) for name in ["id_factura", *columns]))
    versions = rows.groupBy("id_factura", *columns).agg(F.count(F.lit(1)).alias("copies"))
    differs = lambda name: (F.min(name) != F.max(name)) | ((F.count(name) > 0) & (F.count(name) < F.count(F.lit(1))))
    amount = locale_decimal("monto_usd", 18, 4)
    found = versions.groupBy("id_factura").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.array_compact(F.array(*(F.when(differs(name), F.lit(name)) for name in columns))).alias("changed_columns"),
        F.min(smallest_first([F.col(name) for name in columns])).alias("kept"),
        F.min(amount).alias("min_usd"),
        F.max(amount).alias("max_usd"),
    )
    kept = locale_decimal(F.col(f"kept.v{columns.index('monto_usd')}"), 18, 4).alias("kept_usd")
    return found.filter("version_count > 1").select(
        "id_factura", "row_count", "version_count", "changed_columns", kept, "min_usd", "max_usd"
    )
