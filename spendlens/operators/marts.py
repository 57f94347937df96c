"""Pre-aggregated spend marts and the monthly executive KPI table.

All marts read VALID invoices: a positive amount and a parsed date. Orphan
invoices (unknown supplier) and null departments stay in as their own groups.
The fact holds one row per invoice id, so invoice counts are plain row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import currency  # registers the fact view
from spendlens.operators import sqltext as q

LIMIT_USD = 15000


def valid_rows(fact: DataFrame) -> DataFrame:
    """Invoices with a positive amount and a parsed date."""
    return fact.filter(F.col("monto_positivo") & F.col("fecha_ok"))


def auditable_rows(fact: DataFrame) -> DataFrame:
    """VALID invoices of a known supplier."""
    return valid_rows(fact).filter(F.col("fk_valido"))


def as_double(col) -> F.Column:
    return col.cast("double")


def spend_by_category_period(fact: DataFrame) -> DataFrame:
    """Monthly spend per category: counts, nominal and constant-dollar totals, mean ticket."""
    return valid_rows(fact).groupBy(
        "category", "periodo", "year", "year_month_label", "quarter_label"
    ).agg(
        F.count("id_factura").alias("invoice_count"),
        F.count_distinct("id_proveedor").alias("supplier_count"),
        F.sum("monto_usd").alias("total_usd_nominal"),
        F.sum("monto_homogeneo_usd").alias("total_homogeneo_usd"),
        as_double(F.avg("monto_usd")).alias("avg_invoice_usd"),
    )


def spend_by_area_supplier(fact: DataFrame) -> DataFrame:
    """Spend per department and supplier: totals, first and last invoice, active months."""
    return valid_rows(fact).groupBy("area_interna", "id_proveedor", "supplier_name", "category").agg(
        F.count("id_factura").alias("invoice_count"),
        F.sum("monto_usd").alias("total_usd_nominal"),
        F.sum("monto_homogeneo_usd").alias("total_homogeneo_usd"),
        F.min("fecha").alias("primera_factura"),
        F.max("fecha").alias("ultima_factura"),
        F.count_distinct("periodo").alias("periodos_activos"),
    )


def executive_kpi_summary(fact: DataFrame, limit_usd: float = LIMIT_USD) -> DataFrame:
    """Monthly executive KPIs over VALID invoices.

    Months without a CPI row form one group with null labels. The above-limit
    spend is null in a month with no invoice over the limit.
    """
    above = F.col("monto_usd") > limit_usd
    return valid_rows(fact).groupBy("year", "month_num", "year_month_label", "quarter_label").agg(
        F.count("id_factura").alias("invoice_count"),
        F.count_distinct("id_proveedor").alias("supplier_count"),
        F.count_distinct("area_interna").alias("area_count"),
        F.sum("monto_usd").alias("raw_usd_spend"),
        F.sum("monto_homogeneo_usd").alias("homogeneous_usd_spend"),
        as_double(F.avg("monto_usd")).alias("avg_invoice_usd"),
        as_double(F.avg("monto_homogeneo_usd")).alias("avg_invoice_homogeneo_usd"),
        F.count_if(above).alias("invoices_above_15k"),
        F.sum(F.when(above, F.col("monto_usd"))).alias("spend_above_15k_usd"),
    )


def executive_kpi_summary_base(fact: DataFrame, limit_usd: float = LIMIT_USD) -> DataFrame:
    """The earlier form of the KPI table: no constant-dollar mean, Spanish names for
    the above-limit columns."""
    return executive_kpi_summary(fact, limit_usd).select(
        "year",
        "month_num",
        "year_month_label",
        "quarter_label",
        "invoice_count",
        "supplier_count",
        "area_count",
        "raw_usd_spend",
        "homogeneous_usd_spend",
        "avg_invoice_usd",
        F.col("invoices_above_15k").alias("facturas_sobre_15k"),
        F.col("spend_above_15k_usd").alias("spend_sobre_15k_usd"),
    )


# Checking statements (DuckDB SQL over the raw tables) of the marts.
q.register_view("valid_fact", "SELECT * FROM fact_invoices WHERE monto_positivo AND fecha_ok",
                ("fact_invoices",))

SPEND_BY_CATEGORY_PERIOD_SQL = q.statement("""
  SELECT category, periodo, year, year_month_label, quarter_label,
         count(DISTINCT id_factura) AS invoice_count, count(DISTINCT id_proveedor) AS supplier_count,
         CAST(sum(monto_usd) AS DECIMAL(28,4)) AS total_usd_nominal,
         CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS total_homogeneo_usd,
         CAST(avg(monto_usd) AS DOUBLE) AS avg_invoice_usd
  FROM valid_fact GROUP BY ALL""", ("valid_fact",))

SPEND_BY_AREA_SUPPLIER_SQL = q.statement("""
  SELECT area_interna, id_proveedor, supplier_name, category,
         count(DISTINCT id_factura) AS invoice_count,
         CAST(sum(monto_usd) AS DECIMAL(28,4)) AS total_usd_nominal,
         CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS total_homogeneo_usd,
         min(fecha) AS primera_factura, max(fecha) AS ultima_factura,
         count(DISTINCT periodo) AS periodos_activos
  FROM valid_fact GROUP BY ALL""", ("valid_fact",))

q.register_view("executive_kpi_summary", """
  SELECT year, month_num, year_month_label, quarter_label,
         count(DISTINCT id_factura) AS invoice_count, count(DISTINCT id_proveedor) AS supplier_count,
         count(DISTINCT area_interna) AS area_count,
         CAST(sum(monto_usd) AS DECIMAL(28,4)) AS raw_usd_spend,
         CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS homogeneous_usd_spend,
         CAST(avg(monto_usd) AS DOUBLE) AS avg_invoice_usd,
         CAST(avg(monto_homogeneo_usd) AS DOUBLE) AS avg_invoice_homogeneo_usd,
         CAST(count(*) FILTER (WHERE monto_usd > 15000) AS BIGINT) AS invoices_above_15k,
         CAST(sum(monto_usd) FILTER (WHERE monto_usd > 15000) AS DECIMAL(28,4)) AS spend_above_15k_usd
  FROM valid_fact GROUP BY ALL""", ("valid_fact",))

EXECUTIVE_KPI_SUMMARY_SQL = q.statement("SELECT * FROM executive_kpi_summary", ("executive_kpi_summary",))
EXECUTIVE_KPI_SUMMARY_BASE_SQL = q.statement("""
  SELECT year, month_num, year_month_label, quarter_label, invoice_count, supplier_count, area_count,
         raw_usd_spend, homogeneous_usd_spend, avg_invoice_usd,
         invoices_above_15k AS facturas_sobre_15k, spend_above_15k_usd AS spend_sobre_15k_usd
  FROM executive_kpi_summary""", ("executive_kpi_summary",))
