"""Report functions: the explores of the BI model as DataFrame jobs.

The first five are requests to the explores, with a default for each; callers can
choose other dimensions, measures and filters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators import sqltext as q
from spendlens.operators import concentration, quality, sourcing  # register their views
from spendlens.operators.common import one_row
from spendlens.operators.explores import explore_query
from spendlens.operators.marts import valid_rows


def _report(name: str, tables: dict[str, DataFrame], by: tuple[str, ...], measures: tuple[str, ...] | None,
            where: Mapping[str, object] | None) -> DataFrame:
    return explore_query(tables.__getitem__, name, by, measures, where)


def spend_report(fact: DataFrame, suppliers_dim: DataFrame, categories_dim: DataFrame,
                 areas_dim: DataFrame, time_dim: DataFrame,
                 by: tuple[str, ...] = ("category", "area_interna", "year"),
                 measures: tuple[str, ...] | None = None,
                 where: Mapping[str, object] | None = None) -> DataFrame:
    """Spend explore grouped by ``by``, with the twelve spend measures or those chosen.

    Every fact row takes part (no validity filter) unless ``where`` narrows it;
    null group values form their own groups, so the groups add up to the fact.
    """
    tables = {"fact": fact, "dim_suppliers": suppliers_dim, "dim_categories": categories_dim,
              "dim_areas": areas_dim, "dim_time": time_dim}
    return _report("spend", tables, by, measures, where)


def alert_report(alerts: DataFrame, suppliers_dim: DataFrame, by: tuple[str, ...] = ("provincia", "severity"),
                 measures: tuple[str, ...] | None = None, where: Mapping[str, object] | None = None) -> DataFrame:
    """Alert explore: alerts with supplier tax id and province, measured by ``by``."""
    return _report("alerts", {"alert_windows": alerts, "dim_suppliers": suppliers_dim}, by, measures, where)


def concentration_report(concentration: DataFrame, suppliers_dim: DataFrame, by: tuple[str, ...] = ("provincia",),
                         measures: tuple[str, ...] | None = None,
                         where: Mapping[str, object] | None = None) -> DataFrame:
    """Concentration explore: departments with a dominant supplier, by supplier province."""
    return _report("concentration", {"concentration": concentration, "dim_suppliers": suppliers_dim}, by, measures, where)


def hhi_report(hhi: DataFrame, by: tuple[str, ...] = ("hhi_label",), measures: tuple[str, ...] | None = None,
               where: Mapping[str, object] | None = None) -> DataFrame:
    """HHI explore: departments, mean index and high-risk departments per group."""
    return _report("hhi", {"hhi": hhi}, by, measures, where)


def sourcing_report(candidates: DataFrame, by: tuple[str, ...] = ("candidacy_status",),
                    measures: tuple[str, ...] | None = None, where: Mapping[str, object] | None = None) -> DataFrame:
    """Sourcing explore: categories per group with savings totals of top candidates."""
    return _report("sourcing", {"candidates": candidates}, by, measures, where)


GRAINS = ("day", "week", "month", "quarter", "year", "month_of_year")


def time_bucket(date_col: str, grain: str) -> tuple[Column, Column]:
    """(bucket_start, month_num) of a date for a calendar grain.

    Weeks start on Monday, quarters in January, April, July and October, and the
    fiscal year is the calendar year. ``month_of_year`` buckets by month number
    alone, with a null start.
    """
    d = F.col(date_col)
    no_month = F.lit(None).cast("int")
    if grain == "day":
        return d, no_month
    if grain == "week":
        return F.to_date(F.date_trunc("week", d)), no_month
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain), no_month
    if grain == "month_of_year":
        return F.lit(None).cast("date"), F.month(d)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def spend_by_timeframe(fact: DataFrame, grain: str = "week", date_col: str = "fecha") -> DataFrame:
    """Invoices and spend per calendar bucket of the invoice date (dated rows only)."""
    start, month = time_bucket(date_col, grain)
    rows = fact.filter(F.col(date_col).isNotNull())
    return rows.groupBy(start.alias("bucket_start"), month.alias("month_num")).agg(
        F.count("invoice_key").alias("invoice_count"),
        F.sum("monto_usd").alias("raw_usd_spend"),
        F.sum("monto_homogeneo_usd").alias("homogeneous_usd_spend"),
    )


# The six detail lists behind report figures: measure or field -> columns.
DRILL_FIELDS = {
    "supplier_name": ["id_factura", "category", "area_interna", "fecha", "monto_usd"],
    "invoice_count": ["id_factura", "supplier_name", "area_interna", "fecha", "monto_usd"],
    "supplier_count": ["id_proveedor", "supplier_name", "category"],
    "raw_usd_spend": ["supplier_name", "area_interna", "category", "fecha_month", "monto_usd"],
    "homogeneous_usd_spend": ["supplier_name", "area_interna", "category", "fecha_month",
                              "monto_homogeneo_usd"],
    "alert_count": ["supplier_name", "area_interna", "severity", "anchor_date", "window_total_usd",
                    "bypass_ratio"],
}


def drill_down(df: DataFrame, field: str = "invoice_count", where: Column | None = None) -> DataFrame:
    """Detail rows behind a figure: ``df`` filtered by ``where`` with the field's
    fixed column list (``alert_count`` drills into alerts, the rest into the fact)."""
    cols = DRILL_FIELDS[field]
    rows = df.filter(where) if where is not None else df
    exprs = [
        F.date_format("fecha", "yyyy-MM").alias("fecha_month") if c == "fecha_month" else F.col(c)
        for c in cols
    ]
    return rows.select(*exprs)


def headline_kpis(fact: DataFrame, alerts: DataFrame, alerted_distinct: DataFrame,
                  candidates: DataFrame, savings_summary: DataFrame) -> DataFrame:
    """The dashboard headline figures in one row.

    Figures over the same table come from one aggregate (a struct-valued scalar
    subquery), so the fact and the alerts are each scanned once and the one
    output row needs no join.
    """
    valid = valid_rows(fact)
    f = valid.agg(
        F.struct(
            F.count_distinct("invoice_key").alias("invoices"),
            F.count_distinct(F.when(F.col("fk_valido"), F.col("id_proveedor"))).alias("active"),
            F.sum("monto_homogeneo_usd").alias("hom"),
            F.sum("monto_usd").alias("raw"),
        )
    ).scalar()
    a = alerts.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("severity") == "CRÍTICO").alias("critical"),
        )
    ).scalar()
    return one_row(
        fact,
        invoices=f["invoices"],
        active_suppliers=f["active"],
        homogeneous_spend=f["hom"].cast("decimal(38,9)"),
        inflation_gap=(f["hom"] - f["raw"]).cast("decimal(38,9)"),
        alerts=a["n"],
        critical_alerts=a["critical"],
        spend_under_alert=alerted_distinct.select(F.sum("spend_usd").cast("decimal(38,4)")).scalar(),
        top_category=candidates.filter(F.col("candidate_rank") == 1).select(F.min("category")).scalar(),
        base_savings=savings_summary.select(F.col("total_base_savings")).scalar(),
    )


# Checking statements (DuckDB SQL over the raw tables) of the reports.
SPEND_REPORT_SQL = q.statement("""
  SELECT f.category, f.area_interna, f.year, count(DISTINCT f.invoice_key) AS invoice_count,
         count(DISTINCT f.id_proveedor) AS supplier_count,
         CAST(sum(f.monto_usd) AS DECIMAL(28,4)) AS raw_usd_spend,
         CAST(sum(f.monto_homogeneo_usd) AS DECIMAL(36,9)) AS homogeneous_usd_spend,
         CAST(avg(f.monto_usd) AS DOUBLE) AS avg_invoice_usd,
         CAST(avg(f.monto_homogeneo_usd) AS DOUBLE) AS avg_invoice_homogeneo,
         max(f.monto_usd) AS max_invoice_usd,
         count(DISTINCT f.invoice_key) FILTER (WHERE f.monto_usd > 15000) AS invoices_sobre_15k,
         CAST(count(DISTINCT f.invoice_key) FILTER (WHERE f.monto_usd > 15000) AS DOUBLE)
           / CAST(count(DISTINCT f.invoice_key) AS DOUBLE) AS pct_sobre_15k,
         CAST(sum(f.monto_homogeneo_usd) - sum(f.monto_usd) AS DECIMAL(38,9)) AS gap_nominal_vs_homogeneo,
         count(DISTINCT s.supplier_key) AS registered_suppliers,
         count(DISTINCT f.area_interna) AS area_count
  FROM fact_invoices f LEFT JOIN dim_suppliers s ON f.id_proveedor = s.id_proveedor
  GROUP BY f.category, f.area_interna, f.year""", ("fact_invoices", "dim_suppliers"))

ALERT_REPORT_SQL = q.statement("""
  SELECT s.provincia, a.severity, count(DISTINCT a.alert_id) AS alert_count,
         CAST(sum(a.window_total_usd) AS DECIMAL(38,4)) AS total_alerted_usd,
         CAST(sum(a.excedente_usd) AS DECIMAL(38,4)) AS total_excedente_usd,
         count(DISTINCT a.id_proveedor) AS suppliers_involucrados,
         avg(CAST(a.bypass_ratio AS DOUBLE)) AS avg_bypass_ratio
  FROM alert_windows a LEFT JOIN dim_suppliers s ON a.id_proveedor = s.id_proveedor
  GROUP BY s.provincia, a.severity""", ("alert_windows", "dim_suppliers"))

CONCENTRATION_REPORT_SQL = q.statement("""
  SELECT s.provincia, count(DISTINCT c.area_interna) FILTER (WHERE c.flag_favoritism_40) AS count_favoritism,
         count(*) AS supplier_rows, CAST(sum(c.spend_homogeneo) AS DECIMAL(38,9)) AS spend_homogeneo
  FROM concentration_by_area c LEFT JOIN dim_suppliers s ON c.id_proveedor = s.id_proveedor
  GROUP BY s.provincia""", ("concentration_by_area", "dim_suppliers"))

HHI_REPORT_SQL = q.statement("""
  SELECT hhi_label, count(*) AS area_count, avg(hhi_score) AS avg_hhi,
         count(DISTINCT area_interna) FILTER (WHERE concentration_risk = 'RIESGO ALTO') AS areas_alto_riesgo
  FROM hhi_by_area GROUP BY hhi_label""", ("hhi_by_area",))

SOURCING_REPORT_SQL = q.statement("""
  SELECT candidacy_status, count(*) AS categories,
         CAST(sum(min_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO')
              AS DECIMAL(38,0)) AS total_min_savings,
         CAST(sum(base_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO')
              AS DECIMAL(38,0)) AS total_base_savings,
         CAST(sum(max_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO')
              AS DECIMAL(38,0)) AS total_max_savings,
         count(DISTINCT category) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO')
           AS candidate_count
  FROM sourcing_candidates GROUP BY candidacy_status""", ("sourcing_candidates",))

SPEND_BY_WEEK_SQL = q.statement("""
  SELECT CAST(date_trunc('week', fecha) AS DATE) AS bucket_start, CAST(NULL AS INT) AS month_num,
         count(DISTINCT invoice_key) AS invoice_count,
         CAST(sum(monto_usd) AS DECIMAL(28,4)) AS raw_usd_spend,
         CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS homogeneous_usd_spend
  FROM fact_invoices WHERE fecha IS NOT NULL GROUP BY 1""", ("fact_invoices",))

HEADLINE_KPIS_SQL = q.statement("""
  SELECT (SELECT count(DISTINCT invoice_key) FROM valid_fact) AS invoices,
         (SELECT count(DISTINCT id_proveedor) FROM valid_fact WHERE fk_valido) AS active_suppliers,
         (SELECT CAST(sum(monto_homogeneo_usd) AS DECIMAL(38,9)) FROM valid_fact) AS homogeneous_spend,
         (SELECT CAST(sum(monto_homogeneo_usd) - sum(monto_usd) AS DECIMAL(38,9)) FROM valid_fact)
           AS inflation_gap,
         (SELECT count(*) FROM alert_windows) AS alerts,
         (SELECT count(*) FROM alert_windows WHERE severity = 'CRÍTICO') AS critical_alerts,
         (SELECT CAST(sum(amt) AS DECIMAL(38,4)) FROM (
            SELECT DISTINCT e.fac, e.amt FROM split_purchase_evidence e)) AS spend_under_alert,
         (SELECT min(category) FROM sourcing_candidates WHERE candidate_rank = 1) AS top_category,
         (SELECT CAST(coalesce(sum(base_savings_usd) FILTER (
                   WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO'), 0) AS DECIMAL(38,0))
            FROM sourcing_candidates) AS base_savings""",
  ("valid_fact", "alert_windows", "split_purchase_evidence", "sourcing_candidates"))
