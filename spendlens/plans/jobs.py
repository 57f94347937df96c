"""Runnable jobs: each takes a session and the folder holding the five raw tables.

Every job reads the raw tables whole, builds what it needs through ``Layers``
and returns one lazy DataFrame with the columns its report promises. Jobs that
publish tables (raw load, full refresh, partitioned write, currency audit) write
under the session's SQL warehouse and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import cases, conflicts, explores, forecast, items, quality, reports, staging
from spendlens.operators import suppliers, tax_ids
from spendlens.operators.audit import ALERT_COLUMNS
from spendlens.operators.sourcing import SCENARIO_COLUMNS
from spendlens.plans.layers import Layers

FACT_REPORT_COLUMNS = [
    "invoice_key", "id_factura", "id_proveedor", "supplier_name", "category", "area_interna",
    "fecha", "periodo", "year", "quarter_label", "monto_usd", "tc_periodo", "deflation_coeff",
    "tc_base", "monto_ars_nominal", "monto_homogeneo_usd", "fk_valido", "monto_positivo", "fecha_ok",
]
ROLLING_COLUMNS = [
    "anchor_invoice", "id_proveedor", "area_interna", "anchor_date", "anchor_amount_usd",
    "window_invoice_count", "window_total_usd", "window_start", "window_end",
]
CANDIDATE_COLUMNS = [
    "category", "candidate_rank", "candidacy_status", "invoice_count", "distinct_suppliers",
    "distinct_areas", "eligible", "total_usd", "total_homogeneo", "max_invoice_usd",
    "facturas_sobre_umbral", "factibilidad_tier", "min_savings_usd", "base_savings_usd",
    "max_savings_usd", "freq_score", "dispersion_score", "savings_score", "composite_score", "etl_ts",
]
METRIC_COLUMNS = [
    "category", "invoice_count", "distinct_suppliers", "distinct_areas", "total_usd",
    "total_homogeneo", "avg_invoice_homogeneo", "max_invoice_usd", "facturas_sobre_umbral",
]


def _layers(spark: SparkSession, root: str) -> Layers:
    return Layers.read(spark, root)


# staging
def stage_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).suppliers


def stage_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).invoices


def stage_price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).cpi


def stage_fx_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).fx


def stage_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).savings


def category_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    return staging.category_spellings(_layers(spark, root).suppliers)


# dimensions, fact, currency
def dim_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_suppliers


def dim_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_categories


def dim_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_areas


def dim_time_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).dim_time


def fact_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).fact.select(*FACT_REPORT_COLUMNS)


def currency_factors_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).currency_factors


# marts
def spend_by_category_period_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).spend_by_category_period


def spend_by_area_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).spend_by_area_supplier


def executive_kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).executive_kpi_summary


def executive_kpi_summary_base_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).executive_kpi_summary_base


# audit
def rolling_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).rolling.select(*ROLLING_COLUMNS)


def split_purchase_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).alerts.select(*ALERT_COLUMNS)


def split_purchase_evidence_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).evidence


def split_purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).alert_summary


def alerted_invoices_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).alerted_distinct


def concentration_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).concentration


def hhi_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).hhi


def period_top_supplier_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).period_top


def repeat_favoritism_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).repeat_favoritism


# sourcing
def category_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).category_metrics.select(*METRIC_COLUMNS)


def savings_scenarios_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).savings_scenarios.select(*SCENARIO_COLUMNS)


def sourcing_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).candidates.select(*CANDIDATE_COLUMNS)


def executive_savings_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).savings_summary


# reports
def spend_report_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return reports.spend_report(lay.fact, lay.dim_suppliers, lay.dim_categories, lay.dim_areas,
                                lay.dim_time)


def explore_query_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return explores.severe_alerts_by_quarter(lambda table: getattr(lay, table))


def split_purchase_cases_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return cases.split_purchase_cases(lay.fact, lay.threshold, lay.days)


def alert_report_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return reports.alert_report(lay.alert_windows, lay.dim_suppliers)


def concentration_report_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return reports.concentration_report(lay.concentration, lay.dim_suppliers)


def hhi_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.hhi_report(_layers(spark, root).hhi)


def sourcing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sourcing_report(_layers(spark, root).candidates)


def spend_by_timeframe_job(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    return reports.spend_by_timeframe(_layers(spark, root).fact, grain)


def drill_down_job(spark: SparkSession, root: str, field: str = "invoice_count") -> DataFrame:
    lay = _layers(spark, root)
    source = lay.alert_windows if field == "alert_count" else lay.fact
    return reports.drill_down(source, field)


def headline_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).headline


# data quality
def dq_unique_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_unique_suppliers(_layers(spark, root).raw["proveedores"])


def dq_unique_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_unique_invoices(_layers(spark, root).raw["facturas"])


def dq_unique_cpi_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_unique_cpi(_layers(spark, root).cpi)


def dq_unique_fx_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_unique_fx(_layers(spark, root).fx)


def dq_unique_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_unique_savings(_layers(spark, root).savings)


def dq_orphan_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return quality.dq_orphan_invoices(lay.invoices, lay.suppliers)


def dq_orphan_savings_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return quality.dq_orphan_savings(lay.savings, lay.suppliers)


def dq_null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_null_counts(_layers(spark, root).invoices)


def dq_amount_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_amount_domain(_layers(spark, root).invoices)


def dq_feasibility_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_feasibility_domain(_layers(spark, root).savings)


def dq_kpi_order_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_kpi_order(_layers(spark, root).savings)


def dq_date_parse_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_date_parse_rate(_layers(spark, root).invoices)


def dq_cpi_coefficient_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_cpi_coefficient(_layers(spark, root).cpi)


def dq_fx_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return quality.dq_fx_coverage(lay.invoices, lay.fx)


def dq_cpi_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return quality.dq_cpi_coverage(lay.invoices, lay.cpi)


def dq_currency_sanity_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_currency_sanity(_layers(spark, root).fact)


def dq_savings_spread_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_savings_spread(_layers(spark, root).savings)


def dq_tax_id_format_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_tax_id_format(_layers(spark, root).suppliers)


def dq_category_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_category_distribution(_layers(spark, root).suppliers)


def dq_row_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    lay = _layers(spark, root)
    return quality.dq_row_reconciliation(lay.raw, lay.staged)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).quality


def load_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).gate


def flagship(spark: SparkSession, root: str) -> DataFrame:
    """The headline question: which suppliers billed one department more than the
    direct-purchase limit within a week?"""
    return split_purchase_alerts_job(spark, root).drop("alert_ts")


def spend_by_province_job(spark: SparkSession, root: str) -> DataFrame:
    """Spend per department, supplier province and category."""
    return suppliers.spend_by_province(_layers(spark, root).fact)


def alert_suppliers_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Split-purchase alerts per supplier and month."""
    return suppliers.alert_suppliers_over_time(_layers(spark, root).audited)


def concentration_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Concentration per department and quarter."""
    return suppliers.concentration_trend(_layers(spark, root).fact)


def double_billing_job(spark: SparkSession, root: str) -> DataFrame:
    """Invoices that look billed twice."""
    return suppliers.double_billing(_layers(spark, root).fact)


def tail_suppliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each year's suppliers by spend, with the tail marked."""
    return suppliers.tail_suppliers(_layers(spark, root).fact)


def hidden_split_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Split purchases spread over several supplier ids with one tax id."""
    lay = _layers(spark, root)
    return tax_ids.hidden_split_alerts(lay.fact, lay.suppliers, lay.threshold, lay.days)


def supplier_risk_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's risk signals in one row."""
    lay = _layers(spark, root)
    return tax_ids.supplier_risk_profile(lay.fact, lay.suppliers, lay.threshold, lay.days)


def sku_supplier_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Items by how many suppliers and departments buy them."""
    return items.sku_supplier_spread(_layers(spark, root).fact)


def invoice_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated invoice ids whose rows contradict each other."""
    return conflicts.invoice_conflicts(_layers(spark, root).raw["facturas"])


def spend_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per department, half a year ahead."""
    lay = _layers(spark, root)
    return forecast.spend_forecast(lay.fact, lay.dim_time)
