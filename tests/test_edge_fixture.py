"""Hand-worked rows with known results: label boundaries, dirty values, orphans.

All rows are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.plans import Layers
from spendlens.sources.raw import RAW_SCHEMAS

SUPPLIERS = [
    ("P1", "30-12345678-9", "Uno", "buenos aires", "HARDWARE"),
    ("P1", "30-12345678-9", "Uno bis", "Salta", "HARDWARE"),
    ("P2", "30-1234567-9", "Dos", "santa fe", "consultoria"),
    ("P3", "3012345678", "Tres", "CÓRDOBA", "viajes"),
    (" ", "30-12345678-9", "Blank", "Salta", "Hardware"),
]
INVOICES = [
    ("F01", "P1", "6000,00", "IT", "1/2/2026", "SKU-1"),
    ("F02", "P1", "9000,00", "IT", "7/2/2026", "SKU-1"),
    ("F03", "P1", "6000,01", "IT", "8/2/2026", "SKU-1"),
    ("F04", "P2", "16.000,00", "IT", "10/2/2026", "SKU-1"),
    ("F05", "P2", "20.000,00", "Legal", "15/2/2026", "SKU-1"),
    ("F06", "P2", "10.000,00", "Legal", "15/02/2026", "SKU-1"),
    ("F07", "P2", "0,01", "Legal", "16/2/2026", "SKU-1"),
    ("F08", "P2", "20.000,00", "Legal", "21/2/2026", "SKU-1"),
    ("F09", "P9", "20.000,00", "IT", "3/2/2026", "SKU-1"),
    ("F10", "P1", "-5,00", "IT", "8/2/2026", "SKU-1"),
    ("F11", "P1", "abc", "IT", "8/2/2026", "SKU-1"),
    ("F12", "P1", "100,00", "IT", "31/2/2026", "SKU-1"),
    ("F13", "P3", "16.000,00", None, "3/2/2026", "SKU-1"),
    ("F14", "P3", "10.000,00", "RRHH", "4/1/2025", "SKU-1"),
    ("F15", "P3", "100,00", "RRHH", "2/3/2026", "SKU-1"),
]
# The index rises by a quarter between the two months, the dollar from 1320 to 1500 pesos.
CPI = [
    ("202501", "2025-01-31 0:00:00", "4000,0000", "5000,0000", "28/2/2026", "1.250.000.000"),
    ("202602", "2026-02-28 0:00:00", "5000,0000", "5000,0000", "28/2/2026", "1"),
]
FX = [("1.320", "202501"), ("1.500", "202602"), ("1.600,50", "202603")]
SAVINGS = [("Hardware", "0,6", "2,0%", "4,5%", "2,5%")]


@pytest.fixture(scope="module")
def lay(spark):
    rows = {"proveedores": SUPPLIERS, "facturas": INVOICES, "ipc": CPI, "tc": FX, "savings_proy": SAVINGS}
    return Layers({t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items()})


def test_staging_keeps_one_row_per_id(lay):
    sup = {r["id_proveedor"]: r for r in lay.suppliers.collect()}
    assert sorted(sup) == ["P1", "P2", "P3"]
    assert sup["P1"]["nombre"] == "Uno" and sup["P1"]["rubro"] == "Hardware"
    assert sup["P2"]["rubro"] == "Consultoría" and sup["P3"]["rubro"] == "Viajes"
    assert sup["P3"]["cuit_valido"] is False and sup["P2"]["cuit_valido"] is True
    assert sup["P3"]["provincia"] == "Córdoba"


def test_fact_populations(lay):
    fact = lay.fact
    assert fact.count() == 15
    valid = fact.filter("monto_positivo AND fecha_ok")
    assert valid.count() == 12
    assert valid.filter("fk_valido").count() == 11


def test_restated_amounts(lay):
    rows = {r["id_factura"]: r for r in lay.fact.collect()}
    assert rows["F14"]["deflation_coeff"] == Decimal("1.25")
    assert rows["F14"]["monto_homogeneo_usd"] == Decimal(10000) * 1320 * 5000 / 4000 / 1500 == 11000
    assert rows["F01"]["monto_homogeneo_usd"] == rows["F01"]["monto_usd"]
    assert rows["F15"]["tc_periodo"] is None and rows["F15"]["monto_homogeneo_usd"] is None
    assert rows["F15"]["year"] is None
    assert rows["F12"]["periodo"] is None and rows["F12"]["fecha_ok"] is False
    assert rows["F11"]["monto_usd"] is None and rows["F11"]["monto_positivo"] is False


def test_six_alerts_with_their_severities(lay):
    alerts = {r["anchor_invoice"]: r for r in lay.alerts.collect()}
    assert sorted(alerts) == ["F03", "F04", "F05", "F06", "F07", "F08"]
    assert alerts["F03"]["severity"] == "MEDIO"
    assert alerts["F03"]["window_total_usd"] == Decimal("15000.01")
    assert str(alerts["F03"]["window_start"]) == "2026-02-07"
    assert alerts["F04"]["bypass_ratio"] == Decimal("1.07")
    assert alerts["F05"]["window_total_usd"] == Decimal("30000") and alerts["F05"]["severity"] == "MEDIO"
    assert alerts["F05"]["alert_id"] != alerts["F06"]["alert_id"]
    assert alerts["F07"]["severity"] == "ALTO"
    assert alerts["F08"]["severity"] == "CRÍTICO" and alerts["F08"]["window_invoice_count"] == 4
    assert [m["fac"] for m in alerts["F08"]["window_facturas"]] == ["F05", "F06", "F07", "F08"]
    total = lay.alert_windows.agg(F.sum("window_total_usd")).first()[0]
    assert total == Decimal("171000.03")
    distinct = lay.alerted_distinct.agg(F.sum("spend_usd")).first()[0]
    assert distinct == Decimal("81000.02")


def test_hhi_per_department(lay):
    hhi = {r["area_interna"]: r["hhi_score"] for r in lay.hhi.collect()}
    assert hhi == {"IT": 5091.0, "Legal": 10000.0, "RRHH": 10000.0}


def test_orphan_forms_the_null_category_in_sourcing(lay):
    cats = {r["category"] for r in lay.category_metrics.collect()}
    assert None in cats


def test_coverage_checks(lay):
    from spendlens.operators import quality

    cpi_gaps = {r["periodo"] for r in quality.dq_cpi_coverage(lay.invoices, lay.cpi).collect()}
    fx_gaps = {r["periodo"] for r in quality.dq_fx_coverage(lay.invoices, lay.fx).collect()}
    assert 202603 in cpi_gaps and 202603 not in fx_gaps


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, lay, partitions):
    raw = {t: df.repartition(partitions) for t, df in lay.raw.items()}
    again = Layers(raw)
    cols = ["anchor_invoice", "window_total_usd", "severity"]
    assert sorted(again.alert_windows.select(*cols).collect()) == sorted(lay.alert_windows.select(*cols).collect())


def test_monthly_leaders_and_favouritism(lay):
    """The invoices above in constant dollars: P1 leads IT and P2 Legal in February 2026. P3 leads RRHH twice, once in a month without an index."""
    leaders = {(r["area_interna"], r["periodo"]): (r["id_proveedor"], r["periodo_spend"]) for r in lay.period_top.collect()}
    assert leaders[("IT", 202602)] == ("P1", Decimal("21000.01"))
    assert leaders[("Legal", 202602)] == ("P2", Decimal("50000.01"))
    assert leaders[("RRHH", 202501)] == ("P3", Decimal(11000))
    repeated = [(r["id_proveedor"], r["periodos_como_top"], r["gasto_total_como_top"], r["favoritism_severity"]) for r in lay.repeat_favoritism.collect()]
    assert repeated == [("P3", 2, Decimal(11000), "AISLADO")]


def test_categories_measured_by_hand(lay):
    found = {r["category"]: r for r in lay.category_metrics.collect()}
    hardware, consulting = found["Hardware"], found["Consultoría"]
    assert (hardware["invoice_count"], hardware["distinct_suppliers"], hardware["total_usd"]) == (3, 1, Decimal("21000.01"))
    assert (consulting["invoice_count"], consulting["total_usd"], consulting["max_invoice_usd"]) == (5, Decimal("66000.01"), Decimal(20000))
    assert consulting["facturas_sobre_umbral"] == 3 and hardware["facturas_sobre_umbral"] == 0


def test_monthly_kpis_by_hand(lay):
    months = {r["year_month_label"]: r for r in lay.executive_kpi_summary.collect()}
    columns = ["invoice_count", "raw_usd_spend", "homogeneous_usd_spend", "invoices_above_15k", "spend_above_15k_usd"]
    assert [months["2025-01"][name] for name in columns] == [1, 10000, 11000, 0, None]
    total = Decimal("123000.02")
    assert [months["2026-02"][name] for name in columns] == [10, total, total, 5, 92000]
    assert [months[None][name] for name in columns] == [1, 100, None, 0, None]
