import os

import pytest

from spendlens.operators import quality as dq
from spendlens.plans import Layers
from tests.compare import assert_same
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _cases(lay: Layers):
    raw, st = lay.raw, lay.staged
    return {
        "dq_unique_suppliers": (lambda: dq.dq_unique_suppliers(raw["proveedores"]), dq.DQ_UNIQUE_SUPPLIERS_SQL),
        "dq_unique_invoices": (lambda: dq.dq_unique_invoices(raw["facturas"]), dq.DQ_UNIQUE_INVOICES_SQL),
        "dq_unique_cpi": (lambda: dq.dq_unique_cpi(st["cpi"]), dq.DQ_UNIQUE_CPI_SQL),
        "dq_unique_fx": (lambda: dq.dq_unique_fx(st["fx"]), dq.DQ_UNIQUE_FX_SQL),
        "dq_unique_savings": (lambda: dq.dq_unique_savings(st["savings"]), dq.DQ_UNIQUE_SAVINGS_SQL),
        "dq_orphan_invoices": (lambda: dq.dq_orphan_invoices(st["invoices"], st["suppliers"]),
                               dq.DQ_ORPHAN_INVOICES_SQL),
        "dq_orphan_savings": (lambda: dq.dq_orphan_savings(st["savings"], st["suppliers"]),
                              dq.DQ_ORPHAN_SAVINGS_SQL),
        "dq_null_counts": (lambda: dq.dq_null_counts(st["invoices"]), dq.DQ_NULL_COUNTS_SQL),
        "dq_amount_domain": (lambda: dq.dq_amount_domain(st["invoices"]), dq.DQ_AMOUNT_DOMAIN_SQL),
        "dq_feasibility_domain": (lambda: dq.dq_feasibility_domain(st["savings"]),
                                  dq.DQ_FEASIBILITY_DOMAIN_SQL),
        "dq_kpi_order": (lambda: dq.dq_kpi_order(st["savings"]), dq.DQ_KPI_ORDER_SQL),
        "dq_date_parse_rate": (lambda: dq.dq_date_parse_rate(st["invoices"]), dq.DQ_DATE_PARSE_RATE_SQL),
        "dq_cpi_coefficient": (lambda: dq.dq_cpi_coefficient(st["cpi"]), dq.DQ_CPI_COEFFICIENT_SQL),
        "dq_fx_coverage": (lambda: dq.dq_fx_coverage(st["invoices"], st["fx"]), dq.DQ_FX_COVERAGE_SQL),
        "dq_cpi_coverage": (lambda: dq.dq_cpi_coverage(st["invoices"], st["cpi"]), dq.DQ_CPI_COVERAGE_SQL),
        "dq_currency_sanity": (lambda: dq.dq_currency_sanity(lay.fact), dq.DQ_CURRENCY_SANITY_SQL),
        "dq_savings_spread": (lambda: dq.dq_savings_spread(st["savings"]), dq.DQ_SAVINGS_SPREAD_SQL),
        "dq_tax_id_format": (lambda: dq.dq_tax_id_format(st["suppliers"]), dq.DQ_TAX_ID_FORMAT_SQL),
        "dq_category_distribution": (lambda: dq.dq_category_distribution(st["suppliers"]),
                                     dq.DQ_CATEGORY_DISTRIBUTION_SQL),
        "dq_row_reconciliation": (lambda: dq.dq_row_reconciliation(raw, st), dq.DQ_ROW_RECONCILIATION_SQL),
        "load_gate": (lambda: lay.gate, dq.LOAD_GATE_SQL),
    }


NAMES = [
    "dq_unique_suppliers", "dq_unique_invoices", "dq_unique_cpi", "dq_unique_fx", "dq_unique_savings",
    "dq_orphan_invoices", "dq_orphan_savings", "dq_null_counts", "dq_amount_domain",
    "dq_feasibility_domain", "dq_kpi_order", "dq_date_parse_rate", "dq_cpi_coefficient",
    "dq_fx_coverage", "dq_cpi_coverage", "dq_currency_sanity", "dq_savings_spread",
    "dq_tax_id_format", "dq_category_distribution", "dq_row_reconciliation", "load_gate",
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_checks_match_their_statements(spark, folder, name):
    root = os.path.join(data_root(), folder)
    build, sql = _cases(Layers.read(spark, root))[name]
    assert_same(build(), sql, root)


def test_checks_find_planted_faults_on_odd_data(spark):
    lay = Layers.read(spark, os.path.join(data_root(), "odd"))
    raw, st = lay.raw, lay.staged
    assert dq.dq_unique_suppliers(raw["proveedores"]).count() > 0
    assert dq.dq_unique_invoices(raw["facturas"]).count() > 0
    assert dq.dq_unique_cpi(st["cpi"]).count() > 0
    assert dq.dq_unique_fx(st["fx"]).count() > 0
    assert dq.dq_orphan_invoices(st["invoices"], st["suppliers"]).count() > 0
    assert dq.dq_orphan_savings(st["savings"], st["suppliers"]).count() > 0
    assert dq.dq_feasibility_domain(st["savings"]).count() > 0
    assert dq.dq_kpi_order(st["savings"]).count() > 0


def test_quality_report_has_one_row_per_number(spark, sf01):
    lay = Layers.read(spark, sf01)
    report = lay.quality
    per_check = {r["check_id"]: r["count"] for r in report.groupBy("check_id").count().collect()}
    assert per_check["DQ20"] == 10
    assert per_check["DQ12"] == 3
    assert per_check["DQ13"] == 3 * lay.cpi.count()
    assert "DQ03" not in per_check
