import os

import pytest

from spendlens.operators import currency, dimensions, marts
from spendlens.plans import Layers, jobs
from tests.compare import assert_same
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _cases(lay: Layers):
    return {
        "dim_suppliers": (lay.dim_suppliers, dimensions.DIM_SUPPLIERS_SQL),
        "dim_categories": (lay.dim_categories, dimensions.DIM_CATEGORIES_SQL),
        "dim_areas": (lay.dim_areas, dimensions.DIM_AREAS_SQL),
        "dim_time": (lay.dim_time, dimensions.DIM_TIME_SQL),
        "fact": (lay.fact.select(*jobs.FACT_REPORT_COLUMNS), currency.FACT_INVOICES_SQL),
        "currency_factors": (lay.currency_factors, currency.CURRENCY_FACTORS_SQL),
        "spend_by_category_period": (lay.spend_by_category_period, marts.SPEND_BY_CATEGORY_PERIOD_SQL),
        "spend_by_area_supplier": (lay.spend_by_area_supplier, marts.SPEND_BY_AREA_SUPPLIER_SQL),
        "executive_kpi_summary": (lay.executive_kpi_summary, marts.EXECUTIVE_KPI_SUMMARY_SQL),
        "executive_kpi_summary_base": (lay.executive_kpi_summary_base,
                                       marts.EXECUTIVE_KPI_SUMMARY_BASE_SQL),
    }


NAMES = [
    "dim_suppliers", "dim_categories", "dim_areas", "dim_time", "fact", "currency_factors",
    "spend_by_category_period", "spend_by_area_supplier", "executive_kpi_summary",
    "executive_kpi_summary_base",
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_marts_match_their_statements(spark, folder, name):
    root = os.path.join(data_root(), folder)
    df, sql = _cases(Layers.read(spark, root))[name]
    assert_same(df, sql, root)
