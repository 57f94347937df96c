import os

import pytest
from pyspark.sql import functions as F

from spendlens.operators import reports
from spendlens.plans import Layers
from tests.compare import assert_same
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _case(lay: Layers, name: str):
    return {
        "spend_report": lambda: (reports.spend_report(lay.fact, lay.dim_suppliers, lay.dim_categories,
                                                      lay.dim_areas, lay.dim_time), reports.SPEND_REPORT_SQL),
        "alert_report": lambda: (reports.alert_report(lay.alert_windows, lay.dim_suppliers),
                                 reports.ALERT_REPORT_SQL),
        "concentration_report": lambda: (reports.concentration_report(lay.concentration, lay.dim_suppliers),
                                         reports.CONCENTRATION_REPORT_SQL),
        "hhi_report": lambda: (reports.hhi_report(lay.hhi), reports.HHI_REPORT_SQL),
        "sourcing_report": lambda: (reports.sourcing_report(lay.candidates), reports.SOURCING_REPORT_SQL),
        "spend_by_timeframe": lambda: (reports.spend_by_timeframe(lay.fact, "week"), reports.SPEND_BY_WEEK_SQL),
        "headline_kpis": lambda: (lay.headline, reports.HEADLINE_KPIS_SQL),
    }[name]()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["spend_report", "alert_report", "concentration_report", "hhi_report",
                                  "sourcing_report", "spend_by_timeframe", "headline_kpis"])
def test_reports_match_their_statements(spark, folder, name):
    root = os.path.join(data_root(), folder)
    df, sql = _case(Layers.read(spark, root), name)
    assert_same(df, sql, root)


@pytest.mark.parametrize("grain", reports.GRAINS)
def test_timeframe_buckets_add_up_to_dated_rows(spark, sf01, grain):
    lay = Layers.read(spark, sf01)
    dated = lay.fact.filter(F.col("fecha").isNotNull())
    total = dated.agg(F.count(F.lit(1)), F.sum("monto_usd")).first()
    buckets = reports.spend_by_timeframe(lay.fact, grain).agg(F.sum("invoice_count"), F.sum("raw_usd_spend")).first()
    assert tuple(buckets) == tuple(total)


def test_spend_report_joins_do_not_change_totals(spark, sf01):
    lay = Layers.read(spark, sf01)
    rep = reports.spend_report(lay.fact, lay.dim_suppliers, lay.dim_categories, lay.dim_areas, lay.dim_time)
    got = rep.agg(F.sum("invoice_count"), F.sum("raw_usd_spend")).first()
    want = lay.fact.agg(F.count(F.lit(1)), F.sum("monto_usd")).first()
    assert tuple(got) == tuple(want)


def test_drill_down_lists(spark, sf001):
    lay = Layers.read(spark, sf001)
    for field, cols in reports.DRILL_FIELDS.items():
        source = lay.alert_windows if field == "alert_count" else lay.fact
        assert reports.drill_down(source, field).columns == cols
