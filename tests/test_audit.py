import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from spendlens.operators import audit, concentration
from spendlens.plans import Layers, jobs
from tests.compare import assert_same, plan_of
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]
NAMES = [
    "rolling_spend", "split_purchase_alerts", "split_purchase_evidence", "split_purchase_summary",
    "alerted_invoices_distinct", "concentration_by_area", "hhi_by_area", "period_top_supplier",
    "repeat_favoritism",
]


def _case(lay: Layers, name: str):
    return {
        "rolling_spend": lambda: (lay.rolling.select(*jobs.ROLLING_COLUMNS), audit.ROLLING_SPEND_SQL),
        "split_purchase_alerts": lambda: (lay.alerts, audit.SPLIT_PURCHASE_ALERTS_SQL),
        "split_purchase_evidence": lambda: (lay.evidence, audit.SPLIT_PURCHASE_EVIDENCE_SQL),
        "split_purchase_summary": lambda: (lay.alert_summary, audit.SPLIT_PURCHASE_SUMMARY_SQL),
        "alerted_invoices_distinct": lambda: (lay.alerted_distinct, audit.ALERTED_INVOICES_DISTINCT_SQL),
        "concentration_by_area": lambda: (lay.concentration, concentration.CONCENTRATION_BY_AREA_SQL),
        "hhi_by_area": lambda: (lay.hhi, concentration.HHI_BY_AREA_SQL),
        "period_top_supplier": lambda: (lay.period_top, concentration.PERIOD_TOP_SUPPLIER_SQL),
        "repeat_favoritism": lambda: (lay.repeat_favoritism, concentration.REPEAT_FAVORITISM_SQL),
    }[name]()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_audit_jobs_match_their_statements(spark, folder, name):
    root = os.path.join(data_root(), folder)
    df, sql = _case(Layers.read(spark, root), name)
    assert_same(df, sql, root)


def test_evidence_is_consistent_with_alert_windows(spark, sf01):
    lay = Layers.read(spark, sf01)
    per_alert = lay.evidence.groupBy("anchor_invoice").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("last"), F.sum("amt").alias("total")
    )
    joined = lay.alert_windows.join(per_alert, "anchor_invoice", "left")
    bad = joined.filter(
        (F.col("n") != F.col("window_invoice_count"))
        | (F.col("last") != F.col("window_invoice_count"))
        | (F.col("total") != F.col("window_total_usd"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("days", [1, 3, 7])
def test_invoices_are_dealt_out_before_windows_multiply_them(spark, days):
    """Evidence is listed after the last shuffle, also for windows that cross 1970 or hold a day twice over."""
    start = dt.date(1969, 12, 20)
    bills = [(f"F{n:02}", start + dt.timedelta(n * n % 23), 9000 + n) for n in range(40)]
    fact = spark.createDataFrame(
        [(name, "P1", "IT", day, amount, "S", "C", True, True, True) for name, day, amount in bills],
        "id_factura string, id_proveedor string, area_interna string, fecha date, monto_usd int, supplier_name string,"
        " category string, fk_valido boolean, monto_positivo boolean, fecha_ok boolean",
    ).withColumn("monto_usd", F.col("monto_usd").cast("decimal(18,4)"))
    expected = {}
    for name, day, _ in bills:
        window = sorted((other, fac, amount) for fac, other, amount in bills if 0 <= (day - other).days < days)
        if sum(amount for *_, amount in window) > 15000:
            expected[name] = [(fac, other, amount) for other, fac, amount in window]
    evidence = audit.split_purchase_evidence(fact, days=days)
    found = {}
    for row in evidence.orderBy("anchor_invoice", "position").collect():
        found.setdefault(row.anchor_invoice, []).append((row.fac, row.dt, int(row.amt)))
        assert row.position == len(found[row.anchor_invoice])
    assert found == expected and expected
    arrays = audit.split_purchase_alerts(fact, days=days).collect()
    assert {row.anchor_invoice: [(m.fac, m.dt, int(m.amt)) for m in row.window_facturas] for row in arrays} == expected
    plan = plan_of(evidence)
    assert -1 < plan.find("posexplode") < plan.index("Exchange")


def test_alerts_and_evidence_clean_the_raw_invoices_once(spark, sf001):
    lay = Layers.read(spark, sf001)
    for df in (lay.evidence, lay.alerts, lay.alerted_distinct):
        assert "facturas.parquet" not in plan_of(df) and "audited-invoices" in plan_of(df)


def test_shares_sum_to_one_and_hhi_is_bounded(spark, sf01):
    lay = Layers.read(spark, sf01)
    sums = lay.concentration.groupBy("area_interna").agg(F.sum("share_homogeneo").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    hhi = lay.hhi
    assert hhi.filter((F.col("hhi_score") > 10000) |
                      (F.col("hhi_score") < F.floor(F.lit(10000) / F.col("supplier_count")))).count() == 0


def test_distinct_alerted_spend_never_exceeds_window_totals(spark, sf01):
    lay = Layers.read(spark, sf01)
    totals = lay.alert_windows.groupBy("area_interna").agg(F.sum("window_total_usd").alias("t"))
    joined = lay.alerted_distinct.join(totals, "area_interna")
    assert joined.filter(F.col("spend_usd") > F.col("t")).count() == 0


def test_hhi_is_lazy_and_keeps_five_suppliers_per_task(spark, sf001):
    """Building the index runs no job, and its plan limits groups before the shuffle."""
    lay = Layers.read(spark, sf001)
    assert "id_factura" in lay.fact.columns  # building the fact counts its small lookup tables
    spark.sparkContext.setJobGroup("building", "building the index")
    hhi = lay.hhi
    spark.sparkContext.setJobGroup("other", "everything else")
    time.sleep(2)  # jobs are reported with a delay
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == 0
    plan = hhi._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    hand = spark.createDataFrame(
        [("IT", f"P{place}", f"S{place}", amount, amount / 100, 100, 7) for place, amount in enumerate([30.0, 20.0, 20.0, 10.0, 10.0, 5.0, 5.0])],
        "area_interna string, id_proveedor string, supplier_name string, spend_homogeneo double, share_homogeneo double,"
        " area_total_homogeneo int, area_supplier_count int",
    )
    row = concentration.hhi_by_area(hand).first()
    assert (row.hhi_score, row.top1_supplier, round(row.top5_share, 9), row.top5_spend) == (1950.0, "S0", 0.9, 90)
