import contextlib
import io
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spendlens.plans import Layers, refresh
from spendlens.sources import read_raw_table
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_full_refresh_counts_match_the_jobs_and_reruns_agree(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="refresh-")
    first = _rows(refresh.full_refresh(spark, sf001, warehouse, prefix="t1_"))
    lay = Layers.read(spark, sf001)
    expected = {
        "proveedores": lay.raw["proveedores"], "facturas": lay.raw["facturas"], "stg_facturas": lay.invoices,
        "stg_proveedores": lay.suppliers, "dim_time": lay.dim_time, "fact_invoices": lay.fact,
        "split_purchase_alerts": lay.alert_windows, "concentration_by_area": lay.concentration,
        "hhi_by_area": lay.hhi, "sourcing_candidates": lay.candidates,
        "executive_kpi_summary": lay.executive_kpi_summary, "dim_areas": lay.dim_areas,
    }
    counts = {name: n for _, name, n in first}
    assert len(first) == 22
    for name, df in expected.items():
        assert counts[name] == df.count(), name
    second = _rows(refresh.full_refresh(spark, sf001, warehouse, prefix="t1_"))
    assert first == second
    other = spark.newSession()
    assert other.table("t1_audit.split_purchase_summary").count() > 0
    assert other.table("t1_audit.repeat_favoritism_indicator").columns == lay.repeat_favoritism.columns
    assert other.table("t1_mart.executive_savings_summary").count() == 1
    assert other.table("t1_audit.load_gate").count() == 5


def test_full_refresh_refuses_repeated_lookup_months(spark):
    warehouse = tempfile.mkdtemp(prefix="refresh-")
    with pytest.raises(refresh.LayerBuildError):
        refresh.full_refresh(spark, os.path.join(data_root(), "odd"), warehouse, prefix="t2_")


def test_raw_load_keeps_every_row_and_raises_on_missing_input(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="raw-")
    counts = {r["table_name"]: r["row_count"] for r in refresh.raw_load(spark, sf001, warehouse, "t3_").collect()}
    assert counts["facturas"] == spark.read.parquet(os.path.join(sf001, "facturas.parquet")).count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.raw_load(spark, tempfile.mkdtemp(prefix="empty-"), warehouse, "t3_")


def test_partitioned_write_replaces_and_prunes_by_month(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="parts-")
    fact = Layers.read(spark, sf001).fact
    for _ in range(2):
        refresh.partitioned_invoice_write(spark, sf001, warehouse, "t4_")
    stored = spark.table("t4_mart.fact_by_month")
    assert _rows(stored.select(refresh.PARTITIONED_COLUMNS).na.fill("")) == _rows(fact.select(refresh.PARTITIONED_COLUMNS).na.fill(""))
    month = stored.filter(F.col("periodo") == 202501)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        month.explain()
    scan = [line for line in plan.getvalue().splitlines() if "PartitionFilters" in line]
    assert scan and "202501" in scan[0]


def test_csv_with_quoted_line_break_and_short_row(spark):
    """Made-up supplier files."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "proveedores.csv")
    header = "id_proveedor,cuit,nombre,provincia,rubro\n"
    with open(path, "w", encoding="utf-8") as file:
        file.write(header + 'P1,1,"Uno\nDos ""SA""",Salta,IT\n')
    assert [tuple(r) for r in read_raw_table(spark, path, "proveedores", "csv").collect()] == [
        ("P1", "1", 'Uno\nDos "SA"', "Salta", "IT")]
    with open(path, "w", encoding="utf-8") as file:
        file.write(header + "P1,1\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|malformed"):
        read_raw_table(spark, path, "proveedores", "csv").collect()


def test_parquet_with_other_columns_is_refused(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="types-"), "tc.parquet")
    for frame in (spark.createDataFrame([(1050.5, "202501")], "a double, b string"),
                  spark.createDataFrame([("1", "202501", "x")], "a string, b string, c string")):
        frame.write.mode("overwrite").parquet(path)
        with pytest.raises(ValueError, match="expected 2 strings"):
            read_raw_table(spark, path, "tc")
