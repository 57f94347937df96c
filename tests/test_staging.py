import os

import pytest
from pyspark.sql import functions as F

from spendlens.operators import staging
from spendlens.operators.currency import SUPPLIER_ATTRIBUTES
from spendlens.plans import Layers
from tests.compare import assert_same, plan_of
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = {
    "suppliers": staging.STAGED_SUPPLIERS_SQL,
    "invoices": staging.STAGED_INVOICES_SQL,
    "cpi": staging.STAGED_PRICE_INDEX_SQL,
    "fx": staging.STAGED_FX_RATES_SQL,
    "savings": staging.STAGED_SAVINGS_SQL,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table", sorted(CASES))
def test_staged_tables_match_their_statements(spark, folder, table):
    root = os.path.join(data_root(), folder)
    lay = Layers.read(spark, root)
    assert_same(lay.staged[table], CASES[table], root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_spellings_match_their_statements(spark, folder):
    root = os.path.join(data_root(), folder)
    assert_same(staging.category_spellings(Layers.read(spark, root).suppliers),
                staging.CATEGORY_SPELLINGS_SQL, root)


def test_a_heavy_supplier_is_split_among_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    supplier = F.when(F.col("id") % 10 > 0, "PROV-0").otherwise(F.concat(F.lit("PROV-"), F.col("id")))
    raw = {
        "facturas": spark.range(20000).select(
            F.concat(F.lit("FAC-"), "id").alias("id_factura"), supplier.alias("id_proveedor"), F.lit("10,5").alias("monto_usd"),
            F.lit("IT").alias("area_interna"), F.lit("1/2/2025").alias("fecha"), F.lit("SKU-1").alias("articulos")),
        "proveedores": spark.range(0, 20000, 10).select(
            F.concat(F.lit("PROV-"), "id").alias("id_proveedor"), *[F.lit("x").alias(c) for c in ("cuit", "nombre", "provincia", "rubro")]),
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lay = Layers(raw)
        for joined in (lay.invoices, lay.supplied_invoices.select("id_factura", "fk_valido", *SUPPLIER_ATTRIBUTES)):
            tasks = joined.filter("fk_valido").groupBy(F.spark_partition_id().alias("task")).agg(
                F.count("id_factura").alias("rows"), F.max("id_factura")).collect()
            assert sum(row["rows"] for row in tasks) == 20000
            assert max(row["rows"] for row in tasks) < 10000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_invoices_are_not_sorted_to_find_their_suppliers(spark):
    """Made-up invoices, nearly all of one supplier, which a sort would have to hold in one task."""
    invoices = spark.range(1000).selectExpr(
        "CAST(id AS string) AS id_factura", "CASE WHEN id < 990 THEN 'P1' WHEN id < 995 THEN 'P3' END AS id_proveedor",
        "CAST(1 AS decimal(18,4)) AS monto_usd", "'IT' AS area_interna", "DATE'2024-05-01' AS fecha_parsed",
        "'1/5/2024' AS fecha_raw", "'A' AS articulos",
    )
    suppliers = spark.createDataFrame([("P1",), ("P2",)], "id_proveedor string")
    df = staging.flag_invoice_validity(invoices, suppliers)
    assert df.count() == 1000 and df.filter("fk_valido").count() == 990
    assert "ShuffledHashJoin" in plan_of(df) and "Sort [" not in plan_of(df)
