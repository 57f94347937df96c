"""Tax ids, items, conflicting copies and forecasts, on invoices made up for these tests."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from spendlens.operators.conflicts import invoice_conflicts
from spendlens.operators.forecast import forecast, spend_forecast

FACT = "id_factura string, id_proveedor string, area_interna string, fecha date, monto_usd decimal(18,4), articulos string"
SUPPLIERS = [
    ("P1", "30-11111111-1", True), ("P2", "30111111111", False), ("P3", "30-22222222-2", True), ("P4", None, None), ("P5", " - ", False),
]


@pytest.fixture(scope="module")
def suppliers(spark):
    return spark.createDataFrame(SUPPLIERS, "id_proveedor string, cuit string, cuit_valido boolean")


def fact(spark, rows):
    rows = [(f"F{place}", *row[:3], Decimal(row[3]), *row[4:]) for place, row in enumerate(rows)]
    return spark.createDataFrame(rows, FACT).selectExpr(
        "*", "monto_usd AS monto_homogeneo_usd", "year(fecha) * 100L + month(fecha) AS periodo", "concat('name ', id_proveedor) AS supplier_name",
        "'IT' AS category", "true AS fk_valido", "true AS monto_positivo", "true AS fecha_ok",
    )


def found(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_conflicting_copies(spark):
    """Equal copies are no conflict, an empty text differs from a missing one, unreadable amounts are left out."""
    rows = [
        ("A", "P1", "7345", "IT", "01/01/2025", "x"), (" A ", "P1", "7345,00", "IT", "01/01/2025", "x"), ("A", "P1", "7345", "IT ", "01/01/2025", "x"),
        ("B", "P1", "1", "IT", None, "x"), ("B", "P1", "1", "IT", None, "x"),
        ("C", "P1", "?", "", None, "x"), ("C", "P1", "2.000,5", None, None, "x"), (" ", "P1", "1", "", None, "x"), (" ", "P2", "1", "", None, "x"),
    ]
    raw = spark.createDataFrame(rows, "id_factura string, id_proveedor string, monto_usd string, area_interna string, fecha string, articulos string")
    whole, part = Decimal(7345), Decimal("2000.5")
    assert found(invoice_conflicts(raw), "*") == [
        ("A", 3, 2, ["monto_usd"], whole, whole, whole), ("C", 2, 2, ["monto_usd", "area_interna"], part, part, part),
    ]


def test_forecast_methods():
    steady = np.full(30, 5.0)
    assert forecast(steady).tolist() == [5.0] * 6
    assert forecast(np.array([3.0])).tolist() == [3.0] * 6
    stepped = np.concatenate([np.full(24, 1.0), np.full(24, 9.0)])
    assert forecast(stepped).tolist() == [9.0] * 6
    seasonal = np.tile([12.0, *[0.0] * 11], 4)
    assert forecast(seasonal).tolist() == [6.5, *[0.5] * 5]


def test_forecast_months(spark):
    """IT has spend in all of 2025 and the next year; Ops starts in the tested months and is left out."""
    rows = [("P1", "IT", date(2025 + month // 12, month % 12 + 1, 1), 100, None) for month in range(12) if month != 10]
    rows += [("P1", "IT", date(2026, 1, 1), 900, None), ("P1", "Ops", date(2025, 8, 1), 5, None)]
    months = spark.createDataFrame([(202511,), (202512,)], "periodo long")
    df = spend_forecast(fact(spark, rows), months)
    tested = [("IT", 202500 + month, True, None if month == 11 else Decimal(100), 100.0) for month in range(7, 13)]
    assert found(df, "*") == tested + [("IT", 202600 + month, False, None, 100.0) for month in range(1, 7)]
