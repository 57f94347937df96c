"""Constant-dollar restatement and the invoice fact.

An amount billed in month m is restated in dollars of the base month b (the
latest CPI month) by going through pesos:

    monto_ars_nominal   = monto_usd * fx[m]
    monto_homogeneo_usd = monto_ars_nominal * (cpi[b] / cpi[m]) / fx[b]

Every step is decimal arithmetic rounded half-up to a fixed scale, so results do
not depend on partitioning or evaluation order. A month without a CPI row gets
null month attributes and null restated amounts; its nominal amount still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators import dimensions  # registers the dimension views
from spendlens.operators import sqltext as q
from spendlens.operators.common import bounded_broadcast, keep_smallest_per_key, left_join_by_heavy_key


def unique_months(time_dim: DataFrame) -> DataFrame:
    """One month-dimension row per month id.

    The month dimension repeats a month when the CPI or FX input repeats it. The
    fact must keep one row per invoice, so each month uses its smallest row
    (columns in order, nulls last), the same rule that resolves repeated ids.
    """
    rows = time_dim.filter(F.col("periodo").isNotNull())
    return keep_smallest_per_key(rows, "periodo", [c for c in rows.columns if c != "periodo"])


def base_fx_rate(months: DataFrame):
    """Scalar column: the FX rate of the latest month of a month table unique by month."""
    return months.select(F.max_by("tc_periodo", "periodo")).scalar()


def restate_currency(df: DataFrame, tc_base) -> DataFrame:
    """Add ``tc_base``, ``monto_ars_nominal`` and ``monto_homogeneo_usd``.

    ``df`` needs ``monto_usd``, ``tc_periodo`` and ``deflation_coeff``. Any null
    factor, a zero base rate or an overflow gives null.
    """
    ars = F.try_multiply(F.col("monto_usd"), F.col("tc_periodo")).try_cast("decimal(24,8)")
    deflated = F.try_multiply(ars, F.col("deflation_coeff")).try_cast("decimal(26,9)")
    homogeneous = F.try_divide(deflated, F.col("tc_base")).try_cast("decimal(26,9)")
    return (
        df.withColumn("tc_base", tc_base.cast("decimal(12,4)"))
        .withColumn("monto_ars_nominal", ars)
        .withColumn("monto_homogeneo_usd", homogeneous)
    )


SUPPLIER_ATTRIBUTES = ("supplier_name", "category", "category_raw", "provincia")
FACT_COLUMNS = [
    "invoice_key", "id_factura", "id_proveedor", "supplier_name", "category", "category_raw",
    "provincia", "area_interna", "fecha", "articulos", "periodo", "year", "month_num",
    "quarter_label", "year_month_label", "monto_usd", "tc_periodo", "ipc", "ipc_max",
    "deflation_coeff", "tc_base", "monto_ars_nominal", "monto_homogeneo_usd",
    "fk_valido", "monto_positivo", "fecha_ok", "etl_ts",
]


def fact_invoices(invoices: DataFrame, suppliers_dim: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Every staged invoice with supplier and month attributes and restated amounts.

    The supplier dimension grows with the data, so both sides are shuffled and each
    task hashes its suppliers; adaptive execution can split skewed partitions. The month dimension is a calendar-sized
    series and is broadcast behind a row-count check.
    """
    attributes = suppliers_dim.select("id_proveedor", *SUPPLIER_ATTRIBUTES)
    return fact_of_supplied_invoices(left_join_by_heavy_key(invoices, attributes, "id_proveedor"), time_dim)


def fact_of_supplied_invoices(invoices: DataFrame, time_dim: DataFrame) -> DataFrame:
    """The invoice fact from staged invoices that have their supplier's attributes."""
    time_dim = unique_months(time_dim)
    months = bounded_broadcast(
        time_dim.select(
            F.col("periodo").alias("_periodo"),
            "year",
            "month_num",
            "quarter_label",
            "year_month_label",
            "tc_periodo",
            "ipc",
            F.col("ipc_fecha_max").alias("ipc_max"),
            "deflation_coeff",
        )
    )
    joined = invoices.join(months, invoices["periodo"] == months["_periodo"], "left")
    shaped = joined.select(
        F.col("id_factura").alias("invoice_key"),
        "id_factura",
        "id_proveedor",
        "supplier_name",
        "category",
        "category_raw",
        "provincia",
        "area_interna",
        F.col("fecha_parsed").alias("fecha"),
        "articulos",
        "periodo",
        "year",
        "month_num",
        "quarter_label",
        "year_month_label",
        "monto_usd",
        "tc_periodo",
        "ipc",
        "ipc_max",
        "deflation_coeff",
        "fk_valido",
        "monto_positivo",
        "fecha_ok",
        "etl_ts",
    )
    return restate_currency(shaped, base_fx_rate(time_dim)).select(*FACT_COLUMNS)


def currency_factors(cpi: DataFrame, fx: DataFrame, base_period: int = 202602,
                     amount: int = 10000) -> DataFrame:
    """Per-month restatement factors against a fixed base month, newest first.

    One row per CPI row and FX row of the same month. ``ejemplo_10k_usd_homogeneo``
    restates ``amount`` dollars of that month into base-month dollars; in the base
    month it equals ``amount``. A missing base rate gives null examples.
    """
    base = fx.filter(F.col("periodo") == base_period).select(F.max("tipo_cambio")).scalar()
    rates = bounded_broadcast(fx.select(F.col("periodo").alias("_p"), "tipo_cambio"))
    joined = cpi.join(rates, cpi["periodo_ipc"] == rates["_p"], "inner")
    example = F.try_divide(
        F.try_multiply(F.try_multiply(F.lit(amount).cast("decimal(10,0)"), F.col("tc_periodo")),
                       F.col("coeficiente")),
        F.col("tc_base"),
    )
    out = joined.select(
        "periodo_ipc",
        "ipc",
        "ipc_fecha_max",
        F.round("coeficiente", 6).cast("decimal(13,6)").alias("deflation_coeff"),
        F.col("tipo_cambio").alias("tc_periodo"),
        base.cast("decimal(12,4)").alias("tc_base"),
        "coeficiente",
    )
    return out.select(
        "periodo_ipc",
        "ipc",
        "ipc_fecha_max",
        "deflation_coeff",
        "tc_periodo",
        F.col("tc_base").alias(f"tc_base_{base_period}"),
        example.try_cast("decimal(18,2)").alias(f"ejemplo_{amount // 1000}k_usd_homogeneo"),
    ).orderBy(F.col("periodo_ipc").desc())


# Checking statements (DuckDB SQL over the raw tables) of the fact and factors.
# Division is exact half-up on scaled integers; products of decimals are exact.
_DEFLATED = "CAST(CAST(f.monto_usd * f.tc_periodo AS DECIMAL(24,8)) * f.deflation_coeff AS DECIMAL(26,9))"
_HOMOGENEOUS = q.unscale(
    q.half_up_div(q.scaled(_DEFLATED, 9), q.scaled("f.tc_base", 4), 4), 9, 26
)
q.register_view("dim_time_unique", """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY periodo ORDER BY month_date NULLS LAST, year NULLS LAST,
             month_num NULLS LAST, month_name NULLS LAST, year_month_label NULLS LAST,
             quarter_num NULLS LAST, quarter_label NULLS LAST, ipc NULLS LAST,
             ipc_fecha_max NULLS LAST, deflation_coeff NULLS LAST, tc_periodo NULLS LAST) AS rn
    FROM dim_time WHERE periodo IS NOT NULL)
  WHERE rn = 1""", ("dim_time",))

q.register_view("fact_invoices", f"""
  SELECT f.*, CAST(f.monto_usd * f.tc_periodo AS DECIMAL(24,8)) AS monto_ars_nominal,
         CASE WHEN f.tc_base IS NULL OR f.tc_base = 0 OR f.tc_periodo IS NULL
                   OR f.deflation_coeff IS NULL OR f.monto_usd IS NULL THEN NULL
              ELSE {_HOMOGENEOUS} END AS monto_homogeneo_usd
  FROM (
    SELECT i.id_factura AS invoice_key, i.id_factura, i.id_proveedor, s.supplier_name, s.category,
           s.category_raw, s.provincia, i.area_interna, i.fecha_parsed AS fecha, i.articulos, i.periodo,
           t.year, t.month_num, t.quarter_label, t.year_month_label, i.monto_usd, t.tc_periodo, t.ipc,
           t.ipc_fecha_max AS ipc_max, t.deflation_coeff,
           (SELECT max(tc_periodo) FROM dim_time_unique
             WHERE periodo = (SELECT max(periodo) FROM dim_time_unique)) AS tc_base,
           i.fk_valido, i.monto_positivo, i.fecha_ok, i.etl_ts
    FROM stg_facturas i
    LEFT JOIN dim_suppliers s ON i.id_proveedor = s.id_proveedor
    LEFT JOIN dim_time_unique t ON i.periodo = t.periodo
  ) f""", ("stg_facturas", "dim_suppliers", "dim_time_unique"))

FACT_INVOICES_SQL = q.statement(
    "SELECT invoice_key, id_factura, id_proveedor, supplier_name, category, area_interna, fecha, "
    "periodo, year, quarter_label, monto_usd, tc_periodo, deflation_coeff, tc_base, "
    "monto_ars_nominal, monto_homogeneo_usd, fk_valido, monto_positivo, fecha_ok FROM fact_invoices",
    ("fact_invoices",),
)

_EXAMPLE = q.unscale(
    q.half_up_div(q.scaled("CAST(t.tipo_cambio AS DECIMAL(24,4)) * CAST(i.coeficiente AS DECIMAL(13,9))", 13) + " * 10000",
                  f'({q.scaled("b.base", 4)} * 10000000)', 0),
    2, 18,
)
CURRENCY_FACTORS_SQL = q.statement(f"""
  SELECT i.periodo_ipc, i.ipc, i.ipc_fecha_max, CAST(i.coeficiente AS DECIMAL(13,6)) AS deflation_coeff,
         t.tipo_cambio AS tc_periodo, b.base AS tc_base_202602,
         CASE WHEN b.base IS NULL OR b.base = 0 OR t.tipo_cambio IS NULL OR i.coeficiente IS NULL
              THEN NULL ELSE {_EXAMPLE} END AS ejemplo_10k_usd_homogeneo
  FROM stg_ipc i JOIN stg_tc t ON i.periodo_ipc = t.periodo
  CROSS JOIN (SELECT max(tipo_cambio) AS base FROM stg_tc WHERE periodo = 202602) b
  ORDER BY i.periodo_ipc DESC""", ("stg_ipc", "stg_tc"))
