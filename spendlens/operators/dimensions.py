"""Star-schema dimensions: suppliers, categories, areas and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import clean_text
from spendlens.operators import sqltext as q
from spendlens.operators import staging  # registers the staged views
from spendlens.operators.common import bounded_broadcast


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Staged suppliers under English names; ``supplier_key`` copies the id."""
    return suppliers.select(
        F.col("id_proveedor").alias("supplier_key"),
        "id_proveedor",
        "cuit",
        F.col("nombre").alias("supplier_name"),
        "provincia",
        F.col("rubro").alias("category"),
        F.col("rubro_raw").alias("category_raw"),
        "cuit_valido",
    )


def match_key(col: str) -> F.Column:
    """Case- and padding-insensitive category match key (accents are not folded)."""
    return F.upper(clean_text(col))


def dim_categories(suppliers: DataFrame, savings: DataFrame) -> DataFrame:
    """Registered suppliers per category with the matching savings assumptions.

    A savings row matches when the upper-cased trimmed names agree; a category
    matching two savings rows gets two rows, one matching none gets nulls and
    ``tiene_savings_proy = false``.
    """
    counts = suppliers.groupBy(F.col("rubro").alias("category")).agg(
        F.count_distinct("id_proveedor").alias("supplier_count")
    )
    sav = bounded_broadcast(
        savings.select(
            match_key("rubros").alias("_k"),
            "factibilidad",
            "factibilidad_tier",
            "kpi_min",
            "kpi_max",
            "variacion",
            F.lit(True).alias("_matched"),
        )
    )
    joined = counts.join(sav, match_key("category") == sav["_k"], "left")
    return joined.select(
        "category",
        "supplier_count",
        "factibilidad",
        "factibilidad_tier",
        "kpi_min",
        "kpi_max",
        "variacion",
        F.coalesce(F.col("_matched"), F.lit(False)).alias("tiene_savings_proy"),
    )


def dim_areas(invoices: DataFrame) -> DataFrame:
    """Distinct non-null buying departments numbered in code-point order.

    The distinct step runs before numbering, so each department appears once.
    The numbering window sees only the distinct departments.
    """
    areas = invoices.filter(F.col("area_interna").isNotNull()).select("area_interna").distinct()
    w = Window.orderBy("area_interna")
    return areas.select("area_interna", F.row_number().over(w).cast("bigint").alias("area_id"))


def dim_time(cpi: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per staged CPI month with calendar labels and that month's FX rate.

    Calendar fields come from the index timestamp, not from the month id. A
    repeated FX month repeats the row.
    """
    rates = bounded_broadcast(fx.select(F.col("periodo").alias("_p"), "tipo_cambio"))
    joined = cpi.join(rates, cpi["periodo_ipc"] == rates["_p"], "left")
    d = F.to_date("fecha_ipc")
    return joined.select(
        F.col("periodo_ipc").alias("periodo"),
        F.trunc(d, "month").alias("month_date"),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month_label"),
        F.quarter(d).cast("bigint").alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias(
            "quarter_label"
        ),
        "ipc",
        "ipc_fecha_max",
        F.col("coeficiente").alias("deflation_coeff"),
        F.col("tipo_cambio").alias("tc_periodo"),
    )


# Checking statements (DuckDB SQL over the raw tables) of the dimensions.
q.register_view("dim_suppliers", """
  SELECT id_proveedor AS supplier_key, id_proveedor, cuit, nombre AS supplier_name, provincia,
         rubro AS category, rubro_raw AS category_raw, cuit_valido
  FROM stg_proveedores""", ("stg_proveedores",))

q.register_view("dim_categories", f"""
  SELECT c.category, c.supplier_count, s.factibilidad, s.factibilidad_tier, s.kpi_min, s.kpi_max,
         s.variacion, s.rubros IS NOT NULL AS tiene_savings_proy
  FROM (SELECT rubro AS category, count(DISTINCT id_proveedor) AS supplier_count
        FROM stg_proveedores GROUP BY rubro) c
  LEFT JOIN stg_savings_proy s ON upper({q.trim('c.category')}) = upper({q.trim('s.rubros')})""",
  ("stg_proveedores", "stg_savings_proy"))

q.register_view("dim_areas", """
  SELECT area_interna, CAST(row_number() OVER (ORDER BY area_interna) AS BIGINT) AS area_id
  FROM (SELECT DISTINCT area_interna FROM stg_facturas WHERE area_interna IS NOT NULL)""",
  ("stg_facturas",))

q.register_view("dim_time", """
  SELECT i.periodo_ipc AS periodo, CAST(date_trunc('month', i.fecha_ipc) AS DATE) AS month_date,
         CAST(year(i.fecha_ipc) AS BIGINT) AS year, CAST(month(i.fecha_ipc) AS BIGINT) AS month_num,
         monthname(i.fecha_ipc) AS month_name, strftime(i.fecha_ipc, '%Y-%m') AS year_month_label,
         CAST(quarter(i.fecha_ipc) AS BIGINT) AS quarter_num,
         'Q' || quarter(i.fecha_ipc) || ' ' || year(i.fecha_ipc) AS quarter_label,
         i.ipc, i.ipc_fecha_max, i.coeficiente AS deflation_coeff, t.tipo_cambio AS tc_periodo
  FROM stg_ipc i LEFT JOIN stg_tc t ON i.periodo_ipc = t.periodo""", ("stg_ipc", "stg_tc"))

DIM_SUPPLIERS_SQL = q.statement("SELECT * FROM dim_suppliers", ("dim_suppliers",))
DIM_CATEGORIES_SQL = q.statement("SELECT * FROM dim_categories", ("dim_categories",))
DIM_AREAS_SQL = q.statement("SELECT * FROM dim_areas", ("dim_areas",))
DIM_TIME_SQL = q.statement("SELECT * FROM dim_time", ("dim_time",))
