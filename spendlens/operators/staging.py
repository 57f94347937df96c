"""Staging: whole-table cleansing of the five raw inputs.

Bad rows are kept and flagged rather than dropped; only rows without a key are
removed. Supplier and invoice ids are made unique; the monthly series and the
savings rows are not deduplicated (the layer build refuses repeated months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import (
    CANONICAL_CATEGORIES,
    canonical_category,
    clean_text,
    day_first_date,
    feasibility_tier,
    index_timestamp,
    is_blank,
    locale_decimal,
    locale_percent,
    month_id,
    month_id_from_text,
    tax_id_is_valid,
    title_case,
)
from spendlens.operators import sqltext as q
from spendlens.operators.common import keep_smallest_per_key, left_join_by_heavy_key


def run_timestamp() -> Column:
    """The run time, stamped on every staged row as ``etl_ts``."""
    return F.current_timestamp()


def stage_suppliers(raw: DataFrame) -> DataFrame:
    """Clean the supplier master: one row per trimmed, non-blank id.

    Among repeated ids the row with the smallest trimmed (cuit, nombre, provincia,
    rubro), nulls last, is kept. Provinces are title-cased, categories mapped to
    their canonical spelling (the trimmed original stays in ``rubro_raw``) and tax
    ids flagged for format. Ids are case sensitive.
    """
    trimmed = raw.filter(~is_blank("id_proveedor")).select(
        *[clean_text(c).alias(c) for c in ["id_proveedor", "cuit", "nombre", "provincia", "rubro"]]
    )
    unique = keep_smallest_per_key(trimmed, "id_proveedor", ["cuit", "nombre", "provincia", "rubro"])
    return unique.select(
        "id_proveedor",
        "cuit",
        "nombre",
        title_case("provincia").alias("provincia"),
        canonical_category("rubro").alias("rubro"),
        F.col("rubro").alias("rubro_raw"),
        tax_id_is_valid("cuit").alias("cuit_valido"),
        run_timestamp().alias("etl_ts"),
    )


def category_spellings(suppliers: DataFrame) -> DataFrame:
    """Each trimmed raw category spelling of staged suppliers, its canonical
    category and how many suppliers use it (null is one spelling)."""
    return suppliers.groupBy("rubro_raw").agg(
        F.first("rubro").alias("category"), F.count(F.lit(1)).alias("supplier_count")
    )


def dedupe_invoices(raw: DataFrame) -> DataFrame:
    """Trimmed raw invoices, one row per non-blank ``id_factura``.

    Among repeats the row with the smallest trimmed remaining columns, in column
    order and nulls last, is kept, so exact copies and corrected copies resolve
    the same way on every run.
    """
    cols = ["id_factura", "id_proveedor", "monto_usd", "area_interna", "fecha", "articulos"]
    trimmed = raw.filter(~is_blank("id_factura")).select(*[clean_text(c).alias(c) for c in cols])
    return keep_smallest_per_key(trimmed, "id_factura", cols[1:])


def parse_invoices(unique: DataFrame) -> DataFrame:
    """Typed invoice columns from deduplicated, trimmed raw invoices."""
    fecha = day_first_date("fecha")
    return unique.select(
        "id_factura",
        "id_proveedor",
        locale_decimal("monto_usd", 18, 4).alias("monto_usd"),
        "area_interna",
        fecha.alias("fecha_parsed"),
        F.col("fecha").alias("fecha_raw"),
        "articulos",
    )


def flag_invoice_validity(invoices: DataFrame, suppliers: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fk_valido``, ``monto_positivo``, ``fecha_ok`` (never null) and ``periodo``.

    The supplier check is a left join on the exact id against the staged supplier
    ids; it keeps every invoice. Suppliers are hashed and invoices stream past them,
    so one that bills a large share of the invoices takes no memory for them. Supplier columns named in ``attributes`` are added by the same join.
    """
    known = suppliers.select("id_proveedor", F.lit(True).alias("_known"), *attributes)
    joined = left_join_by_heavy_key(invoices, known, "id_proveedor")
    return joined.select(
        "id_factura",
        "id_proveedor",
        "monto_usd",
        "area_interna",
        "fecha_parsed",
        "fecha_raw",
        "articulos",
        F.coalesce(F.col("_known"), F.lit(False)).alias("fk_valido"),
        F.coalesce(F.col("monto_usd") > 0, F.lit(False)).alias("monto_positivo"),
        F.col("fecha_parsed").isNotNull().alias("fecha_ok"),
        month_id("fecha_parsed").alias("periodo"),
        run_timestamp().alias("etl_ts"),
        *attributes,
    )


def stage_invoices(raw: DataFrame, suppliers: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Clean invoices: one row per invoice id, amounts and dates parsed, validity flagged."""
    return flag_invoice_validity(parse_invoices(dedupe_invoices(raw)), suppliers, attributes)


def stage_price_index(raw: DataFrame) -> DataFrame:
    """Parse the monthly CPI and recompute the deflation coefficient.

    The raw coefficient column is corrupt, so it is kept as text and the
    coefficient is recomputed as ``ipc_fecha_max / ipc`` to 9 places (null when
    either is null or the index is 0). Rows without a month are dropped; repeated
    months are kept.
    """
    ipc = locale_decimal("ipc", 18, 6)
    ipc_max = locale_decimal("ipc_fecha_max", 18, 6)
    return raw.filter(F.col("periodo_ipc").isNotNull()).select(
        month_id_from_text("periodo_ipc").alias("periodo_ipc"),
        index_timestamp("fecha_ipc").alias("fecha_ipc"),
        ipc.alias("ipc"),
        ipc_max.alias("ipc_fecha_max"),
        day_first_date("fecha_ipc_max").alias("fecha_ipc_max"),
        F.col("coeficiente").alias("coeficiente_raw"),
        F.try_divide(ipc_max, ipc).try_cast("decimal(13,9)").alias("coeficiente"),
        run_timestamp().alias("etl_ts"),
    )


def stage_fx_rates(raw: DataFrame) -> DataFrame:
    """Parse the monthly ARS-per-USD rate; ``1.378`` is 1378 under the locale rule."""
    return raw.filter(F.col("periodo").isNotNull()).select(
        month_id_from_text("periodo").alias("periodo"),
        locale_decimal("tipo_cambio", 12, 4).alias("tipo_cambio"),
        clean_text("tipo_cambio").alias("tipo_cambio_raw"),
        run_timestamp().alias("etl_ts"),
    )


def stage_savings(raw: DataFrame) -> DataFrame:
    """Parse savings assumptions: feasibility, KPI range and spread as fractions.

    Category names are trimmed and title-cased with accents kept, so they match
    supplier categories only where the spelling agrees.
    """
    fact = locale_decimal("factibilidad", 13, 9)
    return raw.filter(F.col("rubros").isNotNull()).select(
        title_case(clean_text("rubros")).alias("rubros"),
        fact.alias("factibilidad"),
        locale_percent("kpi_min").alias("kpi_min"),
        locale_percent("kpi_max").alias("kpi_max"),
        locale_percent("variacion").alias("variacion"),
        feasibility_tier(fact).alias("factibilidad_tier"),
        run_timestamp().alias("etl_ts"),
    )


# Checking statements (DuckDB SQL over the raw tables) of what the staging jobs
# return; the tests compare each job with its statement.

_CANONICAL_CASE = (
    "CASE upper(rubro) "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CANONICAL_CATEGORIES.items())
    + f" ELSE {q.initcap('rubro')} END"
)

q.register_view("stg_proveedores", f"""
  SELECT id_proveedor, cuit, nombre, {q.initcap('provincia')} AS provincia,
         {_CANONICAL_CASE} AS rubro, rubro AS rubro_raw,
         CASE WHEN cuit IS NULL THEN NULL
              ELSE regexp_full_match(cuit, '[0-9]{{2}}-[0-9]{{7,8}}-[0-9]') END AS cuit_valido,
         current_timestamp AS etl_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id_proveedor ORDER BY cuit NULLS LAST,
             nombre NULLS LAST, provincia NULLS LAST, rubro NULLS LAST) AS rn
    FROM (SELECT {q.trim('id_proveedor')} AS id_proveedor, {q.trim('cuit')} AS cuit,
                 {q.trim('nombre')} AS nombre, {q.trim('provincia')} AS provincia,
                 {q.trim('rubro')} AS rubro
          FROM proveedores WHERE NOT {q.blank('id_proveedor')})
  ) WHERE rn = 1""")

q.register_view("stg_facturas", f"""
  SELECT b.id_factura, b.id_proveedor, b.monto_usd, b.area_interna, b.fecha_parsed, b.fecha_raw,
         b.articulos, p.id_proveedor IS NOT NULL AS fk_valido,
         coalesce(b.monto_usd > 0, false) AS monto_positivo, b.fecha_parsed IS NOT NULL AS fecha_ok,
         {q.month_id('b.fecha_parsed')} AS periodo, current_timestamp AS etl_ts
  FROM (
    SELECT id_factura, id_proveedor, {q.locale_decimal('monto', 18, 4)} AS monto_usd, area_interna,
           {q.day_first('fecha')} AS fecha_parsed, fecha AS fecha_raw, articulos
    FROM (
      SELECT *, row_number() OVER (PARTITION BY id_factura ORDER BY id_proveedor NULLS LAST,
               monto NULLS LAST, area_interna NULLS LAST, fecha NULLS LAST, articulos NULLS LAST) AS rn
      FROM (SELECT {q.trim('id_factura')} AS id_factura, {q.trim('id_proveedor')} AS id_proveedor,
                   {q.trim('monto_usd')} AS monto, {q.trim('area_interna')} AS area_interna,
                   {q.trim('fecha')} AS fecha, {q.trim('articulos')} AS articulos
            FROM facturas WHERE NOT {q.blank('id_factura')})
    ) WHERE rn = 1
  ) b LEFT JOIN (SELECT id_proveedor FROM stg_proveedores) p ON b.id_proveedor = p.id_proveedor""",
  ("stg_proveedores",))

_IPC = q.scaled("ipc_v", 6)
_IPC_MAX = q.scaled("ipc_max_v", 6)
q.register_view("stg_ipc", f"""
  SELECT periodo_ipc, fecha_ipc, ipc_v AS ipc, ipc_max_v AS ipc_fecha_max, fecha_ipc_max,
         coeficiente_raw,
         CASE WHEN ipc_v IS NULL OR ipc_max_v IS NULL OR ipc_v = 0 THEN NULL
              ELSE TRY_CAST({q.unscale(q.half_up_div(_IPC_MAX, _IPC, 9), 9, 38)} AS DECIMAL(13,9))
         END AS coeficiente,
         current_timestamp AS etl_ts
  FROM (
    SELECT TRY_CAST({q.trim('periodo_ipc')} AS BIGINT) AS periodo_ipc,
           CASE WHEN regexp_full_match({q.trim('fecha_ipc')},
                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_CAST({q.trim('fecha_ipc')} AS TIMESTAMP) END AS fecha_ipc,
           {q.locale_decimal('ipc', 18, 6)} AS ipc_v, {q.locale_decimal('ipc_fecha_max', 18, 6)} AS ipc_max_v,
           {q.day_first('fecha_ipc_max')} AS fecha_ipc_max, coeficiente AS coeficiente_raw
    FROM ipc WHERE periodo_ipc IS NOT NULL
  )""")

q.register_view("stg_tc", f"""
  SELECT TRY_CAST({q.trim('periodo')} AS BIGINT) AS periodo,
         {q.locale_decimal('tipo_cambio', 12, 4)} AS tipo_cambio,
         {q.trim('tipo_cambio')} AS tipo_cambio_raw, current_timestamp AS etl_ts
  FROM tc WHERE periodo IS NOT NULL""")

q.register_view("stg_savings_proy", f"""
  SELECT rubros, factibilidad, kpi_min, kpi_max, variacion,
         CASE WHEN factibilidad = 1 THEN 'Éxito Asegurado'
              WHEN factibilidad >= 0.7 THEN 'Alta Probabilidad'
              WHEN factibilidad >= 0.3 THEN 'Dificultad Media-Alta'
              ELSE 'Bloqueado' END AS factibilidad_tier,
         current_timestamp AS etl_ts
  FROM (
    SELECT {q.initcap(q.trim('rubros'))} AS rubros, {q.locale_decimal('factibilidad', 13, 9)} AS factibilidad,
           {q.locale_percent('kpi_min')} AS kpi_min, {q.locale_percent('kpi_max')} AS kpi_max,
           {q.locale_percent('variacion')} AS variacion
    FROM savings_proy WHERE rubros IS NOT NULL
  )""")

STAGED_SUPPLIERS_SQL = q.statement("SELECT * FROM stg_proveedores", ("stg_proveedores",))
STAGED_INVOICES_SQL = q.statement("SELECT * FROM stg_facturas", ("stg_facturas",))
STAGED_PRICE_INDEX_SQL = q.statement("SELECT * FROM stg_ipc", ("stg_ipc",))
STAGED_FX_RATES_SQL = q.statement("SELECT * FROM stg_tc", ("stg_tc",))
STAGED_SAVINGS_SQL = q.statement("SELECT * FROM stg_savings_proy", ("stg_savings_proy",))
CATEGORY_SPELLINGS_SQL = q.statement(
    "SELECT rubro_raw, min(rubro) AS category, count(*) AS supplier_count "
    "FROM stg_proveedores GROUP BY rubro_raw",
    ("stg_proveedores",),
)
