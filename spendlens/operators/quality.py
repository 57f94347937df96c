"""Data-quality checks over raw and staged tables.

Each check returns a DataFrame of findings led by a ``check_type`` literal. Zero
rows means the check passed, except for the profiling checks (date parse rate,
coefficient sanity, currency sanity, savings spread, tax-id format, category
distribution, row reconciliation), which always report.

Checks that count invoices aggregate first (per month, per supplier id) and only
then compare with the small lookup tables, so a check never joins the invoice
table row by row to a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import clean_text, is_blank
from spendlens.operators import sqltext as q
from spendlens.operators import audit  # registers the fact and alert views
from spendlens.operators.common import bounded_broadcast, one_row
from spendlens.operators.dimensions import match_key


def _lit(v: str, name: str) -> Column:
    return F.lit(v).alias(name)


def _repeated(df: DataFrame, key: Column, table: str, column: str) -> DataFrame:
    counts = df.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("row_count") > 1).select(
        _lit("PK_UNIQUENESS", "check_type"),
        _lit(table, "table_name"),
        _lit(column, "column_name"),
        F.col("_k").cast("string").alias("failing_value"),
        "row_count",
    )


def dq_unique_suppliers(raw_suppliers: DataFrame) -> DataFrame:
    """DQ01: trimmed supplier ids that occur more than once in the raw master."""
    rows = raw_suppliers.filter(~is_blank("id_proveedor"))
    return _repeated(rows, clean_text("id_proveedor"), "proveedores", "id_proveedor")


def dq_unique_invoices(raw_invoices: DataFrame) -> DataFrame:
    """DQ02: trimmed invoice ids that occur more than once in the raw invoices."""
    rows = raw_invoices.filter(~is_blank("id_factura"))
    return _repeated(rows, clean_text("id_factura"), "facturas", "id_factura")


def dq_unique_cpi(cpi: DataFrame) -> DataFrame:
    """DQ03: CPI months that occur more than once after staging."""
    rows = cpi.filter(F.col("periodo_ipc").isNotNull())
    return _repeated(rows, F.col("periodo_ipc"), "stg_ipc", "periodo_ipc")


def dq_unique_fx(fx: DataFrame) -> DataFrame:
    """DQ04: FX months that occur more than once after staging."""
    rows = fx.filter(F.col("periodo").isNotNull())
    return _repeated(rows, F.col("periodo"), "stg_tc", "periodo")


def dq_unique_savings(savings: DataFrame) -> DataFrame:
    """DQ05: savings categories that occur more than once after staging."""
    rows = savings.filter(F.col("rubros").isNotNull())
    return _repeated(rows, F.col("rubros"), "stg_savings_proy", "rubros")


def dq_orphan_invoices(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """DQ06: non-null supplier ids on staged invoices that match no staged supplier.

    Invoices are counted per supplier id first; only the per-id counts are
    anti-joined with the supplier ids.
    """
    per_id = (
        invoices.filter(F.col("id_proveedor").isNotNull())
        .groupBy("id_proveedor")
        .agg(F.count(F.lit(1)).alias("orphaned_invoice_count"))
    )
    orphans = per_id.join(suppliers.select("id_proveedor"), "id_proveedor", "left_anti")
    return orphans.select(
        _lit("FK_INTEGRITY", "check_type"),
        _lit("stg_facturas", "table_name"),
        _lit("id_proveedor", "column_name"),
        F.col("id_proveedor").alias("failing_value"),
        "orphaned_invoice_count",
    )


def dq_orphan_savings(savings: DataFrame, suppliers: DataFrame) -> DataFrame:
    """DQ07: savings categories that no staged supplier has (case- and padding-
    insensitive, accents not folded)."""
    used = suppliers.select(match_key("rubro").alias("_k")).distinct()
    rows = savings.withColumn("_k", match_key("rubros"))
    missing = rows.join(used, "_k", "left_anti")
    return missing.select(
        _lit("FK_INTEGRITY", "check_type"),
        _lit("stg_savings_proy", "table_name"),
        _lit("rubros", "column_name"),
        F.col("rubros").alias("failing_value"),
        _lit("No matching rubro in proveedores", "reason"),
    )


NULL_CHECK_FIELDS = ["id_factura", "id_proveedor", "monto_usd", "fecha_parsed", "area_interna"]


def dq_null_counts(invoices: DataFrame) -> DataFrame:
    """DQ08: null counts of five key invoice fields, only fields with nulls.

    One pass computes all five counts; the row is then unpivoted.
    """
    counts = invoices.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_CHECK_FIELDS])
    long = counts.unpivot([], NULL_CHECK_FIELDS, "field_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        _lit("NULL_CHECK", "check_type"),
        _lit("stg_facturas", "table_name"),
        "field_name",
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def dq_amount_domain(invoices: DataFrame) -> DataFrame:
    """DQ09: one row, the number of staged invoices with a missing, zero or negative amount."""
    bad = F.col("monto_usd").isNull() | (F.col("monto_usd") <= 0)
    return invoices.agg(
        _lit("DOMAIN_CHECK", "check_type"),
        _lit("stg_facturas.monto_usd must be > 0", "rule"),
        F.count_if(bad).alias("failing_rows"),
    )


def dq_feasibility_domain(savings: DataFrame) -> DataFrame:
    """DQ10: savings rows whose feasibility is missing or outside [0, 1]."""
    f = F.col("factibilidad")
    return savings.filter(f.isNull() | (f < 0) | (f > 1)).select(
        _lit("DOMAIN_CHECK", "check_type"),
        _lit("stg_savings_proy.factibilidad must be in [0.0, 1.0]", "rule"),
        "rubros",
        f.alias("failing_value"),
    )


def dq_kpi_order(savings: DataFrame) -> DataFrame:
    """DQ11: savings rows whose minimum KPI exceeds the maximum."""
    return savings.filter(F.col("kpi_min") > F.col("kpi_max")).select(
        _lit("DOMAIN_CHECK", "check_type"),
        _lit("stg_savings_proy.kpi_min must be <= kpi_max", "rule"),
        "rubros",
        "kpi_min",
        "kpi_max",
    )


def _pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places, as double; null for 0."""
    exact = F.try_divide(part.cast("decimal(38,0)") * 100, whole.cast("decimal(38,0)"))
    return F.round(exact, 2).cast("double")


def dq_date_parse_rate(invoices: DataFrame) -> DataFrame:
    """DQ12: one row, failed date parses out of all staged invoices."""
    failed = F.count_if(F.col("fecha_parsed").isNull())
    total = F.count(F.lit(1))
    return invoices.agg(
        _lit("DATE_PARSE_CHECK", "check_type"),
        failed.alias("failed_parses"),
        total.alias("total_rows"),
        _pct(failed, total).alias("pct_failed"),
    )


def dq_cpi_coefficient(cpi: DataFrame) -> DataFrame:
    """DQ13: sanity status of each month's recomputed coefficient."""
    c = F.col("coeficiente")
    status = (
        F.when(c < 1, "FAIL: coeff < 1 (base period should have coeff=1)")
        .when(c > 2.5, "WARN: coeff > 2.5 (high inflation signal - verify)")
        .otherwise("OK")
    )
    return cpi.select(
        _lit("HOMOGENEOUS_CURRENCY_SANITY", "check_type"),
        "periodo_ipc",
        "ipc",
        "ipc_fecha_max",
        c.alias("coeficiente_recomputed"),
        status.alias("status"),
    )


def _coverage(invoices: DataFrame, months: DataFrame, check: str, reason: str) -> DataFrame:
    per_month = (
        invoices.filter(F.col("periodo").isNotNull())
        .groupBy("periodo")
        .agg(F.count(F.lit(1)).alias("invoice_count"))
    )
    missing = per_month.join(bounded_broadcast(months), "periodo", "left_anti")
    return missing.select(_lit(check, "check_type"), "periodo", "invoice_count", _lit(reason, "reason"))


def dq_fx_coverage(invoices: DataFrame, fx: DataFrame) -> DataFrame:
    """DQ14: invoice months with no exchange-rate row, with their invoice counts."""
    months = fx.select("periodo").filter(F.col("periodo").isNotNull()).distinct()
    return _coverage(invoices, months, "TC_COVERAGE", "No exchange rate record for this period")


def dq_cpi_coverage(invoices: DataFrame, cpi: DataFrame) -> DataFrame:
    """DQ15: invoice months with no CPI row (a row with a null index still covers)."""
    months = (
        cpi.select(F.col("periodo_ipc").alias("periodo"))
        .filter(F.col("periodo").isNotNull())
        .distinct()
    )
    return _coverage(invoices, months, "IPC_COVERAGE", "No IPC record for this period")


def dq_currency_sanity(fact: DataFrame) -> DataFrame:
    """DQ16: per month, mean nominal and restated amounts and their ratio (no verdict)."""
    agg = fact.filter(F.col("monto_positivo")).groupBy("periodo").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.avg("monto_usd").alias("_raw"),
        F.avg("monto_homogeneo_usd").alias("_hom"),
    )
    return agg.select(
        _lit("HOMOGENEOUS_SANITY", "check_type"),
        "periodo",
        "invoice_count",
        F.round("_raw", 2).cast("double").alias("avg_raw_usd"),
        F.round("_hom", 2).cast("double").alias("avg_homogeneo_usd"),
        F.round(F.try_divide(F.col("_hom"), F.col("_raw")), 4).cast("double").alias("ratio"),
    )


def dq_savings_spread(savings: DataFrame) -> DataFrame:
    """DQ17: whether each stated spread equals ``kpi_max - kpi_min``."""
    expected = (F.col("kpi_max") - F.col("kpi_min")).cast("decimal(14,9)")
    mismatch = F.abs(F.col("variacion") - expected) > F.lit(0.0001)
    return savings.select(
        _lit("SAVINGS_CONSISTENCY", "check_type"),
        "rubros",
        "kpi_min",
        "kpi_max",
        "variacion",
        expected.alias("expected_variacion"),
        F.when(mismatch, "FAIL: variacion mismatch").otherwise("OK").alias("status"),
    )


def dq_tax_id_format(suppliers: DataFrame) -> DataFrame:
    """DQ18: staged suppliers per tax-id validity value, with percentages.

    The percentage window runs over the at most three validity groups.
    """
    counts = suppliers.groupBy(F.col("cuit_valido").alias("cuit_formato_valido")).agg(
        F.count(F.lit(1)).alias("supplier_count")
    )
    total = F.sum("supplier_count").over(Window.partitionBy())
    return counts.select(
        _lit("CUIT_FORMAT", "check_type"),
        "cuit_formato_valido",
        "supplier_count",
        _pct(F.col("supplier_count"), total).alias("pct"),
    )


def dq_category_distribution(suppliers: DataFrame) -> DataFrame:
    """DQ19: staged suppliers per category; six canonical categories are expected."""
    return suppliers.groupBy(F.col("rubro").alias("category")).agg(
        F.count(F.lit(1)).alias("supplier_count")
    ).select(_lit("RUBRO_DISTRIBUTION", "check_type"), "category", "supplier_count")


RECONCILED = [
    ("proveedores", "suppliers"),
    ("facturas", "invoices"),
    ("ipc", "cpi"),
    ("tc", "fx"),
    ("savings_proy", "savings"),
]


def dq_row_reconciliation(raw: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """DQ20: raw and staged row counts of the five tables.

    ``raw`` is keyed by raw table name, ``staged`` by suppliers, invoices, cpi,
    fx and savings. Each count is a scalar subquery; staged counts are lower where
    blank keys or repeated ids were dropped.
    """
    rows = None
    for raw_name, staged_name in RECONCILED:
        r = one_row(
            raw[raw_name],
            table_name=F.lit(raw_name),
            raw_count=raw[raw_name].select(F.count(F.lit(1))).scalar(),
            stg_count=staged[staged_name].select(F.count(F.lit(1))).scalar(),
        )
        rows = r if rows is None else rows.unionByName(r)
    return rows


def load_gate(invoices: DataFrame, fact: DataFrame, alerts: DataFrame) -> DataFrame:
    """Post-load gate: five counts, the first three of which must be zero.

    ``orphan_invoices`` counts staged invoices whose supplier id is null or
    unknown; ``fact_rows`` and ``alert_rows`` are informational and always pass.
    The gate reports; it does not raise.
    """
    dupes = invoices.groupBy("id_factura").count().filter(F.col("count") > 1)
    inv = invoices.agg(
        F.struct(
            F.count_if(~F.col("fk_valido")).alias("orphans"),
            F.count_if(F.col("fecha_parsed").isNull()).alias("unparsed"),
        )
    ).scalar()
    values = {
        "duplicate_invoice_keys": dupes.select(F.count(F.lit(1))).scalar(),
        "orphan_invoices": inv["orphans"],
        "unparsed_dates": inv["unparsed"],
        "fact_rows": fact.select(F.count(F.lit(1))).scalar(),
        "alert_rows": alerts.select(F.count(F.lit(1))).scalar(),
    }
    must_be_zero = {"duplicate_invoice_keys", "orphan_invoices", "unparsed_dates"}
    rows = None
    for name, value in values.items():
        passed = (value == 0) if name in must_be_zero else F.lit(True)
        r = one_row(invoices, check_name=F.lit(name), value=value.cast("bigint"), passed=passed)
        rows = r if rows is None else rows.unionByName(r)
    return rows


def _long(df: DataFrame, check_id: str, check_type: Column | str, item: Column,
          metrics: list[str]) -> DataFrame:
    ct = F.lit(check_type) if isinstance(check_type, str) else check_type
    base = df.select(
        F.lit(check_id).alias("check_id"),
        ct.alias("check_type"),
        item.cast("string").alias("item"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot(["check_id", "check_type", "item"], metrics, "metric", "value")


def quality_report(raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                   fact: DataFrame) -> DataFrame:
    """All twenty checks stacked in long form: check_id, check_type, item, metric, value.

    ``item`` identifies the finding (repeated key, orphan id, field, month,
    category, rule or table; empty for one-row checks) and each reported number
    becomes one row. The orphan-category check reports no number, so each of its
    findings is one row with metric ``finding`` and value 1.
    """
    sup, inv = staged["suppliers"], staged["invoices"]
    cpi, fx, sav = staged["cpi"], staged["fx"], staged["savings"]
    ct = F.col("check_type")
    parts = [
        _long(dq_unique_suppliers(raw["proveedores"]), "DQ01", ct, F.col("failing_value"), ["row_count"]),
        _long(dq_unique_invoices(raw["facturas"]), "DQ02", ct, F.col("failing_value"), ["row_count"]),
        _long(dq_unique_cpi(cpi), "DQ03", ct, F.col("failing_value"), ["row_count"]),
        _long(dq_unique_fx(fx), "DQ04", ct, F.col("failing_value"), ["row_count"]),
        _long(dq_unique_savings(sav), "DQ05", ct, F.col("failing_value"), ["row_count"]),
        _long(dq_orphan_invoices(inv, sup), "DQ06", ct, F.col("failing_value"),
              ["orphaned_invoice_count"]),
        _long(dq_orphan_savings(sav, sup).withColumn("finding", F.lit(1)), "DQ07", ct,
              F.col("failing_value"), ["finding"]),
        _long(dq_null_counts(inv), "DQ08", ct, F.col("field_name"), ["null_count"]),
        _long(dq_amount_domain(inv), "DQ09", ct, F.lit(""), ["failing_rows"]),
        _long(dq_feasibility_domain(sav), "DQ10", ct, F.col("rubros"), ["failing_value"]),
        _long(dq_kpi_order(sav), "DQ11", ct, F.col("rubros"), ["kpi_min", "kpi_max"]),
        _long(dq_date_parse_rate(inv), "DQ12", ct, F.lit(""),
              ["failed_parses", "total_rows", "pct_failed"]),
        _long(dq_cpi_coefficient(cpi), "DQ13", ct, F.col("periodo_ipc"),
              ["ipc", "ipc_fecha_max", "coeficiente_recomputed"]),
        _long(dq_fx_coverage(inv, fx), "DQ14", ct, F.col("periodo"), ["invoice_count"]),
        _long(dq_cpi_coverage(inv, cpi), "DQ15", ct, F.col("periodo"), ["invoice_count"]),
        _long(dq_currency_sanity(fact), "DQ16", ct, F.col("periodo"),
              ["invoice_count", "avg_raw_usd", "avg_homogeneo_usd", "ratio"]),
        _long(dq_savings_spread(sav), "DQ17", ct, F.col("rubros"),
              ["kpi_min", "kpi_max", "variacion", "expected_variacion"]),
        _long(dq_tax_id_format(sup), "DQ18", ct, F.col("cuit_formato_valido"),
              ["supplier_count", "pct"]),
        _long(dq_category_distribution(sup), "DQ19", ct, F.col("category"), ["supplier_count"]),
        _long(dq_row_reconciliation(raw, staged), "DQ20", "ROW_RECONCILIATION",
              F.col("table_name"), ["raw_count", "stg_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checking statements (DuckDB SQL over the raw tables) of the checks.
def _repeated_sql(source: str, key: str, table: str, column: str, needs=()) -> str:
    return q.statement(f"""
  SELECT 'PK_UNIQUENESS' AS check_type, '{table}' AS table_name, '{column}' AS column_name,
         CAST(k AS VARCHAR) AS failing_value, count(*) AS row_count
  FROM (SELECT {key} AS k FROM {source}) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1""", needs)


DQ_UNIQUE_SUPPLIERS_SQL = _repeated_sql(
    f"proveedores WHERE NOT {q.blank('id_proveedor')}", q.trim("id_proveedor"), "proveedores",
    "id_proveedor")
DQ_UNIQUE_INVOICES_SQL = _repeated_sql(
    f"facturas WHERE NOT {q.blank('id_factura')}", q.trim("id_factura"), "facturas", "id_factura")
DQ_UNIQUE_CPI_SQL = _repeated_sql("stg_ipc", "periodo_ipc", "stg_ipc", "periodo_ipc", ("stg_ipc",))
DQ_UNIQUE_FX_SQL = _repeated_sql("stg_tc", "periodo", "stg_tc", "periodo", ("stg_tc",))
DQ_UNIQUE_SAVINGS_SQL = _repeated_sql("stg_savings_proy", "rubros", "stg_savings_proy", "rubros",
                                      ("stg_savings_proy",))

DQ_ORPHAN_INVOICES_SQL = q.statement("""
  SELECT 'FK_INTEGRITY' AS check_type, 'stg_facturas' AS table_name, 'id_proveedor' AS column_name,
         f.id_proveedor AS failing_value, count(*) AS orphaned_invoice_count
  FROM stg_facturas f
  WHERE f.id_proveedor IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stg_proveedores p WHERE p.id_proveedor = f.id_proveedor)
  GROUP BY f.id_proveedor""", ("stg_facturas", "stg_proveedores"))

DQ_ORPHAN_SAVINGS_SQL = q.statement(f"""
  SELECT 'FK_INTEGRITY' AS check_type, 'stg_savings_proy' AS table_name, 'rubros' AS column_name,
         s.rubros AS failing_value, 'No matching rubro in proveedores' AS reason
  FROM stg_savings_proy s
  WHERE NOT EXISTS (SELECT 1 FROM stg_proveedores p
                    WHERE upper({q.trim('p.rubro')}) = upper({q.trim('s.rubros')}))""",
  ("stg_savings_proy", "stg_proveedores"))

DQ_NULL_COUNTS_SQL = q.statement(
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT 'NULL_CHECK' AS check_type, 'stg_facturas' AS table_name, '{c}' AS field_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM stg_facturas"
        for c in NULL_CHECK_FIELDS) + ") WHERE null_count > 0",
    ("stg_facturas",),
)

DQ_AMOUNT_DOMAIN_SQL = q.statement("""
  SELECT 'DOMAIN_CHECK' AS check_type, 'stg_facturas.monto_usd must be > 0' AS rule,
         count(*) FILTER (WHERE monto_usd IS NULL OR monto_usd <= 0) AS failing_rows
  FROM stg_facturas""", ("stg_facturas",))

DQ_FEASIBILITY_DOMAIN_SQL = q.statement("""
  SELECT 'DOMAIN_CHECK' AS check_type, 'stg_savings_proy.factibilidad must be in [0.0, 1.0]' AS rule,
         rubros, factibilidad AS failing_value
  FROM stg_savings_proy WHERE factibilidad IS NULL OR factibilidad < 0 OR factibilidad > 1""",
  ("stg_savings_proy",))

DQ_KPI_ORDER_SQL = q.statement("""
  SELECT 'DOMAIN_CHECK' AS check_type, 'stg_savings_proy.kpi_min must be <= kpi_max' AS rule,
         rubros, kpi_min, kpi_max
  FROM stg_savings_proy WHERE kpi_min > kpi_max""", ("stg_savings_proy",))

_FAILED = "count(*) FILTER (WHERE fecha_parsed IS NULL)"
DQ_DATE_PARSE_RATE_SQL = q.statement(f"""
  SELECT 'DATE_PARSE_CHECK' AS check_type, {_FAILED} AS failed_parses, count(*) AS total_rows,
         CASE WHEN count(*) = 0 THEN NULL ELSE
           CAST({q.unscale(q.half_up_div(f'CAST({_FAILED} AS HUGEINT) * 100', 'CAST(count(*) AS HUGEINT)', 2), 2, 20)}
                AS DOUBLE) END AS pct_failed
  FROM stg_facturas""", ("stg_facturas",))

DQ_CPI_COEFFICIENT_SQL = q.statement("""
  SELECT 'HOMOGENEOUS_CURRENCY_SANITY' AS check_type, periodo_ipc, ipc, ipc_fecha_max,
         coeficiente AS coeficiente_recomputed,
         CASE WHEN coeficiente < 1 THEN 'FAIL: coeff < 1 (base period should have coeff=1)'
              WHEN coeficiente > 2.5 THEN 'WARN: coeff > 2.5 (high inflation signal - verify)'
              ELSE 'OK' END AS status
  FROM stg_ipc""", ("stg_ipc",))

DQ_FX_COVERAGE_SQL = q.statement("""
  SELECT 'TC_COVERAGE' AS check_type, f.periodo, count(*) AS invoice_count,
         'No exchange rate record for this period' AS reason
  FROM stg_facturas f
  WHERE f.periodo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_tc t WHERE t.periodo = f.periodo)
  GROUP BY f.periodo""", ("stg_facturas", "stg_tc"))

DQ_CPI_COVERAGE_SQL = q.statement("""
  SELECT 'IPC_COVERAGE' AS check_type, f.periodo, count(*) AS invoice_count,
         'No IPC record for this period' AS reason
  FROM stg_facturas f
  WHERE f.periodo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_ipc i WHERE i.periodo_ipc = f.periodo)
  GROUP BY f.periodo""", ("stg_facturas", "stg_ipc"))

DQ_CURRENCY_SANITY_SQL = q.statement("""
  SELECT 'HOMOGENEOUS_SANITY' AS check_type, periodo, count(*) AS invoice_count,
         round(avg(monto_usd), 2) AS avg_raw_usd, round(avg(monto_homogeneo_usd), 2) AS avg_homogeneo_usd,
         round(avg(monto_homogeneo_usd) / nullif(avg(monto_usd), 0), 4) AS ratio
  FROM fact_invoices WHERE monto_positivo GROUP BY periodo""", ("fact_invoices",))

DQ_SAVINGS_SPREAD_SQL = q.statement("""
  SELECT 'SAVINGS_CONSISTENCY' AS check_type, rubros, kpi_min, kpi_max, variacion,
         CAST(kpi_max - kpi_min AS DECIMAL(14,9)) AS expected_variacion,
         CASE WHEN abs(variacion - (kpi_max - kpi_min)) > 0.0001 THEN 'FAIL: variacion mismatch'
              ELSE 'OK' END AS status
  FROM stg_savings_proy""", ("stg_savings_proy",))

DQ_TAX_ID_FORMAT_SQL = q.statement(f"""
  SELECT 'CUIT_FORMAT' AS check_type, cuit_valido AS cuit_formato_valido, count(*) AS supplier_count,
         CAST({q.unscale(q.half_up_div('CAST(count(*) AS HUGEINT) * 100',
                                       'CAST(sum(count(*)) OVER () AS HUGEINT)', 2), 2, 20)} AS DOUBLE) AS pct
  FROM stg_proveedores GROUP BY cuit_valido""", ("stg_proveedores",))

DQ_CATEGORY_DISTRIBUTION_SQL = q.statement("""
  SELECT 'RUBRO_DISTRIBUTION' AS check_type, rubro AS category, count(*) AS supplier_count
  FROM stg_proveedores GROUP BY rubro""", ("stg_proveedores",))

DQ_ROW_RECONCILIATION_SQL = q.statement(
    " UNION ALL ".join(
        f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_count, "
        f"(SELECT count(*) FROM {stg}) AS stg_count"
        for raw, stg in [("proveedores", "stg_proveedores"), ("facturas", "stg_facturas"),
                         ("ipc", "stg_ipc"), ("tc", "stg_tc"), ("savings_proy", "stg_savings_proy")]
    ),
    ("stg_proveedores", "stg_facturas", "stg_ipc", "stg_tc", "stg_savings_proy"),
)

LOAD_GATE_SQL = q.statement("""
  SELECT check_name, value,
         CASE WHEN check_name IN ('fact_rows', 'alert_rows') THEN true ELSE value = 0 END AS passed
  FROM (
    SELECT 'duplicate_invoice_keys' AS check_name,
           (SELECT count(*) FROM (SELECT id_factura FROM stg_facturas GROUP BY id_factura
                                  HAVING count(*) > 1)) AS value
    UNION ALL SELECT 'orphan_invoices', (SELECT count(*) FROM stg_facturas WHERE NOT fk_valido)
    UNION ALL SELECT 'unparsed_dates', (SELECT count(*) FROM stg_facturas WHERE fecha_parsed IS NULL)
    UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM fact_invoices)
    UNION ALL SELECT 'alert_rows', (SELECT count(*) FROM alert_windows))""",
  ("stg_facturas", "fact_invoices", "alert_windows"))
