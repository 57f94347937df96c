"""Split-purchase audit.

A purchase split into several invoices to stay under the direct-purchase limit
shows up as a supplier billing one department more than the limit within a
week. For every AUDITABLE invoice (the anchor) the window holds the invoices of
the same supplier and department dated from six days before the anchor up to the
anchor's day, every invoice of that day included.

Scale: invoices are first summed per (supplier, department, day). The 7-day
range frame then runs over at most one row per calendar day of a key, so a
supplier that bills a large share of all invoices costs a calendar-bounded
window, not one task holding all of its invoices. The per-day windows are joined
back to the invoices on (supplier, department, day), which adaptive execution can
split when one key-day is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import alert_severity
from spendlens.operators import sqltext as q
from spendlens.operators.marts import LIMIT_USD, auditable_rows

KEY = ["id_proveedor", "area_interna"]
AUDIT_COLUMNS = [
    "id_factura", *KEY, "fecha", "monto_usd", "supplier_name", "category", "fk_valido", "monto_positivo", "fecha_ok",
]
"""Columns of the fact that the audit reads."""


def audit_rows(fact: DataFrame) -> DataFrame:
    """AUDITABLE invoices with a department; null departments never form a window."""
    return auditable_rows(fact).filter(F.col("area_interna").isNotNull())


def daily_spend(rows: DataFrame) -> DataFrame:
    """Invoice count and nominal total per (supplier, department, day)."""
    return rows.groupBy(*KEY, "fecha").agg(
        F.count(F.lit(1)).alias("day_count"), F.sum("monto_usd").alias("day_total")
    )


def daily_windows(rows: DataFrame, days: int = 7) -> DataFrame:
    """For each (supplier, department, day) with invoices: the window's member
    count, nominal total and earliest member date."""
    w = Window.partitionBy(*KEY).orderBy(F.unix_date("fecha")).rangeBetween(-(days - 1), 0)
    return daily_spend(rows).select(
        *KEY,
        "fecha",
        F.sum("day_count").over(w).cast("bigint").alias("window_invoice_count"),
        F.sum("day_total").over(w).cast("decimal(28,4)").alias("window_total_usd"),
        F.min("fecha").over(w).alias("window_start"),
    )


def rolling_spend(fact: DataFrame, days: int = 7) -> DataFrame:
    """One row per AUDITABLE invoice with its 7-day same-supplier, same-department window.

    Columns: anchor_invoice, id_proveedor, area_interna, anchor_date,
    anchor_amount_usd, window_invoice_count, window_total_usd, window_start,
    window_end, plus supplier_name and category for the alert table.
    """
    rows = audit_rows(fact)
    anchors = rows.select(
        F.col("id_factura").alias("anchor_invoice"),
        *KEY,
        F.col("fecha").alias("anchor_date"),
        F.col("monto_usd").alias("anchor_amount_usd"),
        "supplier_name",
        "category",
    )
    windows = daily_windows(rows, days).withColumnRenamed("fecha", "anchor_date")
    joined = anchors.join(windows, [*KEY, "anchor_date"], "inner")
    return joined.select(
        "anchor_invoice",
        *KEY,
        "anchor_date",
        "anchor_amount_usd",
        "window_invoice_count",
        "window_total_usd",
        "window_start",
        F.col("anchor_date").alias("window_end"),
        "supplier_name",
        "category",
    )


def _alert_id(anchor, start, end):
    return F.md5(
        F.concat(anchor, F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"))
    )


def alert_windows(fact: DataFrame, threshold: float = LIMIT_USD, days: int = 7) -> DataFrame:
    """Rolling windows whose nominal total exceeds ``threshold``, with severity,
    excess, ratio to the limit and a deterministic ``alert_id``.

    A single invoice above the limit alerts on its own; overlapping windows give
    separate alerts.
    """
    total = F.col("window_total_usd")
    limit = F.lit(threshold).cast("decimal(18,4)")
    return rolling_spend(fact, days).filter(total > limit).select(
        _alert_id(F.col("anchor_invoice"), F.col("window_start"), F.col("window_end")).alias("alert_id"),
        "anchor_invoice",
        *KEY,
        "supplier_name",
        "category",
        "anchor_date",
        "window_start",
        "window_end",
        "window_invoice_count",
        "window_total_usd",
        "anchor_amount_usd",
        F.greatest(total - limit, F.lit(0)).cast("decimal(28,4)").alias("excedente_usd"),
        F.round(total / limit, 2).cast("decimal(10,2)").alias("bypass_ratio"),
        alert_severity(total, threshold).alias("severity"),
    )


def with_window_members(fact: DataFrame, alerts: DataFrame, days: int = 7) -> DataFrame:
    """``alerts`` with ``window_facturas``: the invoices of each alert's window as structs, ordered by (date, id).

    The calendar is cut into stretches of ``days`` days. A window reaches into at most two, so each
    invoice is sent to its own stretch and the next, and each alert to the stretch of its day, where
    the window is picked from the days' invoices. What is shuffled grows with the invoices, not with
    the members of all windows.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / days)
    reached = F.sequence(stretch("fecha"), stretch(F.date_add("fecha", days - 1)))
    member = F.struct(F.col("id_factura").alias("fac"), F.col("fecha").alias("dt"), F.col("monto_usd").alias("amt"))
    rows = audit_rows(fact).select(*KEY, "fecha", member.alias("member"), F.explode(reached).alias("_stretch"))
    by_day = rows.repartition(*KEY, "_stretch").groupBy(*KEY, "_stretch", "fecha").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    stretches = by_day.groupBy(*KEY, "_stretch").agg(F.sort_array(F.collect_list(F.struct("fecha", "members"))).alias("_days"))
    inside = lambda day: day["fecha"].between(F.date_sub("anchor_date", days - 1), F.col("anchor_date"))
    window = F.flatten(F.transform(F.filter("_days", inside), lambda day: day["members"]))
    joined = alerts.withColumn("_stretch", stretch("anchor_date")).join(stretches, [*KEY, "_stretch"])
    return joined.select(*(joined[name] for name in alerts.columns), window.alias("window_facturas"))


def split_purchase_evidence(fact: DataFrame, threshold: float = LIMIT_USD, days: int = 7,
                            alerts: DataFrame | None = None) -> DataFrame:
    """One row per (alert, member invoice), members numbered by (date, id)."""
    if alerts is None:
        alerts = alert_windows(fact, threshold, days)
    found = with_window_members(fact, alerts.select("alert_id", "anchor_invoice", *KEY, "anchor_date"), days)
    members = found.select("alert_id", "anchor_invoice", F.posexplode("window_facturas").alias("_place", "_member"))
    return members.select("alert_id", "anchor_invoice", (F.col("_place") + 1).alias("position"), "_member.*")


ALERT_COLUMNS = [
    "alert_id", "anchor_invoice", "id_proveedor", "supplier_name", "area_interna", "category",
    "anchor_date", "window_start", "window_end", "window_invoice_count", "window_total_usd",
    "anchor_amount_usd", "excedente_usd", "bypass_ratio", "severity", "window_facturas", "alert_ts",
]


def split_purchase_alerts(fact: DataFrame, threshold: float = LIMIT_USD, days: int = 7,
                          with_evidence: bool = True) -> DataFrame:
    """Split-purchase alerts with severity, excess, evidence array and run time.

    ``window_facturas`` lists each window's members and stands in every alert, so callers that do not need it pass
    ``with_evidence=False`` (the column is then null) and read the flat
    ``split_purchase_evidence`` instead.
    """
    alerts = alert_windows(fact, threshold, days)
    if with_evidence:
        alerts = with_window_members(fact, alerts, days)
    else:
        member = "struct<fac:string,dt:date,amt:decimal(18,4)>"
        alerts = alerts.withColumn("window_facturas", F.lit(None).cast(f"array<{member}>"))
    return alerts.withColumn("alert_ts", F.current_timestamp()).select(*ALERT_COLUMNS)


def split_purchase_summary(alerts: DataFrame) -> DataFrame:
    """Alerts by severity, department and category.

    ``total_alerted_usd`` sums window totals, so an invoice inside several
    overlapping windows counts once per window; ``alerted_invoices_distinct``
    gives the spend of the distinct invoices.
    """
    return alerts.groupBy("severity", "area_interna", "category").agg(
        F.count_distinct("alert_id").alias("alert_count"),
        F.count_distinct("id_proveedor").alias("suppliers_involved"),
        F.sum("window_total_usd").alias("total_alerted_usd"),
        F.sum("excedente_usd").alias("total_excedente_usd"),
        F.avg(F.col("bypass_ratio").cast("double")).alias("avg_bypass_ratio"),
        F.max("anchor_date").alias("ultima_alerta"),
    )


def alerted_invoices_distinct(fact: DataFrame, threshold: float = LIMIT_USD, days: int = 7,
                              alerts: DataFrame | None = None) -> DataFrame:
    """Per department: the distinct invoices inside any alert window, counted once.

    An invoice dated d lies in an alert window exactly when its supplier and
    department have an alerting anchor on one of the days d .. d+6 whose window
    starts on or before d. So the alerting (supplier, department, day) keys are
    expanded to the days they cover, made distinct and joined to the invoices:
    no (alert, member) pair is built.
    """
    rows = audit_rows(fact)
    if alerts is None:
        alerts = alert_windows(fact, threshold, days)
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    covered = (
        alerts.select(*KEY, "anchor_date", "window_start").distinct()
        .select(*KEY, "window_start", F.explode(offsets).alias("_k"), "anchor_date")
        .withColumn("fecha", F.date_sub("anchor_date", F.col("_k")))
        .filter(F.col("fecha") >= F.col("window_start"))
        .select(*KEY, "fecha")
        .distinct()
    )
    members = rows.join(covered, [*KEY, "fecha"], "left_semi")
    spend = members.groupBy("area_interna").agg(
        F.count("id_factura").alias("invoice_count"),
        F.sum("monto_usd").alias("spend_usd"),
    )
    counts = alerts.groupBy("area_interna").agg(F.count_distinct("alert_id").alias("alert_count"))
    return spend.join(counts, "area_interna", "inner").select(
        "area_interna", "invoice_count", "spend_usd", "alert_count"
    )


# Checking statements (DuckDB SQL over the raw tables) of the audit jobs. The
# rolling window is written as a self-join on supplier, department and a date
# range, which also checks the per-day window rewrite above.
q.register_view("audit_rows", """
  SELECT * FROM fact_invoices
  WHERE monto_positivo AND fecha_ok AND fk_valido AND area_interna IS NOT NULL""", ("fact_invoices",))

q.register_view("rolling_spend", """
  SELECT a.id_factura AS anchor_invoice, a.id_proveedor, a.area_interna, a.fecha AS anchor_date,
         a.monto_usd AS anchor_amount_usd, count(*) AS window_invoice_count,
         CAST(sum(b.monto_usd) AS DECIMAL(28,4)) AS window_total_usd, min(b.fecha) AS window_start,
         a.fecha AS window_end, a.supplier_name, a.category
  FROM audit_rows a JOIN audit_rows b
    ON a.id_proveedor = b.id_proveedor AND a.area_interna = b.area_interna
   AND b.fecha BETWEEN a.fecha - 6 AND a.fecha
  GROUP BY a.id_factura, a.id_proveedor, a.area_interna, a.fecha, a.monto_usd, a.supplier_name,
           a.category""", ("audit_rows",))

_RATIO = q.unscale(q.half_up_div(q.scaled("window_total_usd", 4), "150000000", 2), 2, 10)
q.register_view("alert_windows", f"""
  SELECT md5(anchor_invoice || strftime(window_start, '%Y-%m-%d') || strftime(window_end, '%Y-%m-%d'))
           AS alert_id,
         anchor_invoice, id_proveedor, supplier_name, area_interna, category, anchor_date, window_start,
         window_end, window_invoice_count, window_total_usd, anchor_amount_usd,
         CAST(greatest(window_total_usd - 15000, 0) AS DECIMAL(28,4)) AS excedente_usd,
         {_RATIO} AS bypass_ratio,
         CASE WHEN window_total_usd > 50000 THEN 'CRÍTICO' WHEN window_total_usd > 30000 THEN 'ALTO'
              ELSE 'MEDIO' END AS severity
  FROM rolling_spend WHERE window_total_usd > 15000""", ("rolling_spend",))

q.register_view("split_purchase_evidence", """
  SELECT al.alert_id, al.anchor_invoice,
         CAST(row_number() OVER (PARTITION BY al.anchor_invoice ORDER BY b.fecha, b.id_factura) AS INT)
           AS position,
         b.id_factura AS fac, b.fecha AS dt, b.monto_usd AS amt
  FROM alert_windows al JOIN audit_rows b
    ON b.id_proveedor = al.id_proveedor AND b.area_interna = al.area_interna
   AND b.fecha BETWEEN al.anchor_date - 6 AND al.anchor_date""", ("alert_windows", "audit_rows"))

ROLLING_SPEND_SQL = q.statement("""
  SELECT anchor_invoice, id_proveedor, area_interna, anchor_date, anchor_amount_usd,
         window_invoice_count, window_total_usd, window_start, window_end
  FROM rolling_spend""", ("rolling_spend",))

SPLIT_PURCHASE_ALERTS_SQL = q.statement("""
  SELECT a.*, e.window_facturas, current_timestamp AS alert_ts
  FROM alert_windows a JOIN (
    SELECT anchor_invoice, list({'fac': fac, 'dt': dt, 'amt': amt} ORDER BY position) AS window_facturas
    FROM split_purchase_evidence GROUP BY anchor_invoice) e USING (anchor_invoice)""",
    ("alert_windows", "split_purchase_evidence"))

SPLIT_PURCHASE_EVIDENCE_SQL = q.statement("SELECT * FROM split_purchase_evidence",
                                          ("split_purchase_evidence",))

SPLIT_PURCHASE_SUMMARY_SQL = q.statement("""
  SELECT severity, area_interna, category, count(DISTINCT alert_id) AS alert_count,
         count(DISTINCT id_proveedor) AS suppliers_involved,
         CAST(sum(window_total_usd) AS DECIMAL(38,4)) AS total_alerted_usd,
         CAST(sum(excedente_usd) AS DECIMAL(38,4)) AS total_excedente_usd,
         CAST(avg(bypass_ratio) AS DOUBLE) AS avg_bypass_ratio, max(anchor_date) AS ultima_alerta
  FROM alert_windows GROUP BY ALL""", ("alert_windows",))

ALERTED_INVOICES_DISTINCT_SQL = q.statement("""
  SELECT m.area_interna, m.invoice_count, m.spend_usd, c.alert_count
  FROM (SELECT area_interna, count(*) AS invoice_count, CAST(sum(amt) AS DECIMAL(28,4)) AS spend_usd
        FROM (SELECT DISTINCT al.area_interna, e.fac, e.amt
              FROM split_purchase_evidence e JOIN alert_windows al USING (anchor_invoice))
        GROUP BY area_interna) m
  JOIN (SELECT area_interna, count(DISTINCT alert_id) AS alert_count FROM alert_windows
        GROUP BY area_interna) c USING (area_interna)""", ("split_purchase_evidence", "alert_windows"))
