"""Supplier concentration and repeated favouritism per buying department.

Shares, ranks and flags use constant-dollar spend. The Herfindahl-Hirschman
index of a department is the sum over its suppliers of (share x 100)^2: 10000 for
a single supplier, 10000/n for n equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import concentration_risk, favoritism_severity, hhi_label
from spendlens.operators import audit  # registers the auditable-rows view
from spendlens.operators import sqltext as q
from spendlens.operators.marts import auditable_rows
from spendlens.operators.ranking import rank_within_groups


def supplier_spend_by_area(fact: DataFrame) -> DataFrame:
    """AUDITABLE spend per (department, supplier); null departments are left out."""
    rows = auditable_rows(fact).filter(F.col("area_interna").isNotNull())
    return rows.groupBy("area_interna", "id_proveedor", "supplier_name", "category").agg(
        F.sum("monto_homogeneo_usd").alias("spend_homogeneo"),
        F.sum("monto_usd").alias("spend_usd"),
        F.count("id_factura").alias("invoice_count"),
        F.count_distinct("periodo").alias("periodos_activos"),
    )


def _share(part: str, whole: str) -> F.Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def supplier_shares(fact: DataFrame) -> DataFrame:
    """Each supplier's share of its department's spend, with the department's totals.

    Totals are an aggregate of the per-supplier rows joined back by department (a
    department-sized result that adaptive execution broadcasts from its measured
    size), so no window has to hold a whole department.
    """
    per = supplier_spend_by_area(fact)
    totals = per.groupBy("area_interna").agg(
        F.sum("spend_homogeneo").cast("decimal(36,9)").alias("area_total_homogeneo"),
        F.sum("spend_usd").cast("decimal(28,4)").alias("area_total_usd"),
        F.sum("invoice_count").alias("area_invoices"),
        F.count(F.lit(1)).alias("area_supplier_count"),
    )
    return per.join(totals, "area_interna", "inner").withColumns(
        {
            "share_homogeneo": _share("spend_homogeneo", "area_total_homogeneo"),
            "share_usd": _share("spend_usd", "area_total_usd"),
        }
    )


def _largest_first() -> list[Column]:
    return [F.desc_nulls_last("spend_homogeneo"), F.asc_nulls_last("id_proveedor")]


def concentration_by_area(fact: DataFrame) -> DataFrame:
    """Each supplier's share of its department's spend, with rank, HHI component,
    top-1, top-5 and favouritism flags.

    Ranks come from a range-partitioned global sort (``rank_within_groups``), which
    spreads a large department over many tasks.
    """
    ranked = rank_within_groups(
        supplier_shares(fact),
        ["area_interna"],
        _largest_first(),
        "rank_area",
    )
    rank = F.col("rank_area")
    share = F.col("share_homogeneo")
    return ranked.select(
        "area_interna",
        "id_proveedor",
        "supplier_name",
        "category",
        "spend_homogeneo",
        "spend_usd",
        "invoice_count",
        "periodos_activos",
        "area_total_homogeneo",
        "area_total_usd",
        "area_invoices",
        "area_supplier_count",
        "share_homogeneo",
        "share_usd",
        rank.cast("int").alias("rank_area"),
        (F.pow(share, 2) * 10000).alias("hhi_comp"),
        (rank == 1).alias("is_top1"),
        (rank <= 5).alias("is_top5"),
        ((rank == 1) & (share > 0.40)).alias("flag_favoritism_40"),
        ((rank == 1) & (share > 0.60)).alias("flag_favoritism_60"),
    )


def hhi_by_area(shares: DataFrame) -> DataFrame:
    """HHI per department with top-1 and top-5 share and spend and two risk labels.

    ``shares`` are the rows of :func:`supplier_shares` or of the concentration
    table. The index is a plain sum. For the five largest suppliers each task keeps
    its own five per department before the shuffle, so no task ranks a department.
    The labels test the rounded score.
    """
    place = F.row_number().over(Window.partitionBy("area_interna").orderBy(*_largest_first()))
    first = F.col("place") == 1
    largest = shares.select("area_interna", "id_proveedor", "supplier_name", "spend_homogeneo", "share_homogeneo", place.alias("place"))
    largest = largest.filter(F.col("place") <= 5).groupBy("area_interna").agg(
        F.max(F.when(first, F.col("share_homogeneo"))).alias("top1_share"),
        F.max(F.when(first, F.col("supplier_name"))).alias("top1_supplier"),
        F.max(F.when(first, F.col("spend_homogeneo"))).alias("top1_spend"),
        F.sum("share_homogeneo").alias("top5_share"),
        F.sum("spend_homogeneo").cast("decimal(36,9)").alias("top5_spend"),
    )
    agg = shares.groupBy("area_interna").agg(
        F.max("area_total_homogeneo").alias("area_total_homogeneo"),
        F.max("area_supplier_count").alias("supplier_count"),
        F.round(F.sum(F.pow("share_homogeneo", F.lit(2)) * 10000)).alias("hhi_score"),
    ).join(largest, "area_interna")
    return agg.select(
        "area_interna",
        "area_total_homogeneo",
        "supplier_count",
        F.col("hhi_score").cast("double").alias("hhi_score"),
        "top1_share",
        "top1_supplier",
        "top1_spend",
        "top5_share",
        "top5_spend",
        concentration_risk("hhi_score").alias("concentration_risk"),
        hhi_label("hhi_score").alias("hhi_label"),
    )


def period_top_supplier(fact: DataFrame) -> DataFrame:
    """The leading supplier by constant-dollar spend in each department and month.

    Ties go to the smaller supplier id and suppliers with no restated spend come
    last. The leader is picked with a grouped ``min`` over an ordering struct, an
    aggregation that combines map-side, so no window holds a department-month.
    Null departments form their own group.
    """
    rows = auditable_rows(fact)
    spend = rows.groupBy("area_interna", "periodo", "id_proveedor", "supplier_name", "category").agg(
        F.sum("monto_homogeneo_usd").alias("periodo_spend")
    )
    best = F.min(
        F.struct(
            F.col("periodo_spend").isNull().alias("n"),
            (-F.col("periodo_spend")).alias("neg"),
            F.col("id_proveedor").alias("id"),
            F.col("supplier_name").alias("name"),
            F.col("category").alias("cat"),
            F.col("periodo_spend").alias("spend"),
        )
    )
    top = spend.groupBy("area_interna", "periodo").agg(best.alias("_t"))
    return top.select(
        "area_interna",
        "periodo",
        F.col("_t.id").alias("id_proveedor"),
        F.col("_t.name").alias("supplier_name"),
        F.col("_t.cat").alias("category"),
        F.col("_t.spend").alias("periodo_spend"),
        F.lit(1).cast("int").alias("rank_periodo"),
    )


def repeat_favoritism(fact: DataFrame, min_periods: int = 2) -> DataFrame:
    """Suppliers that led a department in at least ``min_periods`` months,
    consecutive or not, with a severity."""
    top = period_top_supplier(fact)
    agg = top.groupBy("area_interna", "id_proveedor", "supplier_name", "category").agg(
        F.count_distinct("periodo").alias("periodos_como_top"),
        F.sum("periodo_spend").alias("gasto_total_como_top"),
        F.min("periodo").alias("primer_periodo_top"),
        F.max("periodo").alias("ultimo_periodo_top"),
    )
    return agg.filter(F.col("periodos_como_top") >= min_periods).withColumn(
        "favoritism_severity", favoritism_severity("periodos_como_top")
    )


# Checking statements (DuckDB SQL over the raw tables) of the concentration jobs.
q.register_view("concentration_by_area", """
  SELECT area_interna, id_proveedor, supplier_name, category, spend_homogeneo, spend_usd,
         invoice_count, periodos_activos, area_total_homogeneo, area_total_usd, area_invoices,
         area_supplier_count,
         CASE WHEN area_total_homogeneo = 0 THEN NULL
              ELSE CAST(spend_homogeneo AS DOUBLE) / CAST(area_total_homogeneo AS DOUBLE) END
           AS share_homogeneo,
         CASE WHEN area_total_usd = 0 THEN NULL
              ELSE CAST(spend_usd AS DOUBLE) / CAST(area_total_usd AS DOUBLE) END AS share_usd,
         rank_area,
         power(CASE WHEN area_total_homogeneo = 0 THEN NULL
                    ELSE CAST(spend_homogeneo AS DOUBLE) / CAST(area_total_homogeneo AS DOUBLE) END, 2)
           * 10000 AS hhi_comp,
         rank_area = 1 AS is_top1, rank_area <= 5 AS is_top5,
         rank_area = 1 AND CAST(spend_homogeneo AS DOUBLE) / CAST(area_total_homogeneo AS DOUBLE) > 0.40
           AS flag_favoritism_40,
         rank_area = 1 AND CAST(spend_homogeneo AS DOUBLE) / CAST(area_total_homogeneo AS DOUBLE) > 0.60
           AS flag_favoritism_60
  FROM (
    SELECT *,
      CAST(sum(spend_homogeneo) OVER (PARTITION BY area_interna) AS DECIMAL(36,9)) AS area_total_homogeneo,
      CAST(sum(spend_usd) OVER (PARTITION BY area_interna) AS DECIMAL(28,4)) AS area_total_usd,
      CAST(sum(invoice_count) OVER (PARTITION BY area_interna) AS BIGINT) AS area_invoices,
      count(*) OVER (PARTITION BY area_interna) AS area_supplier_count,
      CAST(row_number() OVER (PARTITION BY area_interna ORDER BY spend_homogeneo DESC NULLS LAST,
                              id_proveedor ASC NULLS LAST) AS INT) AS rank_area
    FROM (SELECT area_interna, id_proveedor, supplier_name, category,
                 CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS spend_homogeneo,
                 CAST(sum(monto_usd) AS DECIMAL(28,4)) AS spend_usd, count(*) AS invoice_count,
                 count(DISTINCT periodo) AS periodos_activos
          FROM audit_rows GROUP BY ALL)
  )""", ("audit_rows",))

q.register_view("hhi_by_area", """
  SELECT area_interna, area_total_homogeneo, supplier_count, hhi_score,
         top1_share, top1_supplier, top1_spend, top5_share, top5_spend,
         CASE WHEN hhi_score > 2500 THEN 'RIESGO ALTO' WHEN hhi_score > 1500 THEN 'RIESGO MEDIO'
              ELSE 'BAJO RIESGO' END AS concentration_risk,
         CASE WHEN hhi_score > 2500 THEN 'Altamente Concentrado'
              WHEN hhi_score > 1500 THEN 'Moderadamente Concentrado' ELSE 'Competitivo' END AS hhi_label
  FROM (SELECT area_interna, max(area_total_homogeneo) AS area_total_homogeneo,
               max(area_supplier_count) AS supplier_count, CAST(round(sum(hhi_comp)) AS DOUBLE) AS hhi_score,
               max(share_homogeneo) FILTER (WHERE rank_area = 1) AS top1_share,
               max(supplier_name) FILTER (WHERE rank_area = 1) AS top1_supplier,
               max(spend_homogeneo) FILTER (WHERE rank_area = 1) AS top1_spend,
               sum(share_homogeneo) FILTER (WHERE rank_area <= 5) AS top5_share,
               CAST(sum(spend_homogeneo) FILTER (WHERE rank_area <= 5) AS DECIMAL(36,9)) AS top5_spend
        FROM concentration_by_area GROUP BY area_interna)""", ("concentration_by_area",))

q.register_view("period_top_supplier", """
  SELECT area_interna, periodo, id_proveedor, supplier_name, category, periodo_spend,
         CAST(1 AS INT) AS rank_periodo
  FROM (SELECT *, row_number() OVER (PARTITION BY area_interna, periodo
                                      ORDER BY periodo_spend DESC NULLS LAST, id_proveedor) AS rn
        FROM (SELECT area_interna, periodo, id_proveedor, supplier_name, category,
                     CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS periodo_spend
              FROM fact_invoices WHERE monto_positivo AND fecha_ok AND fk_valido GROUP BY ALL))
  WHERE rn = 1""", ("fact_invoices",))

CONCENTRATION_BY_AREA_SQL = q.statement("SELECT * FROM concentration_by_area", ("concentration_by_area",))
HHI_BY_AREA_SQL = q.statement("SELECT * FROM hhi_by_area", ("hhi_by_area",))
PERIOD_TOP_SUPPLIER_SQL = q.statement("SELECT * FROM period_top_supplier", ("period_top_supplier",))
REPEAT_FAVORITISM_SQL = q.statement("""
  SELECT area_interna, id_proveedor, supplier_name, category, count(DISTINCT periodo) AS periodos_como_top,
         CAST(sum(periodo_spend) AS DECIMAL(38,9)) AS gasto_total_como_top,
         min(periodo) AS primer_periodo_top, max(periodo) AS ultimo_periodo_top,
         CASE WHEN count(DISTINCT periodo) >= 6 THEN 'FAVORITISM SISTEMÁTICO'
              WHEN count(DISTINCT periodo) >= 3 THEN 'FAVORITISM RECURRENTE' ELSE 'AISLADO' END
           AS favoritism_severity
  FROM period_top_supplier GROUP BY area_interna, id_proveedor, supplier_name, category
  HAVING count(DISTINCT periodo) >= 2""", ("period_top_supplier",))
