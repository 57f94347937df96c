"""Sourcing: which categories should move to a framework agreement.

Categories are scored on how often they are bought (invoice count), how many
suppliers share them (dispersion) and what a framework agreement would save
(base savings), each divided by its maximum over all categories and weighted
0.40 / 0.30 / 0.30. Categories with more than 20 suppliers are eligible; the top
three eligible ranks are candidates, ranks four to six secondary.

All windows here run over category-level rows, a handful of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import TOP_CANDIDATE, candidacy_status
from spendlens.operators import sqltext as q
from spendlens.operators.common import bounded_broadcast
from spendlens.operators.dimensions import match_key
from spendlens.operators.marts import LIMIT_USD, valid_rows

WEIGHTS = (0.40, 0.30, 0.30)


def category_metrics(fact: DataFrame, limit_usd: float = LIMIT_USD) -> DataFrame:
    """Spend profile per category over VALID invoices; orphans form the null category."""
    return valid_rows(fact).groupBy("category").agg(
        F.count("id_factura").alias("invoice_count"),
        F.count_distinct("id_proveedor").alias("distinct_suppliers"),
        F.count_distinct("area_interna").alias("distinct_areas"),
        F.sum("monto_usd").alias("total_usd"),
        F.sum("monto_homogeneo_usd").alias("total_homogeneo"),
        F.avg("monto_homogeneo_usd").cast("double").alias("avg_invoice_homogeneo"),
        F.max("monto_usd").alias("max_invoice_usd"),
        F.count_if(F.col("monto_usd") > limit_usd).alias("facturas_sobre_umbral"),
    )


def _savings(total: F.Column, feasibility: F.Column, rate: F.Column) -> F.Column:
    """``total x feasibility x rate`` rounded half-up to whole dollars; null if any is null."""
    factor = F.try_multiply(feasibility, rate)
    amount = F.try_multiply(total.cast("decimal(28,9)"), factor)
    return F.round(amount, 0).try_cast("decimal(38,0)")


def savings_scenarios(metrics: DataFrame, savings: DataFrame) -> DataFrame:
    """Minimum, base and maximum yearly savings per category and savings row.

    Savings rows match on upper-cased trimmed names (accents not folded); no
    match gives nulls, two matches give two rows.
    """
    sav = bounded_broadcast(
        savings.select(match_key("rubros").alias("_k"), "factibilidad", "factibilidad_tier",
                       "kpi_min", "kpi_max")
    )
    joined = metrics.join(sav, match_key("category") == sav["_k"], "left").drop("_k")
    total, feas = F.col("total_homogeneo"), F.col("factibilidad")
    mid = (F.col("kpi_min") + F.col("kpi_max")) / 2
    return joined.withColumns(
        {
            "min_savings_usd": _savings(total, feas, F.col("kpi_min")),
            "base_savings_usd": _savings(total, feas, mid),
            "max_savings_usd": _savings(total, feas, F.col("kpi_max")),
        }
    )


SCENARIO_COLUMNS = [
    "category", "total_homogeneo", "factibilidad", "factibilidad_tier", "kpi_min", "kpi_max",
    "min_savings_usd", "base_savings_usd", "max_savings_usd",
]


def sourcing_candidates(fact: DataFrame, savings: DataFrame, weights=WEIGHTS,
                        min_suppliers: int = 20) -> DataFrame:
    """Rank categories for framework agreements with eligibility and candidacy status.

    Scores are max-normalised over all rows; the composite uses the rounded
    savings, is rounded to 4 places for display and ranked (dense, descending)
    on its unrounded value. Ineligible categories, the null category included,
    are ranked too.
    """
    w_freq, w_disp, w_sav = weights
    scen = savings_scenarios(category_metrics(fact), savings)
    everything = Window.partitionBy()

    def score(col: str) -> F.Column:
        return F.try_divide(F.col(col).cast("double"), F.max(col).over(everything).cast("double"))

    scored = scen.withColumns(
        {
            "eligible": F.col("distinct_suppliers") > min_suppliers,
            "freq_score": score("invoice_count"),
            "dispersion_score": score("distinct_suppliers"),
            "savings_score": score("base_savings_usd"),
        }
    )
    composite = (
        F.lit(w_freq) * F.col("freq_score")
        + F.lit(w_disp) * F.col("dispersion_score")
        + F.lit(w_sav) * F.coalesce(F.col("savings_score"), F.lit(0.0))
    )
    ranked = scored.withColumn("_composite", composite).withColumn(
        "candidate_rank", F.dense_rank().over(Window.orderBy(F.col("_composite").desc_nulls_last()))
    )
    return ranked.select(
        "category",
        F.col("candidate_rank").cast("int").alias("candidate_rank"),
        candidacy_status("eligible", "candidate_rank").alias("candidacy_status"),
        "invoice_count",
        "distinct_suppliers",
        "distinct_areas",
        "eligible",
        "total_usd",
        "total_homogeneo",
        "avg_invoice_homogeneo",
        "max_invoice_usd",
        "facturas_sobre_umbral",
        "factibilidad",
        "factibilidad_tier",
        "kpi_min",
        "kpi_max",
        "min_savings_usd",
        "base_savings_usd",
        "max_savings_usd",
        "freq_score",
        "dispersion_score",
        "savings_score",
        F.round("_composite", 4).alias("composite_score"),
        F.current_timestamp().alias("etl_ts"),
    )


def executive_savings_summary(candidates: DataFrame) -> DataFrame:
    """One row: addressable spend of all categories and spend and savings of the
    top candidates (0 when there are none)."""
    top = F.col("candidacy_status") == TOP_CANDIDATE

    def top_sum(col: str, dtype: str) -> F.Column:
        return F.coalesce(F.sum(F.when(top, F.col(col))), F.lit(0)).cast(dtype)

    return candidates.agg(
        F.count_distinct("category").alias("total_categories"),
        F.count_if(top).alias("top_candidates"),
        F.sum("total_homogeneo").cast("decimal(38,9)").alias("total_addressable_spend"),
        top_sum("total_homogeneo", "decimal(38,9)").alias("candidate_spend"),
        top_sum("min_savings_usd", "decimal(38,0)").alias("total_min_savings"),
        top_sum("base_savings_usd", "decimal(38,0)").alias("total_base_savings"),
        top_sum("max_savings_usd", "decimal(38,0)").alias("total_max_savings"),
    )


# Checking statements (DuckDB SQL over the raw tables) of the sourcing jobs.
# Savings are exact: totals, feasibility and rates are scaled to integers of
# 10^-9, multiplied, and rounded half-up to whole dollars.
_E27 = "CAST('1000000000000000000000000000' AS HUGEINT)"


def _savings_sql(rate_sum: str, halves: bool) -> str:
    product = f"({q.scaled('total_homogeneo', 9)} * {q.scaled('factibilidad', 9)} * ({rate_sum}))"
    divisor = f"({_E27} * 2)" if halves else _E27
    return f"CAST({q.half_up_div(product, divisor, 0)} AS DECIMAL(38,0))"


q.register_view("category_metrics", """
  SELECT category, count(DISTINCT id_factura) AS invoice_count,
         count(DISTINCT id_proveedor) AS distinct_suppliers, count(DISTINCT area_interna) AS distinct_areas,
         CAST(sum(monto_usd) AS DECIMAL(28,4)) AS total_usd,
         CAST(sum(monto_homogeneo_usd) AS DECIMAL(36,9)) AS total_homogeneo,
         CAST(avg(monto_homogeneo_usd) AS DOUBLE) AS avg_invoice_homogeneo,
         max(monto_usd) AS max_invoice_usd,
         CAST(count(*) FILTER (WHERE monto_usd > 15000) AS BIGINT) AS facturas_sobre_umbral
  FROM valid_fact GROUP BY category""", ("valid_fact",))

q.register_view("savings_scenarios", f"""
  SELECT m.*, s.factibilidad, s.factibilidad_tier, s.kpi_min, s.kpi_max,
         {_savings_sql(q.scaled('kpi_min', 9), False)} AS min_savings_usd,
         {_savings_sql(q.scaled('kpi_min', 9) + ' + ' + q.scaled('kpi_max', 9), True)} AS base_savings_usd,
         {_savings_sql(q.scaled('kpi_max', 9), False)} AS max_savings_usd
  FROM category_metrics m
  LEFT JOIN stg_savings_proy s ON upper({q.trim('m.category')}) = upper({q.trim('s.rubros')})""",
  ("category_metrics", "stg_savings_proy"))

q.register_view("sourcing_candidates", """
  SELECT category, CAST(dense_rank() OVER (ORDER BY composite DESC NULLS LAST) AS INT) AS candidate_rank,
         CASE WHEN eligible AND dense_rank() OVER (ORDER BY composite DESC NULLS LAST) <= 3
                THEN 'TOP CANDIDATO ACUERDO MARCO'
              WHEN eligible AND dense_rank() OVER (ORDER BY composite DESC NULLS LAST) <= 6
                THEN 'CANDIDATO SECUNDARIO'
              ELSE 'NO PRIORIZADO' END AS candidacy_status,
         invoice_count, distinct_suppliers, distinct_areas, eligible, total_usd, total_homogeneo,
         max_invoice_usd, facturas_sobre_umbral, factibilidad_tier, min_savings_usd, base_savings_usd,
         max_savings_usd, freq_score, dispersion_score, savings_score,
         round(composite, 4) AS composite_score, current_timestamp AS etl_ts
  FROM (
    SELECT *, 0.4 * freq_score + 0.3 * dispersion_score + 0.3 * coalesce(savings_score, 0.0) AS composite
    FROM (
      SELECT *, distinct_suppliers > 20 AS eligible,
        CAST(invoice_count AS DOUBLE) / nullif(CAST(max(invoice_count) OVER () AS DOUBLE), 0) AS freq_score,
        CAST(distinct_suppliers AS DOUBLE) / nullif(CAST(max(distinct_suppliers) OVER () AS DOUBLE), 0)
          AS dispersion_score,
        CAST(base_savings_usd AS DOUBLE) / nullif(CAST(max(base_savings_usd) OVER () AS DOUBLE), 0)
          AS savings_score
      FROM savings_scenarios))""", ("savings_scenarios",))

CATEGORY_METRICS_SQL = q.statement("SELECT * FROM category_metrics", ("category_metrics",))
SAVINGS_SCENARIOS_SQL = q.statement(
    "SELECT category, total_homogeneo, factibilidad, factibilidad_tier, kpi_min, kpi_max, "
    "min_savings_usd, base_savings_usd, max_savings_usd FROM savings_scenarios",
    ("savings_scenarios",),
)
SOURCING_CANDIDATES_SQL = q.statement("SELECT * FROM sourcing_candidates", ("sourcing_candidates",))
EXECUTIVE_SAVINGS_SUMMARY_SQL = q.statement("""
  SELECT count(DISTINCT category) AS total_categories,
         CAST(count(*) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO') AS BIGINT)
           AS top_candidates,
         CAST(sum(total_homogeneo) AS DECIMAL(38,9)) AS total_addressable_spend,
         CAST(coalesce(sum(total_homogeneo) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO'), 0)
              AS DECIMAL(38,9)) AS candidate_spend,
         CAST(coalesce(sum(min_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO'), 0)
              AS DECIMAL(38,0)) AS total_min_savings,
         CAST(coalesce(sum(base_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO'), 0)
              AS DECIMAL(38,0)) AS total_base_savings,
         CAST(coalesce(sum(max_savings_usd) FILTER (WHERE candidacy_status = 'TOP CANDIDATO ACUERDO MARCO'), 0)
              AS DECIMAL(38,0)) AS total_max_savings
  FROM sourcing_candidates""", ("sourcing_candidates",))
