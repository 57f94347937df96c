"""Publishing jobs: the raw load, the full refresh and the partitioned invoice write.

The full refresh is one batch pass from the five raw inputs to every table of the
four layers. Each layer is written, then read back from storage by the next, so
the written tables cut the lineage: a failure in the marts reruns from the staged
tables, not from the raw files. Tables are replaced in full, so a rerun after a
stop gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audit, concentration, marts, profile, quality, sourcing
from spendlens.operators.common import one_row
from spendlens.operators.currency import currency_factors
from spendlens.plans.layers import Layers
from spendlens.sources import RAW_TABLES, read_raw_tables, warehouse_root
from spendlens.sources.raw import RAW_DESCRIPTIONS, described
from spendlens.sources.tables import DEFAULT_PREFIX, layer_database, publish_table, publish_view

STAGING_TABLES = {
    "suppliers": ("stg_proveedores", "Staged suppliers: one row per trimmed id, canonical category"),
    "invoices": ("stg_facturas", "Staged invoices: one row per id, parsed amount and date, flags"),
    "cpi": ("stg_ipc", "Staged monthly CPI with recomputed deflation coefficient"),
    "fx": ("stg_tc", "Staged monthly ARS per USD exchange rate"),
    "savings": ("stg_savings_proy", "Staged savings assumptions as fractions with feasibility tier"),
}


class LayerBuildError(RuntimeError):
    """The staged lookups cannot feed the marts (repeated months or categories, no CPI)."""


def _table(spark: SparkSession, layer: str, name: str, prefix: str) -> DataFrame:
    return spark.table(f"`{layer_database(layer, prefix)}`.`{name}`")


def _counts(spark: SparkSession, published: list[tuple[str, str]], prefix: str,
            with_layer: bool = True) -> DataFrame:
    """One row per published table with its stored row count (a scalar subquery)."""
    rows = None
    for layer, name in published:
        t = _table(spark, layer, name, prefix)
        cols = {"layer": F.lit(layer)} if with_layer else {}
        cols.update(table_name=F.lit(name), row_count=t.select(F.count(F.lit(1))).scalar())
        r = one_row(t, **cols)
        rows = r if rows is None else rows.unionByName(r)
    return rows


def publish_raw(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str,
                prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """Write the raw inputs unchanged as all-string tables; return them read back."""
    for name in RAW_TABLES:
        publish_table(described(raw[name], name), "raw", name, warehouse, RAW_DESCRIPTIONS[name], prefix)
    return {name: _table(spark, "raw", name, prefix) for name in RAW_TABLES}


def raw_load(spark: SparkSession, root: str, warehouse: str | None = None,
             prefix: str = DEFAULT_PREFIX, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Load the five raw inputs unchanged into the raw layer and stop.

    Returns table_name and row_count of each published raw table. A missing input
    raises before anything is written.
    """
    warehouse = warehouse or warehouse_root(spark)
    publish_raw(spark, read_raw_tables(spark, root, fmt, multi_line), warehouse, prefix)
    return _counts(spark, [("raw", n) for n in RAW_TABLES], prefix, with_layer=False)


def raw_profile(spark: SparkSession, root: str, warehouse: str | None = None,
                prefix: str = DEFAULT_PREFIX, fmt: str = "csv", multi_line: bool = True) -> DataFrame:
    """Load the five raw inputs into the raw layer and profile every column of what was loaded."""
    warehouse = warehouse or warehouse_root(spark)
    return profile.profile_columns(publish_raw(spark, read_raw_tables(spark, root, fmt, multi_line), warehouse, prefix))


def check_lookups(staged: dict[str, DataFrame]) -> None:
    """Refuse to build marts over repeated CPI, FX or savings keys or an empty CPI.

    A repeated month would multiply every invoice of that month in the fact.
    """
    problems = []
    if staged["cpi"].isEmpty():
        problems.append("staged CPI is empty")
    for label, check in (
        ("CPI months", quality.dq_unique_cpi(staged["cpi"])),
        ("FX months", quality.dq_unique_fx(staged["fx"])),
        ("savings categories", quality.dq_unique_savings(staged["savings"])),
    ):
        if not check.isEmpty():
            problems.append(f"repeated {label}")
    if problems:
        raise LayerBuildError("; ".join(problems))


def full_refresh(spark: SparkSession, root: str, warehouse: str | None = None,
                 prefix: str = DEFAULT_PREFIX, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Rebuild every raw, staging, mart and audit table and the three summary views.

    Returns layer, table_name and row_count of every published table. The load
    gate runs after the build and is published as the ``load_gate`` view; its
    findings are reported, not raised.
    """
    warehouse = warehouse or warehouse_root(spark)
    raw = publish_raw(spark, read_raw_tables(spark, root, fmt, multi_line), warehouse, prefix)
    published = [("raw", n) for n in RAW_TABLES]

    built = Layers(raw)
    for key, (name, text) in STAGING_TABLES.items():
        if key == "invoices":  # joined with the stored suppliers, so that Spark can split a heavy one
            built = Layers.from_staged(raw, {"suppliers": _table(spark, "staging", STAGING_TABLES["suppliers"][0], prefix)})
        part = dict(partition_by="periodo", cluster_by=("id_proveedor", "area_interna"),
                    tiebreak="id_factura") if key == "invoices" else {}
        publish_table(built.staged[key], "staging", name, warehouse, text, prefix, **part)
        published.append(("staging", name))
    staged = {key: _table(spark, "staging", name, prefix) for key, (name, _) in STAGING_TABLES.items()}
    check_lookups(staged)

    lay = Layers.from_staged(raw, staged)

    def mart(df: DataFrame, name: str, text: str, layer: str = "mart", **kw) -> DataFrame:
        publish_table(df, layer, name, warehouse, text, prefix, **kw)
        published.append((layer, name))
        return _table(spark, layer, name, prefix)

    mart(lay.dim_suppliers, "dim_suppliers", "Supplier dimension")
    mart(lay.dim_categories, "dim_categories", "Category dimension with savings assumptions")
    mart(lay.dim_areas, "dim_areas", "Buying department dimension")
    mart(lay.dim_time, "dim_time", "Month dimension with CPI, coefficient and FX")
    fact = mart(lay.fact, "fact_invoices", "Invoice fact with constant-dollar amounts",
                partition_by="periodo", cluster_by=("id_proveedor", "area_interna", "category"),
                tiebreak="id_factura")
    mart(marts.spend_by_category_period(fact), "mart_spend_by_category_period",
         "Monthly spend per category over valid invoices")
    mart(marts.spend_by_area_supplier(fact), "mart_spend_by_area_supplier",
         "Spend per department and supplier over valid invoices")
    mart(marts.executive_kpi_summary(fact), "executive_kpi_summary", "Monthly executive KPIs")
    candidates = mart(sourcing.sourcing_candidates(fact, staged["savings"]), "sourcing_candidates",
                      "Categories ranked for framework agreements")
    alerts = mart(audit.split_purchase_alerts(fact), "split_purchase_alerts",
                  "Split-purchase alerts with evidence", layer="audit")
    conc = mart(concentration.concentration_by_area(fact), "concentration_by_area",
                "Supplier shares of department spend", layer="audit")
    mart(concentration.hhi_by_area(conc), "hhi_by_area", "HHI per department", layer="audit")

    for layer, name, df in (
        ("audit", "split_purchase_summary", audit.split_purchase_summary(alerts)),
        ("audit", "repeat_favoritism_indicator", concentration.repeat_favoritism(fact)),
        ("mart", "executive_savings_summary", sourcing.executive_savings_summary(candidates)),
        ("audit", "load_gate", quality.load_gate(staged["invoices"], fact, alerts)),
    ):
        publish_view(df, layer, name, warehouse, prefix)
    return _counts(spark, published, prefix)


def currency_audit(spark: SparkSession, root: str, warehouse: str | None = None,
                   prefix: str = DEFAULT_PREFIX, base_period: int = 202602,
                   amount: int = 10000) -> DataFrame:
    """Per-month restatement factors; also replaces the published monthly KPI table
    with its current form."""
    warehouse = warehouse or warehouse_root(spark)
    lay = Layers.read(spark, root)
    publish_table(lay.executive_kpi_summary, "mart", "executive_kpi_summary", warehouse,
                  "Monthly executive KPIs", prefix)
    return currency_factors(lay.cpi, lay.fx, base_period, amount)


PARTITIONED_COLUMNS = [
    "id_factura", "id_proveedor", "periodo", "area_interna", "category", "monto_usd",
    "monto_homogeneo_usd",
]


def partitioned_invoice_write(spark: SparkSession, root: str, warehouse: str | None = None,
                              prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Publish staged invoices and the fact month-partitioned and clustered, then read
    the fact back by its table name.

    The tables are ``invoices_by_month`` (staging) and ``fact_by_month`` (mart); each run
    replaces what they hold. Reading one ``periodo`` prunes to that month's folder; rows
    without a month sit in their own partition.
    """
    warehouse = warehouse or warehouse_root(spark)
    lay = Layers.read(spark, root)
    by_month = dict(partition_by="periodo", tiebreak="id_factura")
    publish_table(lay.invoices, "staging", "invoices_by_month", warehouse, "Staged invoices by month", prefix,
                  cluster_by=("id_proveedor", "area_interna"), **by_month)
    staged = lay.staged | {"invoices": _table(spark, "staging", "invoices_by_month", prefix)}
    publish_table(Layers.from_staged(lay.raw, staged).fact, "mart", "fact_by_month", warehouse,
                  "Invoice fact by month", prefix, cluster_by=("id_proveedor", "area_interna", "category"), **by_month)
    return _table(spark, "mart", "fact_by_month", prefix).select(*PARTITIONED_COLUMNS)
