"""Every table of the four layers, built lazily from the five raw inputs.

``Layers`` is a plain composition of the operator functions. Each attribute is a
lazy DataFrame built on first use and shared afterwards, so one job that needs
the fact and the alerts plans a single lineage for both. Nothing but the invoices
under audit is computed until a caller runs an action or writes a table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import audit, concentration, currency, dimensions, marts, quality
from spendlens.operators import reports, sourcing, staging
from spendlens.sources import read_raw_tables
from spendlens.sources.tables import stored


class Layers:
    """Raw, staging, mart and audit tables over one set of raw inputs.

    ``raw`` maps proveedores, facturas, ipc, tc and savings_proy to all-string
    DataFrames. ``threshold`` is the direct-purchase limit in USD and ``days``
    the split-purchase window length.
    """

    def __init__(self, raw: dict[str, DataFrame], threshold: float = marts.LIMIT_USD,
                 days: int = 7):
        self.raw = raw
        self.threshold = threshold
        self.days = days
        self.invoices_given = False

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet", multi_line: bool = True,
             **kwargs) -> "Layers":
        """Layers over the raw tables stored as ``root/<table>.<fmt>``."""
        return cls(read_raw_tables(spark, root, fmt, multi_line), **kwargs)

    @classmethod
    def from_staged(cls, raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                    **kwargs) -> "Layers":
        """Layers whose staging tables are given (for example read back from storage)."""
        lay = cls(raw, **kwargs)
        for key, df in staged.items():
            lay.__dict__[key] = df
        lay.invoices_given = "invoices" in staged
        return lay

    # staging
    @cached_property
    def suppliers(self) -> DataFrame:
        return staging.stage_suppliers(self.raw["proveedores"])

    @cached_property
    def supplied_invoices(self) -> DataFrame:
        """Staged invoices with their supplier's attributes, so that the fact needs no second supplier join."""
        return staging.stage_invoices(self.raw["facturas"], self.dim_suppliers, currency.SUPPLIER_ATTRIBUTES)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.supplied_invoices.drop(*currency.SUPPLIER_ATTRIBUTES)

    @cached_property
    def cpi(self) -> DataFrame:
        return staging.stage_price_index(self.raw["ipc"])

    @cached_property
    def fx(self) -> DataFrame:
        return staging.stage_fx_rates(self.raw["tc"])

    @cached_property
    def savings(self) -> DataFrame:
        return staging.stage_savings(self.raw["savings_proy"])

    @property
    def staged(self) -> dict[str, DataFrame]:
        return {
            "suppliers": self.suppliers,
            "invoices": self.invoices,
            "cpi": self.cpi,
            "fx": self.fx,
            "savings": self.savings,
        }

    # dimensions and fact
    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return dimensions.dim_suppliers(self.suppliers)

    @cached_property
    def dim_categories(self) -> DataFrame:
        return dimensions.dim_categories(self.suppliers, self.savings)

    @cached_property
    def dim_areas(self) -> DataFrame:
        return dimensions.dim_areas(self.invoices)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.cpi, self.fx)

    @cached_property
    def fact(self) -> DataFrame:
        if self.invoices_given:
            return currency.fact_invoices(self.invoices, self.dim_suppliers, self.dim_time)
        return currency.fact_of_supplied_invoices(self.supplied_invoices, self.dim_time)

    # marts
    @cached_property
    def spend_by_category_period(self) -> DataFrame:
        return marts.spend_by_category_period(self.fact)

    @cached_property
    def spend_by_area_supplier(self) -> DataFrame:
        return marts.spend_by_area_supplier(self.fact)

    @cached_property
    def executive_kpi_summary(self) -> DataFrame:
        return marts.executive_kpi_summary(self.fact, self.threshold)

    @cached_property
    def executive_kpi_summary_base(self) -> DataFrame:
        return marts.executive_kpi_summary_base(self.fact, self.threshold)

    @cached_property
    def currency_factors(self) -> DataFrame:
        return currency.currency_factors(self.cpi, self.fx)

    # audit
    @cached_property
    def audited(self) -> DataFrame:
        """The invoices that can raise alerts. They are stored, since windows, alerts and evidence each read them."""
        return stored(audit.audit_rows(self.fact).select(*audit.AUDIT_COLUMNS), "audited-invoices")

    @cached_property
    def rolling(self) -> DataFrame:
        return audit.rolling_spend(self.audited, self.days)

    @cached_property
    def alert_windows(self) -> DataFrame:
        return audit.alert_windows(self.audited, self.threshold, self.days)

    @cached_property
    def evidence(self) -> DataFrame:
        return audit.split_purchase_evidence(self.audited, self.threshold, self.days, self.alert_windows)

    @cached_property
    def alerts(self) -> DataFrame:
        return audit.split_purchase_alerts(self.audited, self.threshold, self.days)

    @cached_property
    def alert_summary(self) -> DataFrame:
        return audit.split_purchase_summary(self.alert_windows)

    @cached_property
    def alerted_distinct(self) -> DataFrame:
        return audit.alerted_invoices_distinct(self.audited, self.threshold, self.days, self.alert_windows)

    @cached_property
    def concentration(self) -> DataFrame:
        return concentration.concentration_by_area(self.fact)

    @cached_property
    def hhi(self) -> DataFrame:
        return concentration.hhi_by_area(concentration.supplier_shares(self.fact))

    @cached_property
    def period_top(self) -> DataFrame:
        return concentration.period_top_supplier(self.fact)

    @cached_property
    def repeat_favoritism(self) -> DataFrame:
        return concentration.repeat_favoritism(self.fact)

    # sourcing
    @cached_property
    def category_metrics(self) -> DataFrame:
        return sourcing.category_metrics(self.fact, self.threshold)

    @cached_property
    def savings_scenarios(self) -> DataFrame:
        return sourcing.savings_scenarios(self.category_metrics, self.savings)

    @cached_property
    def candidates(self) -> DataFrame:
        return sourcing.sourcing_candidates(self.fact, self.savings)

    @cached_property
    def savings_summary(self) -> DataFrame:
        return sourcing.executive_savings_summary(self.candidates)

    # reports and checks
    @cached_property
    def headline(self) -> DataFrame:
        return reports.headline_kpis(
            self.fact, self.alert_windows, self.alerted_distinct, self.candidates, self.savings_summary
        )

    @cached_property
    def quality(self) -> DataFrame:
        return quality.quality_report(self.raw, self.staged, self.fact)

    @cached_property
    def gate(self) -> DataFrame:
        return quality.load_gate(self.invoices, self.fact, self.alert_windows)
