"""spendlens: procurement spend analysis and audit on Spark DataFrames.

The package turns five raw, all-string procurement tables (suppliers, invoices, a
monthly price index, a monthly exchange rate and savings assumptions) into a star
schema with amounts restated in constant base-month dollars, then audits it for
split purchases and supplier concentration, ranks categories for framework
agreements, and runs data-quality checks.

Layout:

* ``functions``  column expressions (locale numbers, day-first dates, labels)
* ``sources``    raw readers and table writers
* ``operators``  DataFrame -> DataFrame jobs (staging, marts, audit, sourcing, ...)
* ``plans``      compositions of operators: the layer build and one entry per query
* ``streaming``  split-purchase alerts kept current over an invoice stream
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
