"""martlet: retail analytics as composable Spark DataFrame operators.

The library covers four kinds of work on an online shop's data:

* profiling and cleaning a scraped product catalog (``operators.profile``,
  ``operators.cleaning``, ``plans.catalog_job``);
* sales questions over customers, products, orders and order lines
  (``operators.sales``, ``plans.sales_reports``);
* data-quality checks derived from the sales schema (``specs``,
  ``operators.quality``, ``plans.quality_reports``);
* validated, all-or-nothing batch changes and their streaming variants
  (``operators.changes``, ``plans.batch_jobs``, ``streaming``).

Every operator is a ``DataFrame -> DataFrame`` function that leaves physical
planning to Catalyst; jobs that write data publish new snapshot versions
instead of overwriting what a reader may be using.
"""

__version__ = "0.1.0"
