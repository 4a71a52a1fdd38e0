"""Volume-based provider segmentation and field-force planning on Spark.

The library cleans a raw prescriber release into a provider table, ranks providers by
prescription volume, splits them into priority tiers exactly and at scale, assigns monthly
visit targets and rolls the result up into regional staffing, specialty and dashboard tables.

Layout:

* ``tierplan.functions`` - column expressions (ids, names, NRx estimate, rounding rules).
* ``tierplan.operators`` - DataFrame to DataFrame steps (lookups, filters, exact ranking and
  tiling, sampling, summaries and roll-ups).
* ``tierplan.sources`` - readers for the release and provider tables, validation, and
  versioned CSV/Parquet outputs.
* ``tierplan.plans`` - one function per report or job, taking ``(spark, folder)`` where the
  folder holds the input tables as Parquet.
* ``tierplan.streaming`` - incremental cleaning and running regional totals.
"""

__version__ = "0.1.0"
