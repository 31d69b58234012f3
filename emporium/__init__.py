"""Incremental ELT and marketplace analytics on Spark.

Raw marketplace feeds (CSV files landed as all-text bronze tables) are audited,
cleaned, deduplicated and upserted into typed silver tables, which feed a star
schema (gold) and a set of analytics queries.  Every step is a DataFrame
transformation so Catalyst plans it and executors run it; only file commit
markers and small run summaries are handled on the Spark driver.

Packages:

- ``emporium.functions``: scalar ``Column`` builders (parsing, cleaning, keys,
  dates, distance, late flag).
- ``emporium.operators``: generic DataFrame operators (deduplication, upserts,
  orphan search, audit counts, bounded broadcast joins).
- ``emporium.sources``: feed contracts, CSV validation and parsing, bronze
  tables and change slices.
- ``emporium.plans``: the silver models, data-quality audit, gold star schema,
  analytics, predictive models and the batch jobs that publish them.
- ``emporium.streaming``: Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
