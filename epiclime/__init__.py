"""Seasonal weather and disease analytics on Spark.

The library relates live weather readings to historical infection rates by
country and season. Every job is a chain of DataFrame transformations built
from native Spark column expressions, so the same code serves batch backfills,
Structured Streaming micro-batches and the report queries over the result log.

Sub-packages:

- ``functions``: column expressions (normalisation, time parsing, scoring).
- ``sources``: readers and writers for topic envelopes, landing tables and
  the result store.
- ``operators``: DataFrame to DataFrame steps (decode, clean, membership,
  profiles, ingest, reports).
- ``plans``: end-to-end batch jobs that read tables and write results.
- ``streaming``: the continuous jobs (enrichment, monitors, feeds).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
