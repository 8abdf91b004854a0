"""relaysync: keep reporting tables in step with operational systems, on Spark.

Sending installations ("services") upload numbered batches of point-of-sale and
ERP tables.  This package validates each batch, works out its local business
date, purges what the batch replaces (whole table, a rolling date window, or a
year/month period), loads the new rows (append or keyed upsert), keeps parent
and child tables consistent, audits every phase, and publishes the calendar and
"previous business day" dates that reports depend on.

Layout:
  functions/  column expressions (keys, zones, policies, calendar names, ordering)
  sources/    fixed table schemas, manifest-driven extracts, staged file loads, sinks
  operators/  DataFrame-to-DataFrame building blocks (purges, loads, calendars, clocks)
  plans/      whole jobs taking (spark, base_path): replays, sync phases, reports
  streaming/  Structured Streaming forms of the sync jobs
"""

__version__ = "0.1.0"
