"""faultline: a Spark library for feeds of revisable, time-stamped events.

The library lands a GeoJSON event feed as NDJSON objects, scans and conforms
them to a fixed flat schema, keeps a type-2 version history of every event,
refreshes staging, current and reporting tables (incrementally or in full),
normalises free-text place names, checks data quality and answers dashboard
questions.  Every step is a DataFrame transformation planned by Catalyst.

Sub-packages:

* ``sources``   - readers and writers: landing store, feed responses, tables.
* ``functions`` - column expressions: place rules, fingerprints, times, dates.
* ``operators`` - DataFrame -> DataFrame building blocks (windows, shaping,
  history merges, incremental upserts, checks).
* ``plans``     - the named jobs and reports, each a function of
  ``(spark, table_dir)`` that reads the input tables and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the landing merge and the
  latest-revision view of feed responses.
"""

__version__ = "0.1.0"
