"""farebox: Spark-native batch and streaming analytics for city taxi trip data.

The package is a library of plain functions:

* ``functions``  - ``Column -> Column`` expressions (fingerprints, durations, code labels).
* ``operators``  - generic ``DataFrame -> DataFrame`` transforms (dedup, top-k, merges,
  data-quality checks, ranking windows).
* ``sources``    - readers for trip files, lookups, paged API extracts and message logs.
* ``plans``      - the taxi data products built from those pieces (staging, star schema,
  revenue marts, reports, ingestion jobs, tip model, retrieval).
* ``streaming``  - event-time windows, keyed counts, joins and routing over message streams,
  runnable as Structured Streaming queries or over a stored log.

Every job entry point takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
