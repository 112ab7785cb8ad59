"""marquee: a Spark-native cinema ticket-sales warehouse.

The package loads, audits, generates and reports on a star schema of ticket
sales (one sales fact and five dimensions plus a calendar) using only
DataFrame operations, so every job runs unchanged from a laptop to a large
cluster.

Subpackages:

* ``functions`` - column expressions (calendar, bands, text, seeded draws)
* ``operators`` - reusable DataFrame operators (joins, ranking, series, dedupe)
* ``sources``   - reading the raw star, text exports, JDBC, warehouse folders
* ``plans``     - the reports, dimension builds, quality checks and analytics
* ``streaming`` - Structured Streaming versions of the ingest and live reports

``marquee.jobs`` holds one ``(spark, source_dir)`` entry point per job.
"""

__version__ = "0.1.0"
