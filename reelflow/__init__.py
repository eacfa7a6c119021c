"""Spark-native ETL for a media catalog.

Turns a first-party movie catalog export, viewing-session records and three
nested vendor feeds (authors, books, reviews) into typed, audited tables, and
derives viewing and review analytics from them.  Every job is a lazy Spark
plan built from DataFrame expressions; the caller supplies the session.

Subpackages:

* ``sources``   -- landed-table, CSV and JSON readers with explicit schemas,
                   plus the declared schemas of the stored tables.
* ``functions`` -- column expressions: time-text parsing, number parsing,
                   whole-minute durations, UTC calendar fields.
* ``operators`` -- schema-generic DataFrame operators: flatten, array
                   expansion, lookup joins, conformance, upsert replay,
                   stored tables, quality checks and profiles.
* ``plans``     -- the media jobs: normalisation, enrichment, loads, audits
                   and analytics, each as ``job(spark, source_dir)``.
* ``streaming`` -- Structured Streaming versions of the landing, enrichment,
                   de-duplication, hourly-viewing and review-upsert jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
