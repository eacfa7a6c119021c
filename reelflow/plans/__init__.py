"""The media jobs: normalisation, enrichment, loads, audits and analytics.

Each module holds DataFrame-level functions (composable, lazy) and, at the
bottom, ``*_job(spark, source_dir)`` functions that read the landed tables
under ``source_dir`` and return the job's result DataFrame.
"""
