"""Spark jobs that turn landed toll-plaza listing responses and detail pages into clean tables and reports.

Packages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (reading and writing tables), ``plans`` (runnable
jobs over a folder of tables), ``streaming`` (Structured Streaming ingest) and
``models`` (Spark ML jobs). ``python -m plazalytics list`` shows the jobs.
"""
