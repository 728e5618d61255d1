"""Composite jobs (full and incremental loads, dry runs, reports) and their (spark, folder) entry points."""
