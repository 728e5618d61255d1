"""Scans and sinks: listings, workbook files, staging JSON lines and table writes."""
