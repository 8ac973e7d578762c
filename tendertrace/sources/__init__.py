"""Readers and writers for catalogs, logs, reports and stored tables."""
