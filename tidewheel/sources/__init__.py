"""Readers for tables, directory trees, CSV, archives, workbooks, databases and web services."""
