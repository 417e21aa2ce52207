"""Bulk conversion of a drop folder of zipped CSV, workbooks and CSV extracts."""
