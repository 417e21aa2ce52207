"""Batch jobs, one package per domain.

In each package, ``queries`` runs the jobs on a directory of Parquet tables with their default settings, and
``sql`` provides the equivalent DuckDB SQL that the tests use as a reference.
"""
