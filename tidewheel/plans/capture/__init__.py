"""Ingestion of monitoring state changes into a month-partitioned dataset, and maintenance of that dataset."""
