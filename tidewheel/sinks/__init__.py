"""Writers for partitioned datasets, catalog tables, text formats and named files."""
