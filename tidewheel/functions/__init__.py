"""Column expressions composed of Spark built-ins, with no per-row Python calls."""
