"""Column expressions for ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

READABLE_NAME_CHARS = 64


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def stem(path: Column | str) -> Column:
    """Return the base name up to its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def parent_dir_name(path: Column | str) -> Column:
    """Return the name of the parent directory, or an empty string for a top-level file."""
    return F.regexp_extract(path, r"(?:^|/)([^/]*)/[^/]*\z", 1)


def safe_file_name(key: Column) -> Column:
    """Convert ``key`` to a single path segment that is unique per key, even on case-insensitive storage.

    Safe lowercase keys are used unchanged. All others are sanitized and suffixed with a hash of the key.
    """
    is_safe = key.rlike(rf"^[a-z0-9][a-z0-9_-]{{0,{READABLE_NAME_CHARS - 1}}}\z")
    sanitized = F.regexp_replace(
        F.regexp_replace(key, "[^A-Za-z0-9-]+", "_"), "^[_-]+", ""
    )
    digest = F.substring(F.sha2(key, 256), 1, 32)
    return F.when(is_safe, key).otherwise(
        F.concat(F.substring(sanitized, 1, READABLE_NAME_CHARS), F.lit("~"), digest)
    )
