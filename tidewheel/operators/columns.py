"""Rename, drop and cast columns in bulk."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.numbers import NUMBER_PATTERNS
from tidewheel.functions.times import iso_text

# Replacements for special characters when converting a header to a column name.
NAME_REPLACEMENTS = str.maketrans({" ": "_", ".": "_", "&": "and", "(": "", ")": ""})


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def clean_name(header: str) -> str:
    """Normalize a header to a column name: ``Heat & Power (MW)`` becomes ``heat_and_power_mw``."""
    return header.translate(NAME_REPLACEMENTS).lower()


def clean_name_expr(header: Column) -> Column:
    """Return the column expression equivalent of ``clean_name``."""
    for code_point, replacement in NAME_REPLACEMENTS.items():
        header = F.replace(header, F.lit(chr(code_point)), F.lit(replacement))
    return F.lower(header)


def make_unique_names(
    names: Iterable[str | None], reserved: Iterable[str] = ()
) -> list[str]:
    """Make ``names`` unique, ignoring case: blanks get a positional name and duplicates get a numeric suffix."""
    used_names = {name.lower() for name in reserved}
    result = []
    for position, name in enumerate(names, start=1):
        base_name = name or f"column_{position}"
        candidate, suffix = base_name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result


def matches_name_or_prefix(
    column: str, prefixes: Sequence[str], names: Sequence[str] = ()
) -> bool:
    """Return whether ``column`` is in ``names`` or starts with one of ``prefixes``."""
    return column in names or column.startswith(tuple(prefixes))


def drop_matching_columns(
    df: DataFrame, prefixes: Sequence[str], names: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that are in ``names`` or start with one of ``prefixes``."""
    return df.drop(
        *[
            column
            for column in df.columns
            if matches_name_or_prefix(column, prefixes, names)
        ]
    )


def safe_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts the string ``column`` to ``data_type``.

    Values that cannot be cast, and numbers that are not in plain notation, become null.
    """
    name = quoted(column)
    pattern = NUMBER_PATTERNS.get(data_type)
    value = f"IF({name} RLIKE r'{pattern}', {name}, NULL)" if pattern else name
    return name if data_type == "string" else f"try_cast({value} AS {data_type})"


def cast_text_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns in ``types`` to their target types using ``safe_cast_sql``."""
    return df.selectExpr(
        *(
            f"{safe_cast_sql(name, types.get(name, 'string'))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def with_iso_times(df: DataFrame) -> DataFrame:
    """Format all date and timestamp columns as ISO-8601 strings."""
    temporal_cols = [
        name
        for name, data_type in df.dtypes
        if data_type in ("date", "timestamp", "timestamp_ntz")
    ]
    return df.withColumns(
        {name: iso_text(F.col(quoted(name))) for name in temporal_cols}
    )
