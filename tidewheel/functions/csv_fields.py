"""Column expressions for single CSV records: comma-delimited and double-quoted, with quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's defaults escape quotes with a backslash and trim values when writing.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
QUOTED_FIELD = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"?'


def field_count(record: Column) -> Column:
    """Count the fields, including empty ones. An empty record has zero fields."""
    unquoted = F.regexp_replace(record, QUOTED_FIELD, "")
    delimiter_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    return delimiter_count + (record != "").cast("int")


def last_field(record: Column) -> Column:
    """Return the value of the last field, or null if it is empty."""
    raw_field = F.regexp_replace(record, rf"^(?:(?:{QUOTED_FIELD})?+[^,]*+,)*+", "")
    return F.from_csv(raw_field, "value string", CSV_OPTIONS)["value"]


def split_fields(record: Column, names: Sequence[str]) -> Column:
    """Parse the leading fields into one string column per name, for use in ``select``.

    Missing or empty fields are null. The result is a generator expression, so filters on the fields do not make
    Spark parse the record again.
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    return F.inline_outer(F.array(F.from_csv(record, schema, CSV_OPTIONS)))


def quote_field(value: Column) -> Column:
    """Format ``value`` as a CSV field, quoted only if it contains a comma, quote or line break. Null becomes empty."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(
        F.coalesce(value, F.lit(""))
    )
