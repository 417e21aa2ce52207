"""Column expressions for records stored as arrays of labelled fields, in document display order."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_label(column: str) -> str:
    """Derive a display label from a column name: ``order_qty`` becomes ``Order Qty``."""
    return column.replace("_", " ").title()


def text_field(label: str, value: Column) -> Column:
    """Build a ``(label, text_value, number_value)`` struct for a text value."""
    return _field(label, value, F.lit(None))


def number_field(label: str, value: Column) -> Column:
    """Build a ``(label, text_value, number_value)`` struct for a numeric value."""
    return _field(label, F.lit(None), value)


def _field(label: str, text: Column, number: Column) -> Column:
    return F.struct(F.lit(label), text, number).cast(
        "struct<label: string, text_value: string, number_value: double>"
    )


def text_record(values: Mapping[str, Column]) -> Column:
    """Build a record of text fields, in the order of ``values``."""
    return F.array(*[text_field(label, value) for label, value in values.items()])


def merge_records(base: Column, override: Column) -> Column:
    """Merge two records by label. Fields in ``override`` take precedence, even when their value is null.

    If ``override`` itself is null, ``base`` is returned unchanged.
    """
    base_only_fields = F.filter(
        base, lambda field: ~F.array_contains(override["label"], field["label"])
    )
    return F.when(override.isNull(), base).otherwise(
        F.concat(base_only_fields, override)
    )


def drop_empty_fields(record: Column, drop_zeros: bool = False) -> Column:
    """Remove fields whose value is null or an empty string, and numeric zeros if ``drop_zeros`` is set."""

    def has_value(field: Column) -> Column:
        number = field["number_value"]
        return (field["text_value"] != "") | (
            number != 0 if drop_zeros else number.isNotNull()
        )

    return F.filter(record, has_value)
