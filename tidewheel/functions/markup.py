"""Column expressions for escaping text and building XML."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replace the ampersand first to avoid double-escaping the other entities.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
INVALID_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"


def escape_markup(text: Column) -> Column:
    """Replace ``&``, ``<`` and ``>`` with their entities, leaving all other characters unchanged."""
    for character, entity in ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def escape_xml_text(text: Column) -> Column:
    """Escape element content so it round-trips through an XML parser, including carriage returns.

    Characters that are invalid in XML even when escaped are replaced with U+FFFD.
    """
    escaped = F.replace(escape_markup(text), F.lit("\r"), F.lit("&#13;"))
    sanitized = F.regexp_replace(escaped, f"[{INVALID_XML_CHARS}]", "\ufffd")
    return F.when(text.rlike(f"[<>&\r{INVALID_XML_CHARS}]"), sanitized).otherwise(text)


def xml_element(start_tag: str, *children: Column) -> Column:
    """Wrap XML fragments, or arrays of them, in an element, skipping nulls. ``start_tag`` may include attributes."""
    return F.concat_ws(
        "", F.lit(f"<{start_tag}>"), *children, F.lit(f"</{start_tag.split()[0]}>")
    )


def to_string_array(columns: Iterable[str]) -> Column:
    """Return the values of ``columns`` as an array of strings.

    Iterating over an array keeps the generated code small. Inlining the escaping logic for many columns would
    exceed the JVM's method size limit for JIT compilation.
    """
    return F.expr(f"array({', '.join(f'string({column})' for column in columns)})")


def xml_leaf_elements(columns: Sequence[str]) -> Column:
    """Return an array of XML elements named after ``columns``, with null entries for null or empty values."""

    def build_leaf(tag: Column, text: Column) -> Column:
        markup = [
            F.lit("<"),
            tag,
            F.lit(">"),
            escape_xml_text(text),
            F.lit("</"),
            tag,
            F.lit(">"),
        ]
        return F.when(text != "", F.concat(*markup))

    return F.zip_with(
        F.lit([column.rpartition(".")[2] for column in columns]),
        to_string_array(columns),
        build_leaf,
    )
