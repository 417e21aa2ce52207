"""Column expressions for free text."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_flags(
    text: Column, keyword_groups: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Return a flag per group for whether ``text`` contains any of its keywords, ignoring case. Null never matches."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return {
        name: reduce(
            or_,
            [lowercase_text.contains(keyword.lower()) for keyword in keywords],
            F.lit(False),
        )
        for name, keywords in keyword_groups.items()
    }


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    """Check whether ``text`` starts with any of ``prefixes`` (case-sensitive)."""
    return reduce(or_, [text.startswith(prefix) for prefix in prefixes], F.lit(False))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null instead of replacing invalid sequences."""
    return F.try_validate_utf8(content.cast("string"))


def fill_template(template: str, **values: Column) -> Column:
    """Substitute values verbatim for the ``{name}`` placeholders in ``template``. A null one makes the result null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"The template asks for {name!r}; it may use {sorted(values)}"
                )
            parts.append(values[name])
    return F.concat(*parts)
