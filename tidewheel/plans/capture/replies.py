"""Parsing and validation of raw replies from the history service."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.evaluation import prevent_pushdown
from tidewheel.plans.capture.history import (
    HISTORY_COLUMNS,
    MONTH,
    PAYLOAD_FIELDS,
    state_ts,
)

REPLY_SCHEMA = (
    "reply_id bigint, server_name string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "fetched_at timestamp_ntz, reply_body string"
)
ENTRY_ARRAY = "stateentry"
ENTRY_TYPE = "map<string, string>"
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
TAG_COLUMNS = len(HISTORY_COLUMNS) - len(PAYLOAD_FIELDS)


@dataclass(frozen=True)
class BatchLimits:
    """Limits for a valid batch: fewer than ``max_rows`` rows and exactly ``width`` columns, including tag columns."""

    max_rows: int = 100_000
    width: int = len(HISTORY_COLUMNS)

    def verdict(self, n_rows: Column, n_columns: Column) -> Column:
        """Classify a batch as 'empty', 'too_many', 'wrong_width' or 'ok', checked in that order."""
        return (
            F.when(n_rows == 0, "empty")
            .when(n_rows >= self.max_rows, "too_many")
            .when(n_columns != self.width, "wrong_width")
            .otherwise("ok")
        )

    def reply_verdict(self) -> Column:
        """Classify a parsed reply as 'broken' (malformed) or 'no_time' (no time field), otherwise apply ``verdict``."""
        return (
            F.when(F.isnull("n_entries"), "broken")
            .when((F.col("n_entries") > 0) & ~F.col("has_time_field"), "no_time")
            .otherwise(self.verdict(F.col("n_entries"), F.col("n_columns")))
        )


def batch_width(n_rows: Column, field_names: Column) -> Column:
    """Return a batch's column count: its distinct ``field_names`` plus the tag columns, or 0 if it has no rows."""
    return F.when(n_rows > 0, F.array_size(field_names) + TAG_COLUMNS).when(
        n_rows == 0, 0
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply_body`` with an ``entries`` array of maps and the metrics used to validate it.

    A body is malformed if it is null, is not entirely valid JSON, or lacks the entry array. It then has null
    ``entries`` and ``n_entries``, and is preserved in ``broken_body``.
    """
    # A body is parsed a second time only if it is malformed or its array contains non-object elements.
    elements = F.coalesce(
        _array_elements(ENTRY_TYPE),
        F.transform(
            _array_elements("variant"),
            lambda element: F.try_variant_get(element, "$", ENTRY_TYPE),
        ),
    )
    n_entries = F.array_size("entries").cast("bigint")
    return (
        replies.withColumn("entries", prevent_pushdown(F.array_compact(elements)))
        .withColumn(
            "_names", F.array_distinct(F.flatten(F.transform("entries", F.map_keys)))
        )
        .withColumns(
            {
                "n_entries": n_entries,
                "n_columns": batch_width(n_entries, F.col("_names")),
                "has_time_field": F.array_contains("_names", "state_time"),
                "broken_body": F.when(F.isnull("entries"), F.col("reply_body")),
            }
        )
        .drop("_names", "reply_body")
    )


def explode_replies(replies: DataFrame) -> DataFrame:
    """Return one row per entry, with the reply columns, ``entry_no``, the history columns and ``state_ts``.

    A reply without entries produces one row with a null ``entry_no``, so it can still be counted or
    quarantined. ``state_ts`` and the month are null unless the entry has a valid timestamp.
    """
    payload_exprs = [
        f"try_element_at(entry, '{field}') AS {field}" for field in PAYLOAD_FIELDS
    ]
    return (
        parse_replies(replies)
        .select("*", F.posexplode_outer("entries").alias("entry_no", "entry"))
        .drop("entries")
        .selectExpr("*", *payload_exprs)
        .withColumn("entry_no", F.col("entry_no") + 1)
        .withColumn("state_ts", prevent_pushdown(state_ts()))
        .withColumn(
            MONTH,
            F.when(
                F.isnotnull("state_ts"), F.substring("state_time", 1, len("yyyy-MM"))
            ),
        )
    )


def rejection_reason() -> Column:
    """Return an exploded row's rejection reason: 'broken', 'invalid_time', or null if neither applies."""
    has_invalid_time = F.isnotnull("entry_no") & F.isnull("state_ts")
    return F.when(F.isnull("n_entries"), "broken").when(
        has_invalid_time, "invalid_time"
    )


def raw_content() -> Column:
    """Return the content to quarantine for an exploded row: the entry as JSON, or the full malformed body."""
    return F.coalesce(F.to_json("entry"), "broken_body")


def audit_replies(replies: DataFrame, limits: BatchLimits = BatchLimits()) -> DataFrame:
    """Report each reply's entry and column counts, verdict, and whether it passes strict and lenient validation."""
    audited = parse_replies(replies).select(
        "reply_id",
        "server_name",
        "n_entries",
        "n_columns",
        limits.reply_verdict().alias("verdict"),
    )
    verdict = F.col("verdict")
    return audited.withColumns(
        {
            "passes_strict": verdict == "ok",
            "passes_lenient": verdict.isin("ok", "too_many", "wrong_width"),
        }
    )


def _array_elements(element_type: str) -> Column:
    # Spark stops parsing after the first JSON value. To detect trailing content, append a sentinel field
    # that is only reached if the body ends exactly where that value does.
    wrapped = F.concat(F.lit('{"reply":'), "reply_body", F.lit(',"ends_cleanly":true}'))
    schema = f"reply struct<{ENTRY_ARRAY}: array<{element_type}>>, ends_cleanly boolean, damage string"
    parsed = F.array(F.from_json(wrapped, schema, STRICT_JSON))
    well_formed = F.filter(
        parsed, lambda result: result["ends_cleanly"] & result["damage"].isNull()
    )
    return F.get(well_formed, 0)["reply"][ENTRY_ARRAY]
