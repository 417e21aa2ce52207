"""Column expressions for ``timestamp_ntz`` values interpreted as UTC.

Spark's epoch and formatting functions apply the session time zone, which shifts such values around daylight saving
transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewheel.functions.numbers import floor_div, truncating_div

TICKS_PER_SECOND = {"second": 1, "millisecond": 1_000, "microsecond": 1_000_000}
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def to_epoch(time: Column, unit: str = "second") -> Column:
    """Convert a timestamp to Unix epoch time in the given ``unit``, rounding down."""
    micros = truncating_div(
        time - time_literal(EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )
    return floor_div(micros, 1_000_000 // TICKS_PER_SECOND[unit])


def from_epoch(epoch_time: Column, unit: str = "second") -> Column:
    """Convert Unix epoch time in the given ``unit`` to a timestamp."""
    return F.timestamp_add(unit, epoch_time, time_literal(EPOCH))


def parse_exact_time(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``. Return null for other formats or invalid values."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_key(time: Column) -> Column:
    """Return the ``yyyy-MM`` monthly partition key for ``time``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def iso_text(value: Column) -> Column:
    """Format a date as ``yyyy-MM-dd`` or a timestamp as ``yyyy-MM-ddTHH:mm:ss``, truncating fractional seconds."""
    return F.translate(F.substring_index(value.cast("string"), ".", 1), " ", "T")
