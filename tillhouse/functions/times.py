"""Date and timestamp helpers. All values are naive UTC, so the session time zone has no effect."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_add, trunc, unix_micros, when

from tillhouse.functions.columns import ColumnOrName, as_column

DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

_EPOCH = datetime(1970, 1, 1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, returning null if malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if malformed or invalid."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    return lit(naive_utc(moment).isoformat()).cast("timestamp_ntz")


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), time_literal(_EPOCH))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (seconds_between(time_literal(_EPOCH), timestamp) * 1_000_000).cast("long")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday on or before it."""
    return trunc(as_column(timestamp).cast("date"), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")
