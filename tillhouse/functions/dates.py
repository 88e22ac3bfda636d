"""UTC calendar expressions that give the same result in any session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds, trunc

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# ISO 8601 extended format. Group 1 is the time of day and group 2 is the time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]((?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?)"
    r"(Z|[+-]\d\d(?::?[0-5]\d)?)?)?\z"
)


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return expr(f"floor(unix_seconds({timestamp}) / {bucket_seconds})")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def is_before_day(timestamp: str, day: date) -> Column:
    """Check whether a timestamp precedes a UTC date. Supports Parquet predicate pushdown."""
    return expr(f"{timestamp} < TIMESTAMP '{day.isoformat()}T00:00:00Z'")


def parse_timestamp(text: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp; invalid values become null.

    The time zone defaults to UTC and missing time components to zero. Values are validated with a
    regex first because a plain cast is too lenient: it parses '10:15:00' as that time today.
    """
    pattern = f"r'{_ISO_TIMESTAMP_PATTERN}'"
    time_of_day = f"regexp_extract({text}, {pattern}, 1)"
    zone = f"coalesce(nullif(regexp_extract({text}, {pattern}, 2), ''), 'Z')"
    normalized = f"concat(left({text}, 10), 'T', overlay('00:00:00' PLACING {time_of_day} FROM 1), {zone})"
    return expr(
        f"IF({text} RLIKE {pattern}, try_cast({normalized} AS TIMESTAMP), NULL)"
    )
