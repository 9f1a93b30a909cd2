"""UTC date and time helpers. The SQL templates are independent of the session time zone."""

from datetime import UTC, datetime

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_seconds(iso_text: str) -> int:
    """Convert an ISO 8601 date or timestamp to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_text)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def timestamp_literal(iso_text: str) -> str:
    """Return a SQL timestamp expression for an ISO 8601 string."""
    return f"timestamp_seconds({epoch_seconds(iso_text)}L)"


def period_number(epoch_time: str, period_length: int) -> str:
    """Return SQL for the period index of ``epoch_time``, using floor division to handle times before 1970."""
    return f"((({epoch_time}) - pmod({epoch_time}, {period_length}L)) div {period_length}L)"


def seconds_to_micros(seconds: str) -> str:
    """Return SQL that converts epoch seconds to microseconds."""
    return f"({seconds} * {MICROS_PER_SECOND}L)"


def seconds_to_utc_day(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return (
        f"date_from_unix_date(CAST({period_number(seconds, SECONDS_PER_DAY)} AS INT))"
    )


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a UTC date."""
    return seconds_to_utc_day(f"unix_seconds({timestamp})")
