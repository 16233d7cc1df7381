"""Parse the exports' free-form dates and times, independent of the session time zone. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_date

SECONDS_PER_DAY = 86_400


def extract_date_part(index: int, column: str = "date") -> Column:
    """Split on '-' and return the integer at ``index``, without validating the date: '2024-13-45' has month 13."""
    part = f"get(split({column}, '-'), {index})"
    is_number = f"length({part}) BETWEEN 1 AND 9 AND btrim({part}, '0123456789') = ''"
    return expr(f"if({is_number}, try_cast({part} AS INT), NULL)")


def parse_date(column: str = "date") -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    pattern = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS DATE) END"
    )


def second_of_day(column: str = "time") -> Column:
    """Convert a time in strict HH:MM:SS format, up to 23:59:59, to seconds since midnight."""
    pattern = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    hours, minutes, seconds = (
        f"try_cast(substr({column}, {start}, 2) AS INT)" for start in (1, 4, 7)
    )
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN {hours} * 3600 + {minutes} * 60 + {seconds} END"
    )


def hour_of_day(column: str = "time") -> Column:
    return (second_of_day(column) / 3600).cast("int")


def start_epoch_seconds(date_col: str = "date", time_col: str = "time") -> Column:
    """Return a recording's start time in epoch seconds, interpreting its date and time as UTC."""
    return unix_date(parse_date(date_col)).cast(
        "bigint"
    ) * SECONDS_PER_DAY + second_of_day(time_col)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({column}) / {SECONDS_PER_DAY}) AS INT))"
    )
