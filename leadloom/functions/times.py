"""Wall-clock timestamp arithmetic and formatting, independent of the session time zone."""


def seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS BIGINT)"


def to_date(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before a timestamp or date."""
    return f"trunc({to_date(timestamp)}, 'WEEK')"


def month_start(timestamp: str) -> str:
    """Return the first day of the month for a timestamp or date."""
    return f"trunc({to_date(timestamp)}, 'MONTH')"


def format_timestamp(timestamp: str, separator: str = " ") -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss``, with ``separator`` between the date and time."""
    return f"replace(left(CAST({timestamp} AS STRING), 19), ' ', '{separator}')"
