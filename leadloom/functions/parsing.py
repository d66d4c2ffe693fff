"""Strict parsers from strings to typed values. Malformed input returns null instead of raising.

Spark's casts alone are too lenient for ingestion: for example, they accept " 7", or "2023" as a date.
"""

from leadloom import schemas

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# The format of each data type in API responses.
API_VALUE_PATTERNS = {
    schemas.INT: r"-?\d+",
    schemas.LONG: r"-?\d+",
    "DECIMAL": r"-?\d+(\.\d+)?",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIME: _DATE_PATTERN + r"T\d\d:\d\d:\d\d",
}


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"


def parse_api_value(text: str, data_type: str) -> str:
    """Parse a field of an API record as ``data_type``. String fields are returned unchanged."""
    return (
        text
        if data_type == schemas.TEXT
        else cast_if_matches(
            text, API_VALUE_PATTERNS[data_type.partition("(")[0]], data_type
        )
    )


def parse_archive_value(text: str, data_type: str) -> str:
    """Parse an archived CSV field as ``data_type``. Numbers were written as floats: ``12.0``, ``5e-05``."""
    if data_type == schemas.LONG:
        is_integer = matches(text, r"-?\d+(\.0)?")
        return f"IF({is_integer}, try_cast(substring_index({text}, '.', 1) AS {data_type}), NULL)"
    if data_type == schemas.SPEND:
        return cast_if_matches(
            text, r"-?(\d+\.?\d*|\.\d+)([eE][-+]?0*\d{1,4})?", data_type
        )
    return parse_api_value(text, data_type)


def parse_day_first_timestamp(text: str) -> str:
    """Parse a ``day.month.year hour:minute:second`` timestamp, with or without zero padding."""
    pattern = r"(\d\d?)\.(\d\d?)\.((?!0000)\d{4}) (\d\d?:\d\d?:\d\d?)"
    year_first = f"regexp_replace({text}, r'{pattern}', '$3-$2-$1 $4')"
    return (
        f"IF({matches(text, pattern)}, try_cast({year_first} AS {schemas.TIME}), NULL)"
    )
