"""SQL expressions for loosely typed JSON. Strings are read unchanged and other values as compact JSON text."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Strings under keys containing one of these words are timestamps, truncated to seconds with the offset dropped.
TIME_KEY_WORDS = ("date", "time", "deadline")
TIME_TEXT_LENGTH = 19

# Matches decimals that would not round-trip through a double: long, very small, or with a trailing zero.
_LOSSY_DECIMAL_PATTERN = (
    r"-?(?!0\d)(?:\d{8,}+\.\d++|0\.000\d++|\d++\.(?:\d+0|\d{9,}+))(?=\s*+[,\]}])"
)
# Prefix that marks a string as a quoted lossy decimal. Unicode reserves this code point for internal use.
_DECIMAL_SENTINEL = chr(0xFDD0)


def parse(text: str, schema: str) -> str:
    """Parse with ``from_json``, preserving decimals as written. Apply ``restore_decimals`` to the parsed strings.

    Spark converts decimals to double even when the target type is string, so lossy ones are quoted first.
    """
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    quoted = rf"""regexp_replace({text}, r'({string_pattern})|(?<=[:,\[\s])({_LOSSY_DECIMAL_PATTERN})', '$1"{_DECIMAL_SENTINEL}$2"')"""
    preprocessed = rf"""IF({text} RLIKE r'[:,\[]\s*+{_LOSSY_DECIMAL_PATTERN}', replace({quoted}, '"{_DECIMAL_SENTINEL}"'), {text})"""
    return f"from_json({preprocessed}, '{schema}', {_STRICT_JSON_OPTIONS})"


def restore_decimals(text: str) -> str:
    """Unquote the decimals that ``parse`` quoted, whether they are the entire string or nested in it."""
    unquoted = rf"""regexp_replace({text}, r'\A{_DECIMAL_SENTINEL}(-?\d+\.\d+)\z|"{_DECIMAL_SENTINEL}(-?\d+\.\d+)"', '$1$2')"""
    return f"IF(contains({text}, '{_DECIMAL_SENTINEL}'), {unquoted}, {text})"


def parse_with_validity(text: str, schema: str) -> str:
    """Return a struct of ``value``, the object parsed with ``schema``, and ``whole``, true only for valid JSON.

    ``from_json`` stops after the first value and returns partial results on error. The input is therefore
    wrapped in an object whose last field is reached only if parsing succeeds. It must also parse as an
    array element, which rejects input that merely injects extra fields into the wrapper.
    """
    wrapped = f"""concat('{{"value":', {text}, ',"whole":true}}')"""
    parsed_array = f"from_json(concat('[', {text}, ',{{}}]'), 'ARRAY<STRUCT<>>', {_STRICT_JSON_OPTIONS})"
    return f"IF(size({parsed_array}) <=> 2, {parse(wrapped, f'value {schema}, whole BOOLEAN')}, NULL)"


def is_valid(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type."""
    return f"size(from_json(concat('[', {text}, ',0]'), 'ARRAY<STRING>', {_STRICT_JSON_OPTIONS})) <=> 2"


def is_object(text: str) -> str:
    return f"startswith({text}, '{{') <=> true"


def is_unquoted(record: str, key: str, text: str) -> str:
    """Check whether ``text``, read from ``key`` of a compact JSON object, was a non-string value."""
    return f"""(NOT startswith({text}, '"') AND contains({record}, concat('"', {key}, '":', {text})))"""


def expand_scientific_notation(text: str) -> str:
    """Expand the scientific notation that parsing produces for very large and very small decimals."""
    expanded = (
        f"to_json(CAST(nullif(try_cast({text} AS DECIMAL(38,20)), 0) AS VARIANT))"
    )
    return f"IF(contains({text}, 'E'), coalesce({expanded}, {text}), {text})"


def number_text(record: str, key: str, text: str) -> str:
    """Return a possibly numeric field as text, expanding scientific notation only if it was unquoted."""
    return f"IF(contains({text}, 'E') AND {is_unquoted(record, key, text)}, {expand_scientific_notation(text)}, {text})"


def field_values_as_text(record: str, field_map: str) -> str:
    """Return the values of a record that ``parse`` read as a string map, with numbers in plain notation."""
    normalized = f"transform_values({field_map}, (key, text) -> {restore_decimals(number_text(record, 'key', 'text'))})"
    return rf"map_values(IF({record} RLIKE r'[.E]-?\d++[,\]}}]', {normalized}, {field_map}))"


def list_items(record: str, key: str, text: str) -> str:
    """Return the elements of an array field as strings, or null if the field is not an array."""
    return f"IF(startswith({text}, '[') AND {is_unquoted(record, key, text)}, from_json({text}, 'ARRAY<STRING>'), NULL)"


def type_name(variant: str) -> str:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    return f"""CASE substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'VOID' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def is_truthy(text: str, json_type: str) -> str:
    """Return false for null, false, zero and an empty string, array or object. The string "0" is truthy."""
    return f"""CASE {json_type}
        WHEN 'string' THEN {text} != ''
        WHEN 'number' THEN NOT try_cast({text} AS DOUBLE) <=> 0
        WHEN 'null' THEN false
        ELSE {text} NOT IN ('false', '[]', '{{}}') END"""


def is_time_key(key: str) -> str:
    return f"lower({key}) RLIKE '{'|'.join(TIME_KEY_WORDS)}'"


def truncate_iso_timestamp(text: str) -> str:
    """Strip fractional seconds and the UTC offset from an ISO timestamp. The offset is not applied."""
    return f"left({text}, {TIME_TEXT_LENGTH})"
