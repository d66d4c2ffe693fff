"""Spark SQL expression builders for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from leadloom.functions.sql import literal

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)"


def _extract_url_part(url: str, pattern: str) -> str:
    return f"coalesce(regexp_extract({url}, {literal(pattern)}, 1), '')"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without a ``://``."""
    return ascii_lower(_extract_url_part(url, "://([^/?#]*)"))


def path(url: str) -> str:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty without a ``://``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonicalize_url(url: str) -> str:
    """Normalize a URL to its canonical form, or to null if it lacks a scheme or host.

    The scheme and host are lowercased, and an empty path becomes ``/``. Enclosing angle brackets, the default port,
    the fragment and tracking parameters are removed, and the remaining query parameters are sorted.
    """
    stripped = f"regexp_replace(trim({url}), '^<|>$', '')"
    origin = ascii_lower(
        _extract_url_part(stripped, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)")
    )
    origin = f"regexp_replace({origin}, '^(http://.*):80$|^(https://.*):443$', '$1$2')"
    query_params = f"split({_extract_url_part(stripped, '^[^?#]*[?]([^#]*)')}, '&')"
    canonical_params = f"array_sort(filter({query_params}, each -> each != '' AND each NOT RLIKE {literal(_TRACKING_PARAM_PATTERN)}))"
    path_and_query = f"concat_ws('?', coalesce(nullif({path(stripped)}, ''), '/'), nullif(array_join({canonical_params}, '&'), ''))"
    return f"concat(nullif({origin}, ''), {path_and_query})"
