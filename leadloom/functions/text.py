"""SQL expressions for manually entered text and delimited ID lists."""


def tidy(text: str) -> str:
    """Normalize a tag or name for comparison: trim, lowercase and convert an empty string to null."""
    return f"nullif(lower(trim({text})), '')"


def split_comma_list(text: str) -> str:
    """Split a comma-separated string into an array, removing all spaces."""
    return f"split(replace(coalesce({text}, ''), ' ', ''), ',')"


def join_non_null(items: str, separator: str) -> str:
    """Join the non-null items with ``separator``, returning null if there are none."""
    return f"IF(size(array_compact({items})) > 0, array_join({items}, '{separator}'), NULL)"
