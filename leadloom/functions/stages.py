"""SQL expressions that derive a deal's outcome from its stage."""

# The stage_semantic_id values of events that close a deal.
WON = "S"
LOST = "F"


def strip_category_prefix(stage: str = "stage_id") -> str:
    """Remove the prefix, such as ``C2:``, that stage IDs have outside the default category."""
    return f"substring_index({stage}, ':', -1)"


def is_won(stage: str = "stage_id") -> str:
    return f"{strip_category_prefix(stage)} <=> 'WON'"


def is_open(semantic_id: str = "stage_semantic_id") -> str:
    return f"{semantic_id} NOT IN ('{WON}', '{LOST}')"
