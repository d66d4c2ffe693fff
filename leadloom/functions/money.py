"""SQL expressions for deal amounts and ad spend, kept as decimals from ingestion through aggregation."""

from leadloom import schemas
from leadloom.functions.parsing import cast_if_matches


def amount(opportunity: str = "opportunity") -> str:
    """Parse a deal's amount, returning null if the CRM holds free text such as "on request"."""
    return cast_if_matches(opportunity, r"-?\d{1,16}(\.\d\d?)?", schemas.AMOUNT)


def micros_to_currency(micros: str) -> str:
    return f"CAST(CAST({micros} AS DECIMAL(19,0)) * 0.000001 AS {schemas.SPEND})"


def total(value: str) -> str:
    """Sum the values, treating nulls as 0."""
    return f"coalesce(sum({value}), 0)"


def total_amount(value: str = "amount") -> str:
    return f"CAST({total(value)} AS DECIMAL(28,2))"


def total_spend(value: str = "spend") -> str:
    return f"CAST({total(value)} AS DECIMAL(29,6))"
