"""SQL expressions for monetary amounts. Sums use exact decimals, so totals don't depend on row order."""

from costloom.functions.numbers import (
    has_min_magnitude,
    fits_decimal,
    parse_decimal,
    parse_number,
)
from costloom.functions.text import matches
from costloom.layouts import CREDIT, DEBIT

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

NET = f"(coalesce({DEBIT}, 0) - coalesce({CREDIT}, 0))"


def _remove_commas(text: str) -> str:
    return f"replace({text}, ',', '')"


def parse_amount(text: str) -> str:
    """Parse a ledger amount with thousands separators as a double: null for 'nan', 0 for other non-numeric input."""
    cleaned = _remove_commas(text)
    return f"coalesce({parse_number(cleaned)}, if({matches(cleaned, '[+-]?(?i:nan)')}, NULL, 0D))"


def parse_decimal_amount(text: str) -> str:
    """Parse a ledger amount rounded to cents; return null if it is invalid, rounds to zero or is out of range.

    The string is cast directly to decimal, so '1.005' rounds to 1.01 even though its nearest double is below 1.005.
    """
    return f"nullif({parse_decimal(_remove_commas(text), AMOUNT_TYPE)}, 0)"


def amount_out_of_range(text: str) -> str:
    """Check whether a ledger amount is infinite or overflows `AMOUNT_TYPE` after rounding."""
    cleaned = _remove_commas(text)
    # The largest valid amounts round to 1e16 as doubles, so confirm the overflow with an exact decimal cast.
    return f"({has_min_magnitude(cleaned, 1e16, digits=16)} AND NOT {fits_decimal(cleaned, AMOUNT_TYPE)})"


def to_cents(number: str) -> str:
    """Round a double's decimal representation to cents (HALF_UP); return null for NaN or magnitudes >= 1e16."""
    return f"try_cast({number} AS {AMOUNT_TYPE})"


def as_total(amount: str) -> str:
    """Cast an amount to `TOTAL_TYPE`, the type of all reported totals, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"


def total(amount: str) -> str:
    """Build an aggregate expression for the exact sum of an amount, defaulting to 0 if there are no values."""
    return as_total(f"sum({amount})")


def integer_divide(dividend: str, divisor: str) -> str:
    """Integer-divide whole-number decimals, using much faster 64-bit arithmetic when both operands fit."""
    return f"coalesce(try_cast({dividend} AS bigint) div try_cast({divisor} AS bigint), ({dividend}) div ({divisor}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator` as doubles; return null unless `denominator` is positive."""
    return f"CASE WHEN {denominator} > 0 THEN double({numerator}) / double({denominator}) END"
