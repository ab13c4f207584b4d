"""SQL expressions for month labels, accounting periods and posting dates."""

from costloom.functions.sql import join_expressions, literal, string_array
from costloom.functions.text import ascii_upper, matches, strip
from costloom.layouts import PLAN_YEAR

# Hardcoded because the spreadsheets use English month names regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)
MONTH_NUMBERS = range(1, 13)

_MONTH_NUMBER_PATTERN = r"\+?0*+(?:[1-9]|1[0-2])"
_PERIOD_PATTERN = r"^20[0-9]{2}(?:0[1-9]|1[0-2])\z"
_YEAR_PATTERN = (
    "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)
_YEAR_FIRST_PATTERN = (
    _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_DAY_FIRST_PATTERN = "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN
_NAMED_MONTH_PATTERN = "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}"


def month_number(label: str) -> str:
    """Parse a label into a month number from 1 to 12, or null if it is not recognised.

    A valid label is a month number or contains a month abbreviation (case-insensitive). If several
    abbreviations match, the earliest calendar month is used, so 'dec/jan' is January.
    """
    when_clauses = " ".join(
        f"WHEN contains(lower({label}), '{name.lower()}') THEN {number}"
        for number, name in enumerate(MONTH_ABBREVIATIONS, 1)
    )
    return f"CASE {when_clauses} WHEN {matches(label, _MONTH_NUMBER_PATTERN)} THEN try_cast({strip(label)} AS int) END"


def parse_month(label: str, year: int = PLAN_YEAR) -> str:
    """Return the first day of the label's `month_number` in `year`, ignoring any year in the label."""
    return f"make_date({year:d}, {month_number(label)}, 1)"


def period_parts(label: str) -> dict[str, str]:
    """Parse a label into period_year, period_month and period_sort: 'Apr-25' gives '2025', 'April', '202504'.

    All are null unless the label has exactly one hyphen. The year is not validated, and an unknown
    month maps to an empty string, so malformed periods remain identifiable in the ledger.
    """
    month_part = f"substring_index({label}, '-', 1)"
    year_part = f"substring_index({label}, '-', -1)"
    month = f"find_in_set({month_part}, '{','.join(MONTH_ABBREVIATIONS)}')"
    padded_months = string_array(["", *(f"{number:02d}" for number in MONTH_NUMBERS)])
    part_exprs = {
        "period_year": f"concat('20', {year_part})",
        "period_month": f"get({string_array(['', *MONTH_NAMES])}, {month})",
        "period_sort": f"concat('20', {year_part}, get({padded_months}, {month}))",
    }
    has_one_hyphen = f"octet_length({month_part}) + 1 + octet_length({year_part}) = octet_length({label})"
    return {
        name: f"CASE WHEN {has_one_hyphen} THEN {expr} END"
        for name, expr in part_exprs.items()
    }


def is_period(period_sort: str) -> str:
    """Check whether a period sort key exactly matches the format 20yyMM."""
    return f"({period_sort} RLIKE {literal(_PERIOD_PATTERN)})"


def is_period_of(period_sort: str, year: int, first_month: int = 1) -> str:
    """Build a predicate for periods in `year` from `first_month` onward. Supports Parquet predicate pushdown."""
    return f"{period_sort} IN ({join_expressions(literal(f'{year:d}{month:02d}') for month in range(first_month, 13))})"


def period_start(period_sort: str) -> str:
    """Return the first day of a period. The input must satisfy `is_period`."""
    return f"try_cast(concat(left({period_sort}, 4), '-', substr({period_sort}, 5)) AS date)"


def in_year(date_expr: str, year: int, first_month: int = 1) -> str:
    """Build a predicate for dates in `year` from `first_month` onward. Supports Parquet predicate pushdown."""
    return f"({date_expr} >= DATE'{year:d}-{first_month:02d}-01' AND {date_expr} <= DATE'{year:d}-12-31')"


def month_start(date_expr: str) -> str:
    """Truncate a date or timestamp_ntz to the first day of its month."""
    return f"trunc(CAST({date_expr} AS date), 'month')"


def month_index(date_expr: str) -> str:
    """Return a sequential index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp_ntz from strings like '2025-04-01 17:45:09', '2025-04-01', '01/04/2025' or '1-Apr-25'.

    Each format is normalised to year-month-day order before casting. Unsupported formats, invalid dates
    and years outside 1678 to 2261 return null.
    """
    stripped = strip(text)
    month = f"find_in_set({ascii_upper(f'substr({stripped}, -6, 3)')}, '{','.join(MONTH_ABBREVIATIONS).upper()}')"
    return f"""try_cast(CASE
        WHEN {matches(text, _YEAR_FIRST_PATTERN)} THEN {stripped}
        WHEN {matches(text, _DAY_FIRST_PATTERN)} THEN regexp_replace({stripped}, '(..)/(..)/(....)', '$3-$2-$1')
        WHEN {matches(text, _NAMED_MONTH_PATTERN)}
            THEN concat('20', substr({stripped}, -2), '-', string({month}), '-', substring_index({stripped}, '-', 1))
        END AS timestamp_ntz)"""
