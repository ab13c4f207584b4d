"""SQL expressions for parsing numbers and repairing codes that spreadsheets coerced to numbers."""

from costloom.functions.sql import literal
from costloom.functions.text import cast_stripped, matches, strip

# Expanded scientific notation has at most a sign and 38 digits.
_MAX_EXPANDED_LENGTH = 39

_DIGITS_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_NUMBER_PATTERN = rf"[+-]?(?:{_DIGITS_PATTERN}(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?))"

# Limit exponent length: decimal arithmetic would take hours on longer ones, and no cell has enough digits to offset them.
_EXPONENT_PATTERN = "0*[0-9]{1,5}"
_DECIMAL_PATTERN = rf"[+-]?{_DIGITS_PATTERN}(?:[eE][+-]?{_EXPONENT_PATTERN})?"
_SCIENTIFIC_PATTERN = rf"[+-]?{_DIGITS_PATTERN}[eE][+-]{_EXPONENT_PATTERN}"
_SCIENTIFIC_ZERO_PATTERN = r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-][0-9]++"
_POINT_ZERO_SUFFIX_PATTERN = r"(?:\.0){1,2}\z"


def is_number(text: str) -> str:
    """Check for decimal notation, scientific notation or 'inf'. A cast alone would also accept '1d' or '0x1p3'."""
    return matches(text, _NUMBER_PATTERN)


def parse_number(text: str) -> str:
    """Parse text as the nearest double if it satisfies `is_number`, otherwise return null. Never returns NaN."""
    return f"CASE WHEN {is_number(text)} THEN {cast_stripped(text, 'double')} END"


def parse_decimal(text: str, data_type: str) -> str:
    """Parse text directly to a decimal type, rounding half away from zero; return null if invalid or on overflow."""
    return f"CASE WHEN {matches(text, _DECIMAL_PATTERN)} THEN {cast_stripped(text, data_type)} END"


def fits_decimal(text: str, data_type: str) -> str:
    """Check whether `parse_decimal` returns a non-null value."""
    return f"({matches(text, _DECIMAL_PATTERN)} AND try_cast({strip(text)} AS {data_type}) IS NOT NULL)"


def parse_integer(text: str) -> str:
    """Parse a number with no plus sign or exponent as a bigint, truncating toward zero; return null on overflow."""
    value = cast_stripped(text, "double")
    return f"CASE WHEN {matches(text, '-?' + _DIGITS_PATTERN)} AND {value} < power(2, 63) THEN try_cast({value} AS bigint) END"


def has_min_magnitude(text: str, threshold: float, digits: int) -> str:
    """Check whether a number's magnitude is at least `threshold`, which needs `digits` digits in decimal notation.

    Shorter strings qualify only with an exponent or as infinity, so a regex prefilter avoids parsing most cells.
    """
    candidate_pattern = f"(?=[^eEfF]{{{digits}}}|[^eEfF]*+.){_NUMBER_PATTERN}"
    return f"({matches(text, candidate_pattern)} AND abs(try_cast({strip(text)} AS double)) >= double('{threshold}'))"


def parses_as_infinite(text: str) -> str:
    """Check whether `parse_number` returns positive or negative infinity."""
    return has_min_magnitude(text, float("inf"), digits=309)


def is_finite(number: str) -> str:
    """Check whether a number is finite: false for infinity and NaN (which Spark sorts above it), null for null."""
    return f"(abs({number}) < double('inf'))"


def _significant_digits(number_text: str) -> str:
    return f"btrim(regexp_replace({number_text}, '[eE][+-][0-9]+|[^0-9]', ''), '0')"


def _expand_scientific(text: str) -> str:
    return f"CAST(try_cast({strip(text)} AS decimal(38,0)) AS string)"


def _is_whole_scientific(text: str) -> str:
    """Check whether scientific notation represents an integer, i.e. rounding preserves its significant digits."""
    digits_unchanged = f"{_significant_digits(text)} <=> {_significant_digits(_expand_scientific(text))}"
    return f"({matches(text, _SCIENTIFIC_PATTERN)} AND {digits_unchanged})"


def _strip_point_zero(text: str) -> str:
    return f"regexp_replace({text}, {literal(_POINT_ZERO_SUFFIX_PATTERN)}, '')"


def repair_code(text: str) -> str:
    """Undo spreadsheet formatting of numeric codes: '1.2E+3' becomes '1200' and '7.0' becomes '7'.

    Scientific notation is expanded only for integers with a magnitude below 1e38.
    """
    return f"""CASE
        WHEN endswith({text}, '.0') THEN {_strip_point_zero(text)}
        WHEN NOT (contains({text}, '+') OR contains({text}, '-')) THEN {text}
        WHEN {matches(text, _SCIENTIFIC_ZERO_PATTERN)} THEN '0'
        WHEN {_is_whole_scientific(text)} THEN {_expand_scientific(text)}
        ELSE {text} END"""


def exceeds_length_after_repair(text: str, max_length: int) -> str:
    """Check whether the result of `repair_code` is longer than `max_length` code points."""
    if max_length < _MAX_EXPANDED_LENGTH:
        return f"length({repair_code(text)}) > {max_length}"
    is_expandable = (
        f"({matches(text, _SCIENTIFIC_ZERO_PATTERN)} OR {_is_whole_scientific(text)})"
    )
    return f"length({text}) > {max_length} AND length({_strip_point_zero(text)}) > {max_length} AND NOT {is_expandable}"
