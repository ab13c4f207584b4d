"""SQL expression builders for cleaning and validating manually entered text."""

import string
from collections.abc import Sequence

from costloom.functions.sql import join_expressions, literal

# Characters with the Unicode White_Space property, which excludes zero-width spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"
_WORD = r"\p{L}[\p{L}\p{M}]++"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def cast_stripped(text: str, data_type: str) -> str:
    """Cast possibly padded text to `data_type`, returning null on failure.

    A direct cast is tried first because it already ignores ASCII padding and is faster than stripping.
    """
    return f"coalesce(try_cast({text} AS {data_type}), try_cast({strip(text)} AS {data_type}))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regex, ignoring surrounding whitespace."""
    anchored_pattern = rf"^{_SPACE}*+(?:{pattern}){_SPACE}*+\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return matches(text, "")


def is_filled(text: str) -> str:
    """Check that the text is neither blank nor 'nan', which sheet exports use for empty cells."""
    return f"(NOT {matches(text, '(?i:nan)?')})"


def strip_to_null(text: str) -> str:
    """Strip the text, returning null if the result is empty."""
    return f"CASE WHEN NOT {is_blank(text)} THEN {strip(text)} END"


def _is_clean(text: str, max_length: int | None) -> str:
    """Build the fast-path check for text that needs no cleaning, which covers most cells.

    The text must be longer than 'nan', need no truncation, and start and end with visible ASCII.
    """
    # Unlike the last character, the last byte can be read without scanning the string.
    last_byte = f"substr(binary({text}), -1)"
    within_limit = (
        "true" if max_length is None else f"octet_length({text}) <= {max_length}"
    )
    return f"""(octet_length({text}) > 3 AND {within_limit}
        AND {text} >= '!' AND {text} < '~' AND {last_byte} >= binary('!') AND {last_byte} < binary('~'))"""


def clean_text(text: str, max_length: int | None = None) -> str:
    """Strip the text and optionally truncate it to `max_length` code points. Blank and 'nan' become null."""
    # Avoiding null checks keeps the generated code for a full row small enough for the JVM's JIT compiler.
    non_null = f"coalesce({text}, '')"
    cleaned = (
        strip(non_null)
        if max_length is None
        else f"left({strip(non_null)}, {max_length})"
    )
    return f"CASE WHEN {_is_clean(non_null, max_length)} THEN {non_null} WHEN {is_filled(text)} THEN {cleaned} END"


def exceeds_length_after_strip(text: str, max_length: int) -> str:
    """Check whether the stripped text is longer than `max_length` code points."""
    return f"(octet_length({text}) > {max_length} AND length({strip(text)}) > {max_length})"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def normalize_name(text: str) -> str:
    """Normalize a name for comparison: strip it, collapse whitespace and uppercase ASCII letters."""
    return ascii_upper(f"trim(regexp_replace({text}, {literal(_SPACE + '+')}, ' '))")


def fingerprint(columns: Sequence[str]) -> tuple[str, str]:
    """Hash string columns into two 64-bit halves. Column order matters, and null differs from an empty string."""
    null_mask = " + ".join(
        f"if({column} IS NULL, {1 << index}L, 0L)"
        for index, column in enumerate(columns)
    )
    return (
        f"xxhash64(1, {null_mask}, {join_expressions(columns)})",
        f"xxhash64(2, {join_expressions(reversed(columns))}, {null_mask})",
    )


def words(text: str) -> str:
    """Tokenize the text into an array of lowercase words of two or more letters."""
    return f"regexp_extract_all(lower({text}), {literal(_WORD)}, 0)"
