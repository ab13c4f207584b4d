"""The cleaning rules stated a second time, for DuckDB.

The `expected_sql` module of each package builds on these to say in the plainest SQL what its queries
must return. The tests compare the two; no job uses them.
"""

SPACE = r"[\t-\r\x{85}\p{Z}]"
MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
NET = "(coalesce(debit_accounted_amount, 0)::DECIMAL(38,2) - coalesce(credit_accounted_amount, 0))"


def strip(cell: str) -> str:
    """Without outer white space."""
    return f"regexp_replace({cell}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def text(cell: str, cut_to: int | None = None) -> str:
    """Cleaned text."""
    kept = strip(cell) if cut_to is None else f"left({strip(cell)}, {cut_to})"
    return f"if(lower({strip(cell)}) IN ('', 'nan'), NULL, {kept})"


def name(cell: str) -> str:
    """A normalised name."""
    spaced = f"regexp_replace({strip(cell)}, '{SPACE}+', ' ', 'g')"
    return f"translate({spaced}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def number(cell: str) -> str:
    """A double, or null."""
    pattern = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return f"if(regexp_full_match({strip(cell)}, '{pattern}'), try_cast({strip(cell)} AS DOUBLE), NULL)"


def integer(cell: str) -> str:
    """An item number, or null."""
    return rf"if(regexp_full_match({strip(cell)}, '-?[\d.]+'), try_cast(trunc({number(cell)}) AS BIGINT), NULL)"


def month(cell: str) -> str:
    """The month of 2025 that a label names, or null."""
    numbered = (
        rf"try_cast(regexp_extract({strip(cell)}, '^\+?0*([1-9]|10|11|12)$', 1) AS INT)"
    )
    spelled = f"list_position([contains(lower({cell}), lower(short)) FOR short IN {MONTHS}], true)"
    return f"make_date(2025, coalesce({numbered}, {spelled}), 1)"


def round_to_cents(value: str) -> str:
    """A double rounded to cents from its shortest decimal form; null if it is too large."""
    return f"if(abs({value}) < 0.001, 0, try_cast(({value})::VARCHAR AS DECIMAL(18,2)))::DECIMAL(38,2)"


def total(value: str) -> str:
    """A sum that is 0 when empty."""
    return f"coalesce(sum({value}), 0)::DECIMAL(38,2)"


def booked_month(period_sort: str) -> str:
    """The first day of a well-formed period, or null."""
    valid = rf"regexp_full_match({period_sort}, '20\d\d(0[1-9]|1[0-2])')"
    return f"if({valid}, try_strptime({period_sort}, '%Y%m')::DATE, NULL)"


def timestamp(cell: str) -> str:
    """A posting date, or null."""
    forms = {
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "try_strptime(bare, '%Y-%m-%d %H:%M:%S')",
        r"\d{4}-\d\d-\d\d": "try_strptime(bare, '%Y-%m-%d')",
        r"\d\d/\d\d/\d{4}": "try_strptime(bare, '%d/%m/%Y')",
        r"\d\d?-[A-Za-z]{3}-\d\d": "try_strptime(bare[:-3] || '20' || bare[-2:], '%d-%b-%Y')",
    }
    branches = " ".join(
        f"WHEN regexp_full_match(bare, '{form}') THEN {parsed}"
        for form, parsed in forms.items()
    )
    parsed = f"[CASE {branches} END FOR bare IN [{strip(cell)}]]"
    return f"[moment FOR moment IN {parsed} IF year(moment) BETWEEN 1678 AND 2261][1]"


def code(cell: str) -> str:
    """A repaired code. The decimal point is moved in the text, so no digit is lost."""
    parts = rf"regexp_extract({strip(cell)}, '^([+-]?)(\d*)\.?(\d*)[eE]([+-]\d+)$', ['sign', 'whole', 'part', 'power'])"
    digits = "(n.whole || n.part || repeat('0', 80))"
    point = (
        "least(greatest(length(n.whole) + try_cast(n.power AS DOUBLE), 0), 10000)::INT"
    )
    return rf"""[CASE
        WHEN n.whole || n.part = '' THEN regexp_replace({cell}, '(\.0)?\.0$', '')
        WHEN trim({digits}, '0') = '' THEN '0'
        WHEN trim(substr({digits}, {point} + 1), '0') = '' AND length(ltrim(left({digits}, {point}), '0')) <= 38
            THEN trim(n.sign, '+') || ltrim(left({digits}, {point}), '0')
        ELSE {cell} END FOR n IN [{parts}]][1]"""
