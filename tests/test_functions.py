"""Tests for the cleaning rules, using examples and Python reference implementations on synthetic malformed text."""

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest

from costloom.functions import dates, money, numbers, text
from costloom.functions.sql import any_of, join_expressions, literal
from tests.comparison import collect_rows
from tests.odd_data import DATES, NUMBERS, TEXTS


def evaluate(spark, expression: str, cells: list) -> list:
    df = spark.createDataFrame(pa.table({"place": range(len(cells)), "cell": cells}))
    # Force a shuffle so the optimizer cannot evaluate the rows locally and the generated code is exercised.
    return [
        value
        for _, value in sorted(
            collect_rows(df.repartition(1).selectExpr("place", expression))
        )
    ]


EXAMPLES = {
    "text": (
        text.clean_text("cell", 3),
        {" NaN ": None, "\xa0ab\t": "ab", "ab cd": "ab ", "": None, "007.0": "007"},
    ),
    "integer": (
        numbers.parse_integer("cell"),
        {"12.7": 12, "-12.7": -12, "04": 4, ".5": 0, "1e5": None, "+3": None},
    ),
    "number": (
        numbers.parse_number("cell"),
        {"5.": 5, "1e999": math.inf, "1,000": None, "1d": None, "nan": None},
    ),
    "code": (
        numbers.repair_code("cell"),
        {
            "1.23457E+11": "123457000000",
            "1.0.0": "1",
            "1.0.0.0": "1.0",
            "7.00": "7.00",
            "1.5e-07": "1.5e-07",
        },
    ),
    "amount": (
        money.parse_amount("cell"),
        {"1,234.5": 1234.5, "(250)": 0, None: 0, "-nan": None},
    ),
    "cents": (
        money.parse_decimal_amount("cell"),
        {
            "1.005": Decimal("1.01"),
            "-0.005": Decimal("-0.01"),
            "0.004": None,
            "1e16": None,
            "1e-999999999": None,
        },
    ),
    "range": (
        any_of([money.amount_out_of_range("cell")]),
        {
            "9999999999999999.99": False,
            "9999999999999999.995": True,
            "0e999": False,
            "1e+2147483647": True,
        },
    ),
    "month": (
        dates.parse_month("cell", 2026),
        {
            "dec/jan": date(2026, 1, 1),
            "Summary": date(2026, 3, 1),
            "+04": date(2026, 4, 1),
            "13": None,
            "4.0": None,
        },
    ),
    "period": (
        f"array({join_expressions(dates.period_parts('cell').values())})",
        {
            "Apr-25": ["2025", "April", "202504"],
            "Apr-2025": ["202025", "April", "20202504"],
            "apr-25": ["2025", "", "2025"],
            "2025-04-01": [None, None, None],
            "": [None, None, None],
        },
    ),
    "name": (text.normalize_name("cell"), {"\xa0straße \t co. ": "STRAßE CO."}),
    "words": (
        text.words("cell"),
        {"Air-freight x12, ค่าน้ำ": ["air", "freight", "ค่าน้ำ"]},
    ),
}


@pytest.mark.parametrize("rule", EXAMPLES)
def test_rule_matches_examples(spark, rule):
    expression, cases = EXAMPLES[rule]
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases)), strict=True)) == cases
    )


@pytest.mark.parametrize("cut_to", [None, 2, 4, 5])
def test_clean_text_handles_any_leading_or_trailing_character(spark, cut_to):
    affixes = [*map(chr, range(256)), *text.WHITE_SPACE, "\u200b", "ก", "😀", ""]
    base_values = ["", "nan", "NaN", "abcd", "a é b"]
    cells = [
        cell
        for affix in affixes
        for base in base_values
        for cell in (affix + base, base + affix)
    ]
    stripped = [cell.strip(text.WHITE_SPACE) for cell in cells]
    expected = [
        None if cell.lower() in ("", "nan") else cell[:cut_to] for cell in stripped
    ]
    assert evaluate(spark, text.clean_text("cell", cut_to), [*cells, None]) == [
        *expected,
        None,
    ]


def test_clean_text_skips_matching_and_stripping_for_clean_input(spark, monkeypatch):
    monkeypatch.setattr(text, "is_filled", lambda cell: f"boolean(raise_error({cell}))")
    monkeypatch.setattr(text, "strip", lambda cell: f"string(raise_error({cell}))")
    cells = ["D100", "Café rent (north)"]
    assert evaluate(spark, text.clean_text("cell", 20), cells) == cells


def python_number(cell: str) -> float | None:
    try:
        value = float(cell) if cell.strip().isascii() and "_" not in cell else math.nan
    except ValueError:
        return None
    return None if math.isnan(value) else value


def python_integer(cell: str) -> int | None:
    value = python_number(cell) if set(cell.strip()) <= set("-.0123456789") else None
    return int(value) if value is not None and -(2**63) <= value < 2**63 else None


def reference_cents(cell: str) -> Decimal:
    without_commas = cell.replace(",", "")
    value = python_number(without_commas) or 0
    if not 0 < abs(value) < 1e20:
        return Decimal(value)
    return Decimal(without_commas.strip()).quantize(
        Decimal("0.01"), context=Context(60, ROUND_HALF_UP)
    )


def python_code(cell: str) -> str:
    value = python_number(cell)
    if re.search("[eE][+-]", cell) and value is not None and abs(value) <= 1e38:
        exact_value = Decimal(cell.strip())
        if exact_value == int(exact_value) and abs(int(exact_value)) < 10**38:
            return str(int(exact_value))
    return cell.removesuffix(".0").removesuffix(".0")


def python_timestamp(cell: str) -> datetime | None:
    normalized = re.sub(
        r"^(\d\d?)(-[A-Za-z]{3}-)(\d\d)$",
        lambda m: f"{m[1]:0>2}{m[2].title()}20{m[3]}!",
        cell.strip(),
    )
    for date_format in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y", "%d-%b-%Y!"):
        try:
            timestamp = datetime.strptime(normalized, date_format)
        except ValueError:
            continue
        if (
            timestamp.strftime(date_format) == normalized
            and 1678 <= timestamp.year <= 2261
        ):
            return timestamp
    return None


REFERENCE_RULES = {
    "text": (
        text.clean_text("cell", 5),
        lambda c: None if c.strip().lower() in ("", "nan") else c.strip()[:5],
    ),
    "number": (numbers.parse_number("cell"), python_number),
    "infinite": (
        numbers.parses_as_infinite("cell"),
        lambda c: math.isinf(python_number(c) or 0),
    ),
    "integer": (numbers.parse_integer("cell"), python_integer),
    "code": (numbers.repair_code("cell"), python_code),
    "cents": (
        money.parse_decimal_amount("cell"),
        lambda c: reference_cents(c) if 0 < abs(reference_cents(c)) < 10**16 else None,
    ),
    "range": (
        money.amount_out_of_range("cell"),
        lambda c: abs(reference_cents(c)) >= 10**16,
    ),
    "timestamp": (dates.parse_timestamp("cell"), python_timestamp),
}


def make_malformed_cells() -> list[str]:
    rng = random.Random(3)
    seeds = [cell for cell in TEXTS + NUMBERS + DATES if cell is not None] + [
        "9" * 400,
        "0." + "3" * 60,
    ]
    cells = set(seeds)
    while len(cells) < 6000:
        cell = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(cell))
            cell = (
                cell[:offset]
                + rng.choice("00159.,+-eE \xa0\n")
                + cell[offset + rng.randint(0, 1) :]
            )
        cells.add(cell)
    return sorted(cells)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", REFERENCE_RULES)
def test_rule_matches_python_reference(spark, configure, rule, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expression, reference_fn = REFERENCE_RULES[rule]
    cells = make_malformed_cells()
    results = zip(cells, evaluate(spark, expression, cells), strict=True)
    assert [
        (cell, value, reference_fn(cell))
        for cell, value in results
        if value != reference_fn(cell)
    ] == []


def test_to_cents_rounds_shortest_decimal_representation_of_doubles(spark):
    rng = random.Random(5)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 16), 3) for _ in range(20_000)
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert evaluate(spark, money.to_cents("cell"), values) == expected
    assert (
        evaluate(spark, money.to_cents("cell"), [1e16, math.nan, -math.inf])
        == [None] * 3
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_position(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = spark.createDataFrame(rows, "x string, y string").selectExpr(
        *text.fingerprint(["x", "y"])
    )
    assert all(
        len(set(hashes)) == len(rows)
        for hashes in zip(*collect_rows(fingerprints_df), strict=True)
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    assert (
        spark.sql("SELECT " + literal("it's \\n \\'")).collect()[0][0] == "it's \\n \\'"
    )
