"""Build a data folder of edge-case rows. All values are synthetic and deliberately malformed."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from costloom.layouts import CREDIT, DEBIT, TABLE_SCHEMAS
from tests.builders import read_rows, write_tables

TEXTS = [
    *(
        None,
        "",
        " ",
        "nan",
        " NaN\t",
        "\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\x85",
    ),
    *(
        'say "a,b"',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "three\r\nlines\r",
        "\n",
        "'; --",
        "#1",
        "%s {0} ${x}",
    ),
    *(
        "\N{WRENCH}" * 30,
        "\N{FULLWIDTH TILDE}",
        "e\N{COMBINING ACUTE ACCENT}",
        chr(0xFFFF),
    ),
    *("é", "ß", "İ", "ค่าใช้จ่าย"),
    *(
        "y" * 255,
        "y" * 256,
        "y" * 254 + ".0.0",
        "k" * 19 + " z",
        "D000000",
        "d000000",
        "__HIVE_DEFAULT_PARTITION__",
    ),
]
NUMBERS = [
    *("0", "-0", "0.004", "0.005", "-0.005", "1.005", "2.675"),
    *(".5", "5.", "+75", "04", "1,234.565", ",", " 7 ", "-12.7"),
    *(
        "1e5",
        "1E+3",
        "1.5e-07",
        "25e-1",
        "2500e-2",
        "0e+5",
        "-0e+5",
        "1e+37",
        "1e+38",
        "-1.2e+5",
        "1e999",
        "1e-999",
    ),
    *(
        "inf",
        "-Infinity",
        "+INF",
        "-nan",
        "1d",
        "1f",
        "0x1A",
        "1_000",
        "(250)",
        "1-2",
        "1.2.3",
        "-",
        ".",
        "e+5",
        "７",
    ),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        "1e16",
        "9223372036854775807",
        "-9223372036854775808",
    ),
    *("7.0", "7.00"),
    "\N{NO-BREAK SPACE}12.345\N{EM SPACE}",
]
DATES = [
    *(
        "Apr-25",
        "apr-25",
        "Apr-2025",
        "Dec-25",
        "Dec-25 ",
        "-",
        "Jan-",
        "-2512",
        "A-b-c",
        "Jan,Feb-25",
    ),
    *("dec/jan", "Summary"),
    *(
        "4",
        "+04",
        "13",
        "4.0",
        "APR",
        "a/b",
        "a:b",
        "2025-04-01",
        "2025-02-30",
        "2025-03-09 02:30:00",
        "1677-12-31",
    ),
    *("2261-12-31 23:59:59", "2025-04-01 24:00:00", "2025-04-01T00:00:00"),
    *("31/04/2025", "01/01/1678", "1/4/2025", "45748"),
    *("29-FEB-24", "29-Feb-25", "0-Apr-25", "1-Xyz-25", " 9-sep-99\N{NO-BREAK SPACE}"),
]
_VALUES_BY_TYPE = {
    "string": TEXTS + NUMBERS + DATES,
    "bigint": [None, 0, -(2**63)],
    "double": [
        *(None, 0.0, -0.0, math.nan, math.inf, -math.inf),
        *(1.005, 2.675, -0.005, 1e-9, 1e16, 9e15, 123456789012.345),
    ],
    "date": [
        None,
        date(2025, 7, 15),
        date(2024, 12, 1),
        date(2026, 1, 1),
        date(2025, 12, 31),
    ],
    "timestamp_ntz": [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 10, 31, 23, 59, 59),
        datetime(1960, 1, 1, 12),
    ],
    "decimal(18,2)": [
        None,
        *map(Decimal, ("0", "-5.25", "0.01", "100", "9999999999999999.99")),
    ],
}
_SHEETS = ("ledger_sheet", "plan_sheet", "plan_long", "month_sheet")


def _corrupt(table_name: str, rows: list[dict], rng: random.Random) -> None:
    for row in rows:
        for column, data_type in TABLE_SCHEMAS[table_name].items():
            if column not in ("file_id", "row_no") and rng.random() < 0.08:
                row[column] = rng.choice(_VALUES_BY_TYPE[data_type])


def _make_edge_case_file(
    table_name: str, template: dict, columns: list[str], file_id: int
) -> list[dict]:
    """Return a headerless file's rows, with non-contiguous row numbers and each edge-case string in `columns`."""
    assert set(columns) <= set(TABLE_SCHEMAS[table_name])
    return [
        template
        | dict.fromkeys(columns, value)
        | {"file_id": file_id, "row_no": 13 + 37 * index}
        for index, value in enumerate(_VALUES_BY_TYPE["string"])
    ]


def write_edge_case_folder(source: Path, target: Path) -> str:
    """Corrupt cells, duplicate rows and files, add hot keys, shuffle, and write the result to `target`."""
    rng = random.Random(7)
    tables = {name: read_rows(source, name) for name in TABLE_SCHEMAS}
    extract_template = dict(
        next(row for row in tables["ledger_sheet"] if row["row_no"] == 14)
    )
    for name in (*_SHEETS, "expense", "ledger_lines", "actuals"):
        _corrupt(name, tables[name], rng)

    first_file_id = tables["ledger_sheet"][0]["file_id"]
    duplicate_rows = [
        row | {"file_id": 2**62}
        for row in tables["ledger_sheet"]
        if row["file_id"] == first_file_id
    ]
    tables["ledger_sheet"] += duplicate_rows
    tables["ledger_sheet"] += _make_edge_case_file(
        "ledger_sheet", extract_template, ["c1", "c2", "c10", "c23", "c36"], -5
    )
    tables["plan_sheet"] += _make_edge_case_file(
        "plan_sheet", tables["plan_sheet"][-1], ["c11", "c17"], 6
    )
    for name in ("plan_long", "month_sheet"):
        last_row = tables[name][-1]
        edge_case_rows = _make_edge_case_file(
            name,
            last_row,
            ["item_no", "plan_amount", "ratio_plan_mc"],
            last_row["file_id"],
        )
        tables[name] += [
            row | {"row_no": row["row_no"] + 10_000} for row in edge_case_rows
        ]

    for name in ("expense", "ledger_lines", "actuals"):
        tables[name] += rng.choices(tables[name], k=30) + [tables[name][5]] * 100
    invoice = next(
        row
        for row in tables["ledger_lines"]
        if sum(value is None for value in row.values()) == 1
    )
    for index in range(40):
        amounts = {DEBIT: Decimal(100), CREDIT: Decimal(100) if index % 3 else None}
        posting_date = datetime(2025, 1 + index % 3, 1 + index % 28)
        tables["ledger_lines"].append(
            invoice
            | amounts
            | {"invoice_no": f"X{index // 2}", "posting_date": posting_date}
        )

    tables["source_files"][-1]["header_labels"] = [None, "Month", "Month"]
    for column_spec in tables["target_columns"]:
        if column_spec["target_column"] in ("supplier_site_code", "activity_name"):
            column_spec["max_length"] = 30
    tables["target_columns"] = [
        row for row in tables["target_columns"] if row["target_column"] != "project_no"
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(target, **tables)
