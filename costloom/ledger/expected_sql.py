"""DuckDB reference SQL that computes the expected results for the ledger query tests."""

from costloom.functions.expected_sql import (
    MONTHS,
    code,
    number,
    strip,
    timestamp,
    total,
)
from costloom.layouts import (
    ACTUALS_COLUMNS,
    CREDIT,
    DEBIT,
    EXTRACT_COLUMNS,
    LEDGER_CELLS,
    LEDGER_COLUMNS,
)

_COLUMNS = ", ".join(LEDGER_COLUMNS)
_CELLS = ", ".join(EXTRACT_COLUMNS)
_POSITIONS = [cell.position for cell in LEDGER_CELLS]
_TEXTS = [
    column
    for column in EXTRACT_COLUMNS
    if column not in ("posting_date", DEBIT, CREDIT)
]

DATA_ROWS = f"""
SELECT * FROM (
    SELECT file_id, row_no, {", ".join(f"c{cell.position} AS {cell.column}" for cell in LEDGER_CELLS)}
    FROM ledger_sheet)
WHERE row_no > 12 AND coalesce({_CELLS}) IS NOT NULL"""


def _amount_sql(side: str) -> str:
    amount_text = f"replace(raw.{side}_accounted_amount, ',', '')"
    return f"""
        if(regexp_full_match({strip(amount_text)}, '(?i)[+-]?nan'), NULL, coalesce({number(amount_text)}, 0)) AS {side}_value,
        if(abs({side}_value) > 0.001, try_cast({strip(amount_text)} AS DECIMAL(30,2)), 0) AS {side}_cents,
        coalesce(abs({side}_cents) >= 10000000000000000, true) AS {side}_too_large,
        try_cast(nullif({side}_cents, 0) AS DECIMAL(18,2)) AS {side}_accounted_amount"""


_CLEANED = f"""
SELECT * EXCLUDE ({DEBIT}, {CREDIT}) REPLACE (
        {timestamp("posting_date")} AS posting_date,
        {code("sub_account_code")} AS sub_account_code,
        {code("supplier_site_code")} AS supplier_site_code),
    [{_CELLS}] AS raw_cells,
    if(len(split(period_label, '-')) = 2, split(period_label, '-'), NULL) AS halves,
    make_date(2000, list_position({MONTHS}, halves[1]), 1) AS named_month,
    '20' || halves[2] AS period_year,
    if(halves IS NULL, NULL, coalesce(monthname(named_month), '')) AS period_month,
    period_year || coalesce(strftime(named_month, '%m'), '') AS period_sort,
    {_amount_sql("debit")}, {_amount_sql("credit")},
    debit_too_large OR credit_too_large AS out_of_range
FROM ({DATA_ROWS}) AS raw"""

JUDGED_ROWS = f"""
SELECT *, coalesce(out_of_range OR {" OR ".join(f"length({column}) > 255" for column in _TEXTS)}, false) AS rejected
FROM ({_CLEANED})"""

ACCEPTED_LINES = (
    f"SELECT file_id, row_no, {_COLUMNS} FROM ({JUDGED_ROWS}) WHERE NOT rejected"
)

LEDGER_PERIOD_SPLIT = f"""
SELECT period_label, period_year, period_month, period_sort, count(*) AS row_count FROM ({_CLEANED}) GROUP BY ALL"""

LEDGER_DATE_PARSE = f"""
SELECT raw_cells[2] AS raw_text, posting_date, count(*) AS row_count FROM ({_CLEANED}) GROUP BY ALL"""

LEDGER_CODE_REPAIR = (
    f"SELECT file_id, row_no, sub_account_code, supplier_site_code FROM ({_CLEANED})"
)

LEDGER_AMOUNT_PARSE = f"""
SELECT file_id, row_no, debit_value, credit_value, {DEBIT}, {CREDIT}, out_of_range FROM ({_CLEANED})"""

LEDGER_SOURCE_PROFILE = f"""
SELECT file_id, max(row_no) AS last_row, last_row - 13 AS estimated_rows,
    count(c1) FILTER (row_no > 12) AS period_rows, count(filled.row_no) AS data_rows,
    estimated_rows / 1000 * 2 AS estimated_seconds,
    least(greatest(floor(estimated_rows / 10), 100), 1000)::INT AS batch_size,
    (period_rows + 999) // 1000 AS batch_count
FROM ledger_sheet LEFT JOIN ({DATA_ROWS}) AS filled USING (file_id, row_no) GROUP BY file_id"""

LEDGER_COLUMN_PROFILE = f"""
WITH counted AS (
    SELECT cell_no, cell, count(*) AS n
    FROM (SELECT unnest({_POSITIONS}) AS cell_no, unnest([{_CELLS}]) AS cell FROM ({DATA_ROWS})) GROUP BY ALL)
SELECT cell_no, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_cells,
    coalesce(sum(n) FILTER ({strip("cell")} = ''), 0)::BIGINT AS blank_cells, count(cell) AS distinct_values,
    max(length(cell))::INT AS max_length, first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT unnest({_POSITIONS}) AS cell_no) LEFT JOIN counted USING (cell_no) GROUP BY 1"""

LEDGER_BATCH_TOTALS = f"""
SELECT *, sum(debit - credit) OVER (PARTITION BY file_id ORDER BY batch_no) AS running_balance FROM (
    SELECT file_id, (row_no + 987) // 1000 AS batch_no, count(*) FILTER (NOT rejected) AS accepted_rows,
        count(*) FILTER (rejected) AS rejected_rows, {total(DEBIT)} AS debit, {total(CREDIT)} AS credit
    FROM ({JUDGED_ROWS}) GROUP BY ALL)"""

RESENT_FILE_DETECTION = f"""
WITH lines AS (SELECT file_id, to_json([{_CELLS}])::VARCHAR AS line FROM ({DATA_ROWS}))
SELECT file_id, data_rows, min(file_id) OVER same AS original_file_id, count(*) OVER same AS copies,
    original_file_id <> file_id AS is_resent
FROM (SELECT file_id, count(*) AS data_rows, string_agg(line ORDER BY line) AS held FROM lines GROUP BY 1)
WINDOW same AS (PARTITION BY held)"""

EXACT_DISTINCT_COUNTS = f"""
SELECT period_label, count(*) AS row_count, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT supplier_code) AS suppliers, count(DISTINCT cost_center_code) AS cost_centers
FROM ({DATA_ROWS}) GROUP BY 1"""

_REASONS = {
    **{
        column: f"if(length({column}) > 255, 'too_long', NULL)"
        for column in EXTRACT_COLUMNS
    },
    "posting_date": "NULL",
    DEBIT: "if(debit_too_large, 'out_of_range', NULL)",
    CREDIT: "if(credit_too_large, 'out_of_range', NULL)",
}

LEDGER_REJECT_QUARANTINE = f"""
SELECT * FROM (
    SELECT file_id, row_no, unnest({_POSITIONS}) AS cell_no, unnest([{", ".join(_REASONS.values())}]) AS reason,
        unnest(raw_cells) AS raw_text
    FROM ({JUDGED_ROWS}))
WHERE reason IS NOT NULL"""

LEDGER_APPEND_LOAD = (
    f"SELECT * FROM ledger_lines UNION ALL SELECT {_COLUMNS} FROM ({ACCEPTED_LINES})"
)

LEDGER_LOAD_SUMMARY = f"""
WITH loaded AS ({LEDGER_APPEND_LOAD})
SELECT count(*) AS processed_rows, count(*) FILTER (NOT rejected) AS accepted_rows,
    count(*) FILTER (rejected) AS rejected_rows,
    if(processed_rows = 0, 0, 100 * accepted_rows / processed_rows) AS success_rate,
    {total(DEBIT)} AS total_debit, {total(CREDIT)} AS total_credit, total_debit - total_credit AS balance,
    {total(f"if(rejected, 0, {DEBIT})")} AS loaded_debit, {total(f"if(rejected, 0, {CREDIT})")} AS loaded_credit,
    (SELECT count(*) FROM loaded) AS table_rows,
    (SELECT count(*) FROM loaded WHERE period_label LIKE '%25') AS year_rows
FROM ({JUDGED_ROWS})"""

LEDGER_APPEND_RESUME = f"""
SELECT file_id, count(*) FILTER (NOT rejected) AS loaded_rows, count(*) FILTER (rejected) AS rejected_rows,
    {total(f"if(rejected, 0, {DEBIT})")} AS debit, {total(f"if(rejected, 0, {CREDIT})")} AS credit
FROM (SELECT DISTINCT file_id FROM ledger_sheet) LEFT JOIN ({JUDGED_ROWS}) USING (file_id) GROUP BY 1"""

LEDGER_APPEND_NEW_LINES = f"""
SELECT {_COLUMNS} FROM (
    SELECT DISTINCT {_COLUMNS}, row_number() OVER (PARTITION BY file_id, {_COLUMNS}) FROM ({ACCEPTED_LINES}))
EXCEPT ALL SELECT * FROM ledger_lines"""

_TOO_LONG_FOR_ACTUALS = " OR ".join(
    f"length({column}) > (SELECT max_length FROM target_columns"
    f" WHERE target_table = 'actuals' AND target_column = '{column}')"
    for column in _TEXTS
    if column in ACTUALS_COLUMNS
)

ACTUALS_TYPED_LOAD = f"""
SELECT file_id, row_no, posting_date::DATE AS posting_date, {", ".join(ACTUALS_COLUMNS[1:-1])},
    concat_ws('.', account_code, sub_account_code) AS combined_acc_code
FROM ({_CLEANED}) WHERE NOT coalesce(out_of_range OR {_TOO_LONG_FOR_ACTUALS}, false)"""

LEDGER_PERIOD_REPLACE = f"""
WITH restated AS (SELECT {_COLUMNS}, true AS replaced FROM ({ACCEPTED_LINES}) WHERE period_sort = '202512')
SELECT period_sort, count(*) AS line_count, {total(DEBIT)} AS debit, {total(CREDIT)} AS credit, replaced
FROM (SELECT * FROM restated UNION ALL SELECT *, false FROM ledger_lines ANTI JOIN restated USING (period_sort))
GROUP BY ALL"""

LEDGER_DUPLICATE_PURGE = "SELECT *, count(*) AS copies FROM ledger_lines GROUP BY ALL"
