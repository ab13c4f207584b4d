"""DuckDB reference SQL that defines the expected results of the plan queries in tests."""

from costloom.functions.expected_sql import (
    round_to_cents,
    integer,
    month,
    number,
    strip,
    text,
    total,
)
from costloom.layouts import (
    EXPENSE_COLUMNS,
    LINE_FIELDS,
    MEASURE_FIELDS,
    MEASURES,
    MONTH_POSITIONS,
    PLAN_FIELDS,
    PLAN_WIDTH,
    PlanField,
    positional_column_names,
)


def _label_literal(field: PlanField) -> str:
    return "'" + field.label.replace("'", "''") + "'"


def _clean_field(field: PlanField) -> str:
    if field.data_type == "string":
        return text(field.cell, field.cut_to)
    return {"bigint": integer, "date": month, "double": number}[field.data_type](
        field.cell
    )


def _clean_columns(*data_types: str) -> str:
    return ", ".join(
        f"{_clean_field(field)} AS {field.column}"
        for field in PLAN_FIELDS
        if field.data_type in data_types
    )


def _format_measures(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", name) for name in MEASURES)


_KEY = "plan_month, cost_center_code, account_code"
_COLUMNS = ", ".join(EXPENSE_COLUMNS)
_CELLS = f"[{', '.join(positional_column_names(PLAN_WIDTH))}]"
_INFINITE_MEASURE = f"coalesce({_format_measures('isinf(@)', ' OR ')}, false)"
_OWN_MEASURES = ", ".join(
    f"{_CELLS}[list_position(header, {_label_literal(field)})] AS {field.cell}"
    for field in MEASURE_FIELDS
)

PLAN_RESHAPE_KEEP_MEASURES = f"""
SELECT file_id, row_no, cell_no,
    {", ".join(f"c{position} AS {field.cell}" for position, field in enumerate(LINE_FIELDS, 1))},
    header[cell_no + 1] AS month_label, {_CELLS}[cell_no + 1] AS plan_amount, {_OWN_MEASURES}
FROM (SELECT *, unnest({list(MONTH_POSITIONS)}) AS cell_no FROM plan_sheet WHERE row_no > 3)
LEFT JOIN (SELECT file_id, {_CELLS} AS header FROM plan_sheet WHERE row_no = 3) USING (file_id)"""

PLAN_MASTER_EXPORT = f"""
SELECT * REPLACE (coalesce({number("plan_amount")}, 0) AS plan_amount, {_format_measures("NULL::DOUBLE AS @")})
FROM ({PLAN_RESHAPE_KEEP_MEASURES})"""


def _derived_measures(amount: str) -> str:
    return f"""{amount} * 0.1 AS target_reduction,
        {amount} * 0.05 / 100 AS ratio_plan_mc, {amount} * 0.03 / 100 AS ratio_result_mc,
        {amount} * 0.02 / 100 AS ratio_plan_assy, {amount} * 0.01 / 100 AS ratio_result_assy"""


PLAN_RESHAPE = f"SELECT * REPLACE ({_derived_measures('plan_amount')}) FROM ({PLAN_MASTER_EXPORT}) WHERE month_label <> ''"

PLAN_MONTH_REPUBLISH = f"""
SELECT * FROM expense WHERE plan_month IS DISTINCT FROM DATE '2025-07-01'
UNION ALL
SELECT * REPLACE ({_derived_measures("if(NOT isnan(plan_amount), plan_amount, 0)")})
FROM expense WHERE plan_month = DATE '2025-07-01'"""

PLAN_TEXT_CLEAN = f"SELECT file_id, row_no, {_clean_columns('string')} FROM plan_long"

PLAN_DECIMAL_CLEAN = (
    f"SELECT file_id, row_no, {_clean_columns('double')} FROM plan_long"
)

PLAN_ITEM_NUMBER_CLEAN = f"""
SELECT raw_text, {integer("raw_text")} AS item_no, row_count
FROM (SELECT item_no AS raw_text, count(*) AS row_count FROM plan_long GROUP BY 1)"""

PLAN_MONTH_CLEAN = f"""
SELECT month_label, {month("month_label")} AS plan_month, row_count
FROM (SELECT month_label, count(*) AS row_count FROM (FROM plan_long UNION ALL FROM month_sheet) GROUP BY 1)"""

PLAN_CLEANING_LOSSES = " UNION ALL ".join(f"""
SELECT file_id, '{field.cell}' AS column_name, count({text(field.cell)}) AS filled_cells,
    count({text(field.cell)}) FILTER ({_clean_field(field)} IS NULL) AS nulled_cells,
    count(*) FILTER (length({text(field.cell)}) > {field.cut_to or "NULL"}) AS cut_cells
FROM plan_long GROUP BY 1""" for field in PLAN_FIELDS)

PLAN_MONTH_TOTALS = f"""
SELECT month_label, any_value({month("month_label")}) AS plan_month, count(DISTINCT file_id) AS file_count,
    count(*) AS row_count, {total(round_to_cents("plan_amount"))} AS plan_total
FROM ({PLAN_RESHAPE}) GROUP BY 1"""

PLAN_MONTH_WORKBOOKS = (
    f"SELECT month_label, row_count, plan_total FROM ({PLAN_MONTH_TOTALS})"
)

PLAN_SUBTOTAL_CHECK = f"""
WITH halves AS (
    SELECT file_id, row_no, unnest([1, 2]) AS half_no, unnest([c17, c24]) AS subtotal,
        unnest([[c11, c12, c13, c14, c15, c16], [c18, c19, c20, c21, c22, c23]]) AS cells
    FROM plan_sheet WHERE row_no > 3),
parsed AS (SELECT *, [{round_to_cents(number("cell"))} FOR cell IN cells] AS amounts FROM halves)
SELECT file_id, row_no, half_no, {round_to_cents(number("subtotal"))} AS stated, coalesce(list_sum(amounts), 0) AS computed,
    stated - computed AS difference, (list_count(cells) - list_count(amounts))::INT AS unreadable_cells
FROM parsed WHERE difference <> 0"""

COLUMN_MAPPING_REPORT = f"""
SELECT *, bool_or(mapped) OVER (PARTITION BY file_id, target_table) AS file_loadable FROM (
    SELECT file_id, target_table, header_label, target_column,
        list_position(header_labels, header_label) AS header_position, ordinal_no IS NOT NULL AS in_target,
        in_target AND header_position IS NOT NULL AS mapped
    FROM (
        SELECT *, unnest([{", ".join(map(_label_literal, PLAN_FIELDS))}]) AS header_label,
            unnest({list(EXPENSE_COLUMNS)}) AS target_column
        FROM (SELECT *, unnest(['expense', 'expense_legacy']) AS target_table FROM source_files)
        WHERE file_kind = 'long')
    LEFT JOIN target_columns USING (target_table, target_column))"""

REQUIRED_COLUMNS_CHECK = f"""
SELECT file_id, len(missing)::INT AS missing_count, coalesce(array_to_string(missing, '|'), '') AS missing_labels,
    len(missing) = 0 AS passed
FROM (
    SELECT file_id, [wanted FOR wanted IN ['Month', 'Department Code', 'Account Code',
        {", ".join(map(_label_literal, MEASURE_FIELDS))}] IF list_position(header_labels, wanted) IS NULL] AS missing
    FROM source_files WHERE file_kind = 'month')"""


def _target_column_lookup(value: str, field: PlanField) -> str:
    return f"(SELECT {value} FROM target_columns WHERE target_table = 'expense' AND target_column = '{field.column}')"


def _is_loadable(field: PlanField) -> str:
    return f"(list_contains(header_labels, {_label_literal(field)}) AND {_target_column_lookup('true', field)})"


_TOO_LONG = " OR ".join(
    f"length({field.column}) > {_target_column_lookup('max_length', field)}"
    for field in PLAN_FIELDS
    if field.data_type == "string"
)
_JUDGED = f"""
SELECT *, coalesce(isinf(plan_amount) OR {_INFINITE_MEASURE} OR {_TOO_LONG}, false) AS rejected FROM (
    SELECT file_id, row_no,
        {", ".join(f"if({_is_loadable(field)}, {_clean_field(field)}, NULL) AS {field.column}" for field in PLAN_FIELDS)}
    FROM plan_long JOIN source_files USING (file_id) WHERE {" OR ".join(map(_is_loadable, PLAN_FIELDS))})"""
_REFRESHED = """(SELECT count(*) FILTER (NOT rejected) >= greatest(count(*) FILTER (rejected), 1) FROM judged)"""

EXPENSE_FULL_REFRESH = f"""
WITH judged AS ({_JUDGED})
SELECT {_COLUMNS} FROM judged WHERE NOT rejected AND {_REFRESHED}
UNION ALL SELECT * FROM expense WHERE NOT {_REFRESHED}"""

EXPENSE_REFRESH_SUMMARY = f"""
WITH judged AS ({_JUDGED})
SELECT *, if(refreshed, accepted_rows, rows_before) AS rows_after FROM (
    SELECT (SELECT count(*) FROM plan_long) - count(*) AS skipped_rows, count(*) AS processed_rows,
        count(*) FILTER (NOT rejected) AS accepted_rows, count(*) FILTER (rejected) AS rejected_rows,
        if(processed_rows = 0, 0, 100 * accepted_rows / processed_rows) AS success_rate,
        {_REFRESHED} AS refreshed, (SELECT count(*) FROM expense) AS rows_before
    FROM judged)"""

EXPENSE_QUALITY_GATE = f"""
WITH batches AS (
    SELECT file_id, batch_no, count(*) AS batch_rows, count(*) FILTER (rejected) AS rejects
    FROM (SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY row_no) + 999) // 1000 AS batch_no
        FROM ({_JUDGED}))
    GROUP BY ALL)
SELECT file_id, sum(batch_rows)::BIGINT AS row_count, sum(rejects)::BIGINT AS rejected_rows,
    rejected_rows / row_count AS reject_ratio, max(rejects) AS worst_batch_rejects,
    min(batch_no) FILTER (rejects > 10) AS first_bad_batch, reject_ratio <= 0.5 AND max(rejects) <= 10 AS passed
FROM batches GROUP BY file_id"""

EXPENSE_REFRESH_PREVIEW = f"""
SELECT {_KEY}, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    old_rows, new_rows, old_plan, new_plan, new_plan - old_plan AS plan_change
FROM (
    SELECT {_KEY}, count(old_amount) AS old_rows, count(new_amount) AS new_rows,
        {total("old_amount")} AS old_plan, {total("new_amount")} AS new_plan
    FROM (
        SELECT {_KEY}, coalesce({round_to_cents("plan_amount")}, 0) AS old_amount FROM expense UNION ALL BY NAME
        SELECT {_KEY}, coalesce({round_to_cents("plan_amount")}, 0) AS new_amount FROM ({_JUDGED}) WHERE NOT rejected)
    GROUP BY ALL)
WHERE old_rows <> new_rows OR old_plan <> new_plan"""


def _valid_rows(rows: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (account_code), {month("month_label")} AS plan_month,
            {text("department_code", 20)} AS cost_center_code, {text("source.account_code", 20)} AS account_code,
            [{strip("department_code")}, {strip("source.account_code")}] AS full_codes
        FROM ({rows}) AS source)
    WHERE plan_month IS NOT NULL AND cost_center_code IS NOT NULL AND account_code IS NOT NULL
        AND NOT {_INFINITE_MEASURE}"""


def _latest_per_key(source_sql: str) -> str:
    newest_first = "file_id DESC, row_no DESC, cell_no DESC"
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {newest_first}) = 1"


def _upsert_sql(table: str, source_sql: str) -> str:
    return f"""
    WITH winners AS ({_latest_per_key(source_sql)})
    SELECT t.* REPLACE ({_format_measures("if(w.file_id IS NULL, t.@, w.@) AS @")}), w.file_id AS applied_file_id
    FROM {table} AS t LEFT JOIN winners AS w USING ({_KEY})
    UNION ALL BY NAME
    SELECT {_KEY}, {_format_measures("@")}, file_id AS applied_file_id FROM winners ANTI JOIN {table} USING ({_KEY})"""


_USABLE = _valid_rows(f"""
    SELECT * REPLACE ({_clean_columns("double")}), 0 AS cell_no FROM month_sheet
    WHERE file_id IN (SELECT file_id FROM ({REQUIRED_COLUMNS_CHECK}) WHERE passed)""")

EXPENSE_UPSERT_RESUME = _upsert_sql("expense", _USABLE)

EXPENSE_MONTH_UPSERT = f"SELECT {_COLUMNS} FROM ({EXPENSE_UPSERT_RESUME})"

BUDGET_CYCLE_RUN = f"""
WITH judged AS (
    SELECT *, coalesce(isinf(plan_amount) OR length(account_code) > 50, false) AS rejected
    FROM (SELECT {_clean_columns("string", "bigint", "date")}, plan_amount, {_format_measures("@")}
        FROM ({PLAN_MASTER_EXPORT}))),
loaded AS (SELECT {_COLUMNS} FROM judged WHERE NOT rejected)
SELECT {_COLUMNS} FROM ({_upsert_sql("loaded", _valid_rows(PLAN_RESHAPE))}) WHERE {_REFRESHED}"""

EXPENSE_UPSERT_COUNTS = f"""
WITH applied AS (
    SELECT file_id, row_no,
        held IS NULL AND row_number() OVER (PARTITION BY {_KEY} ORDER BY file_id, row_no) = 1 AS inserts
    FROM ({_USABLE}) LEFT JOIN (SELECT DISTINCT {_KEY}, true AS held FROM expense) USING ({_KEY}))
SELECT file_id, count(*) AS source_rows, count(*) - count(inserts) AS dropped_rows,
    count(*) FILTER (NOT inserts) AS update_count, count(*) FILTER (inserts) AS insert_count
FROM month_sheet LEFT JOIN applied USING (file_id, row_no) GROUP BY 1"""

EXPENSE_UPSERT_CHANGES = f"""
SELECT {_KEY}, measure_name, change_kind, old_value, new_value, count(*) AS table_rows, file_id, row_no FROM (
    SELECT {_KEY}, file_id, row_no, coalesce(kind, 'insert') AS change_kind, unnest({list(MEASURES)}) AS measure_name,
        unnest([{_format_measures("t.@")}]) AS old_value, unnest([{_format_measures("w.@")}]) AS new_value
    FROM ({_latest_per_key(_USABLE)}) AS w LEFT JOIN (SELECT *, 'update' AS kind FROM expense) AS t USING ({_KEY}))
WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL"""

MEASURE_VERSION_HISTORY = f"""
WITH per_file AS (
    SELECT *, [{_format_measures("@")}] AS measures FROM ({_USABLE})
    QUALIFY row_no = max(row_no) OVER (PARTITION BY {_KEY}, file_id)),
starts AS (
    SELECT * FROM per_file QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY {_KEY} ORDER BY file_id))
SELECT {_KEY}, (row_number() OVER files)::INT AS version_no, file_id, received_at AS valid_from,
    lead(received_at) OVER files AS valid_to, {_format_measures("@")}
FROM starts JOIN source_files USING (file_id) WINDOW files AS (PARTITION BY {_KEY} ORDER BY file_id)"""

UPSERT_KEY_AUDIT = f"""
SELECT s.*, count(*) FILTER (e.account_code = s.account_code) AS matched_rows,
    count(*) FILTER (e.account_code <> s.account_code) AS missed_rows
FROM (SELECT {_KEY}, count(*) AS source_rows, count(DISTINCT full_codes) AS code_variants
    FROM ({_USABLE}) GROUP BY ALL) AS s
LEFT JOIN expense AS e ON e.plan_month = s.plan_month AND e.cost_center_code = s.cost_center_code
    AND left(e.account_code, 20) = s.account_code
GROUP BY ALL HAVING code_variants > 1 OR matched_rows > 1 OR missed_rows > 0"""
