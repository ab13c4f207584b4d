"""DuckDB reference queries for tests, giving each streaming job's expected output once all input is processed."""

from costloom.functions.expected_sql import booked_month, total
from costloom.layouts import CREDIT, DEBIT
from costloom.ledger.expected_sql import ACCEPTED_LINES, DATA_ROWS, JUDGED_ROWS
from costloom.plans.expected_sql import EXPENSE_MONTH_UPSERT, PLAN_RESHAPE
from costloom.reports.expected_sql import BUDGET_VS_ACTUAL

STREAM_LEDGER_APPEND = ACCEPTED_LINES

STREAM_PLAN_RESHAPE = PLAN_RESHAPE

STREAM_MONTH_UPSERT = EXPENSE_MONTH_UPSERT

STREAM_LEDGER_DEDUP = f"SELECT DISTINCT * EXCLUDE (file_id, row_no) FROM ({DATA_ROWS})"

STREAM_CONTROL_TOTALS = f"""
SELECT period_sort, count(*) AS line_count, {total(DEBIT)} AS debit, {total(CREDIT)} AS credit,
    debit - credit AS balance
FROM ({JUDGED_ROWS}) GROUP BY period_sort"""

STREAM_BUDGET_ALERTS = f"""
WITH ledger_lines AS ({ACCEPTED_LINES})
SELECT *, if(spent > annual_plan, 'exceeded', 'warning') AS alert_level
FROM (SELECT cost_center_code, account_code, sum(planned) AS annual_plan, sum(spent) AS spent
    FROM ({BUDGET_VS_ACTUAL}) GROUP BY ALL)
WHERE spent > 0 AND spent * 10 >= annual_plan * 9"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT received_at::DATE AS received_day, count(DISTINCT file_id) AS file_count, count(*) AS data_rows,
    count(*) FILTER (rejected) AS rejected_rows, count(*) - count(booked_month) AS bad_period_rows,
    count(*) FILTER (booked_month + INTERVAL 2 MONTH <= received_at) AS late_rows
FROM (SELECT *, {booked_month("period_sort")} AS booked_month FROM ({JUDGED_ROWS})) JOIN source_files USING (file_id)
GROUP BY 1"""
