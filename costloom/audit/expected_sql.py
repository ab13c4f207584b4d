"""DuckDB reference SQL that defines the expected results of the audit queries in tests."""

from costloom.functions.expected_sql import total
from costloom.layouts import CREDIT, DEBIT
from costloom.ledger.expected_sql import ACCEPTED_LINES
from costloom.reports.expected_sql import BOOKED_LINES

LEDGER_ACTUALS_RECONCILIATION = f"""
SELECT posting_day, invoice_no, cost_center_code,
    CASE WHEN ledger_rows = 0 THEN 'only_actuals' WHEN actuals_rows = 0 THEN 'only_ledger'
        WHEN debit_gap = 0 AND credit_gap = 0 THEN 'count' ELSE 'amount' END AS finding,
    ledger_rows, actuals_rows, debit_gap, credit_gap
FROM (
    SELECT posting_date::DATE AS posting_day, invoice_no, cost_center_code,
        count(*) FILTER (side = 1) AS ledger_rows, count(*) FILTER (side = -1) AS actuals_rows,
        {total(f"side * {DEBIT}")} AS debit_gap, {total(f"side * {CREDIT}")} AS credit_gap
    FROM (SELECT *, 1 AS side FROM ledger_lines UNION ALL BY NAME SELECT *, -1 AS side FROM actuals)
    WHERE last_day(posting_date) IN (SELECT last_day(posting_date) FROM actuals) GROUP BY ALL)
WHERE ledger_rows <> actuals_rows OR debit_gap <> 0 OR credit_gap <> 0"""

LEDGER_CUTOFF_CHECK = f"""
SELECT cost_center_code, booked_month, date_trunc('month', posting_date)::DATE AS dated_month,
    datediff('month', dated_month, booked_month)::INT AS months_late, count(*) AS line_count, sum(net) AS net_amount
FROM ({BOOKED_LINES}) WHERE months_late <> 0 GROUP BY ALL"""

MISSING_RECURRING_CHARGES = f"""
WITH charges AS (
    SELECT cost_center_code, account_code, supplier_code, booked_month, sum({DEBIT}) AS amount FROM ({BOOKED_LINES})
    WHERE {DEBIT} > 0 AND cost_center_code || account_code || supplier_code IS NOT NULL GROUP BY ALL)
SELECT cost_center_code, account_code, supplier_code, (booked_month + to_months(ahead))::DATE AS missing_month,
    list_sort(list(amount))[2] AS expected_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS ahead FROM charges)
WHERE missing_month <= (SELECT max(booked_month) FROM charges)
GROUP BY ALL HAVING count(*) = 3 AND min(ahead) = 1"""

DUPLICATE_INVOICE_CANDIDATES = f"""
WITH invoices AS (
    SELECT supplier_code, invoice_no, sum({DEBIT}) AS invoice_total, min(posting_date::DATE) AS posted
    FROM (SELECT DISTINCT * FROM ledger_lines)
    WHERE {DEBIT} > 0 AND posting_date IS NOT NULL AND supplier_code <> '' AND invoice_no <> '' GROUP BY ALL)
SELECT supplier_code, a.invoice_no AS invoice_a, b.invoice_no AS invoice_b, invoice_total,
    abs(a.posted - b.posted)::INT AS days_apart
FROM invoices AS a JOIN invoices AS b USING (supplier_code, invoice_total)
WHERE invoice_a < invoice_b AND days_apart <= 14"""


def _entries_sql(side: str) -> str:
    return f"""
    SELECT invoice_no, cost_center_code, account_code, {side}_accounted_amount AS amount,
        row_number() OVER (PARTITION BY invoice_no, cost_center_code, account_code, amount ORDER BY posting_date)
            AS match_no,
        posting_date AS {side}_date
    FROM ledger_lines
    WHERE amount > 0 AND posting_date IS NOT NULL AND invoice_no || cost_center_code || account_code IS NOT NULL"""


REVERSAL_MATCHING = f"""
SELECT *, (credit_date::DATE - debit_date::DATE)::INT AS days_open
FROM ({_entries_sql("credit")}) LEFT JOIN ({_entries_sql("debit")})
    USING (invoice_no, cost_center_code, account_code, amount, match_no)"""

AMOUNT_OUTLIERS = f"""
WITH debits AS (
    SELECT account_code, cost_center_code, invoice_no, posting_date, {DEBIT} FROM ledger_lines WHERE {DEBIT} > 0),
centred AS (
    SELECT * FROM debits JOIN (
        SELECT account_code, list_sort(list({DEBIT}))[(count(*) + 1) // 2] AS median_debit FROM debits GROUP BY 1)
    USING (account_code))
SELECT *, ({DEBIT} - median_debit)::DOUBLE / median_deviation::DOUBLE AS score
FROM centred JOIN (
    SELECT account_code,
        list_sort(list(abs({DEBIT} - median_debit)))[(count(*) + 1) // 2]::DECIMAL(18,2) AS median_deviation
    FROM centred GROUP BY 1) USING (account_code)
WHERE median_deviation > 0 AND {DEBIT} - median_debit > 20 * median_deviation::DECIMAL(30,2)"""

AUDIT_SAMPLE = f"""
SELECT *, (((cumulative_debit * 100)::HUGEINT + 25000000) // 50000000
    - (((cumulative_debit - {DEBIT}) * 100)::HUGEINT + 25000000) // 50000000)::BIGINT AS hits
FROM (
    SELECT file_id, row_no, invoice_no, {DEBIT}, sum({DEBIT}) OVER (ORDER BY file_id, row_no) AS cumulative_debit
    FROM ({ACCEPTED_LINES}) WHERE {DEBIT} > 0)
WHERE hits > 0"""
