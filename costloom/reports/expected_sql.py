"""DuckDB reference queries that compute the expected report results for the tests."""

from costloom.functions.expected_sql import (
    NET,
    booked_month,
    round_to_cents,
    month,
    name,
    strip,
    text,
    total,
)
from costloom.layouts import CREDIT, DEBIT
from costloom.ledger.expected_sql import ACCEPTED_LINES, RESENT_FILE_DETECTION
from costloom.plans.expected_sql import PLAN_MASTER_EXPORT

_BUDGET = "cost_center_code, account_code"
_KEY = f"budget_month, {_BUDGET}"
_CODES = f"{text('cost_center_code', 20)} AS cost_center_code, {text('account_code')} AS account_code"
_USED = "year(budget_month) = 2025 AND cost_center_code IS NOT NULL AND account_code IS NOT NULL"

BOOKED_LINES = f"""
SELECT *, {booked_month("period_sort")} AS booked_month, {NET} AS net
FROM ledger_lines WHERE booked_month IS NOT NULL"""

_PLAN = f"""
SELECT * FROM (
    SELECT * REPLACE ({_CODES}), date_trunc('month', plan_month)::DATE AS budget_month,
        coalesce({round_to_cents("plan_amount")}, 0) AS amount
    FROM expense)
WHERE {_USED}"""

_SPENDING = f"""
SELECT * FROM (
    SELECT * REPLACE ({_CODES}), {booked_month("period_sort")} AS budget_month, {NET} AS amount FROM ledger_lines)
WHERE {_USED}"""

BUDGET_VS_ACTUAL = f"""
SELECT {_KEY}, coalesce(p.amount, 0) AS planned, coalesce(s.amount, 0) AS spent, spent - planned AS variance,
    CASE WHEN p.amount IS NULL THEN 'unbudgeted' WHEN s.amount IS NULL THEN 'unspent'
        WHEN variance > 0 THEN 'over' ELSE 'within' END AS budget_status
FROM (SELECT {_KEY}, sum(amount) AS amount FROM ({_PLAN}) GROUP BY ALL) AS p
FULL JOIN (SELECT {_KEY}, sum(amount) AS amount FROM ({_SPENDING}) GROUP BY ALL) AS s USING ({_KEY})"""

BUDGET_VS_ACTUAL_FROM_SHEETS = f"""
WITH master AS MATERIALIZED ({PLAN_MASTER_EXPORT}),
labels AS (SELECT month_label, max({month("month_label")}) AS plan_month FROM master GROUP BY 1),
expense AS (SELECT *, department_code AS cost_center_code FROM master JOIN labels USING (month_label)),
accepted AS MATERIALIZED ({ACCEPTED_LINES}),
deliveries AS MATERIALIZED ({RESENT_FILE_DETECTION}),
ledger_lines AS (SELECT * FROM accepted JOIN deliveries USING (file_id) WHERE NOT is_resent)
{BUDGET_VS_ACTUAL}"""

BUDGET_BURN_TO_DATE = f"""
WITH compared AS ({BUDGET_VS_ACTUAL}),
months AS (
    SELECT DISTINCT {_BUDGET}, make_date(2025, unnest(range(1, 13)), 1) AS budget_month FROM compared),
burned AS (
    SELECT {_BUDGET}, m.budget_month, {total("if(c.budget_month <= m.budget_month, planned, 0)")} AS planned_to_date,
        {total("if(c.budget_month <= m.budget_month, spent, 0)")} AS spent_to_date,
        sum(planned) - spent_to_date AS remaining
    FROM months AS m JOIN compared AS c USING ({_BUDGET}) GROUP BY 1, 2, 3)
SELECT *, min(budget_month) FILTER (remaining < 0) OVER (PARTITION BY {_BUDGET}) AS exhausted_month FROM burned"""

BUDGET_ROLLUP = f"""
SELECT {_BUDGET}, half_no, sum(planned) AS planned, sum(spent) AS spent, sum(variance) AS variance,
    {total("if(budget_status = 'unbudgeted', spent, 0)")} AS unbudgeted_spent,
    count(*) FILTER (budget_status = 'over') AS over_count
FROM (SELECT *, ((month(budget_month) + 5) // 6)::INT AS half_no FROM ({BUDGET_VS_ACTUAL}))
GROUP BY CUBE ({_BUDGET}, half_no) HAVING count(*) > 0"""

YEAR_END_OUTLOOK = f"""
SELECT {_BUDGET}, sum(planned) AS annual_plan, {total("if(month(budget_month) < 10, spent, 0)")} AS closed_spent,
    {total("if(month(budget_month) >= 10, planned, 0)")} AS open_plan,
    closed_spent + open_plan AS outlook, outlook - annual_plan AS outlook_gap,
    (sign(closed_spent) * ((abs(closed_spent * 100)::HUGEINT * 24 + 9) // 18))::DECIMAL(36,0) * 0.01 AS run_rate_outlook
FROM ({BUDGET_VS_ACTUAL}) GROUP BY {_BUDGET}"""

TOP_OVERSPENDS = f"""
WITH best AS (
    SELECT {_KEY}, supplier_code AS top_supplier, sum(amount) AS supplier_spent
    FROM ({_SPENDING}) WHERE supplier_code IS NOT NULL GROUP BY {_KEY}, supplier_code
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY supplier_spent DESC, supplier_code) = 1)
SELECT budget_month, cost_center_code,
    (row_number() OVER (PARTITION BY budget_month, cost_center_code ORDER BY variance DESC, account_code))::INT
        AS rank_no,
    account_code, variance, top_supplier, supplier_spent
FROM ({BUDGET_VS_ACTUAL}) LEFT JOIN best USING ({_KEY}) WHERE variance > 0 QUALIFY rank_no <= 3"""

REDUCTION_TARGET_ATTAINMENT = f"""
SELECT cost_center_code, budget_month, planned, spent, saving_target, planned - spent AS saving,
    if(saving_target > 0, saving::DOUBLE / saving_target::DOUBLE, NULL) AS attainment,
    if(saving_target > 0, saving >= saving_target, NULL) AS target_met
FROM (SELECT cost_center_code, budget_month, sum(planned) AS planned, sum(spent) AS spent
    FROM ({BUDGET_VS_ACTUAL}) GROUP BY ALL)
JOIN (SELECT cost_center_code, budget_month, {total(round_to_cents("target_reduction"))} AS saving_target
    FROM ({_PLAN}) GROUP BY ALL) USING (cost_center_code, budget_month)
WHERE budget_month >= DATE '2025-07-01'"""

ACTIVITY_SPEND_ALLOCATION = f"""
WITH shares AS (
    SELECT {_KEY}, running_code, plan_weight, spent, abs(spent * 100)::HUGEINT AS pennies,
        pennies * (plan_weight * 100)::HUGEINT AS claim,
        (sum(plan_weight) OVER (PARTITION BY {_KEY}) * 100)::HUGEINT AS whole
    FROM ({BUDGET_VS_ACTUAL}) LEFT JOIN (
        SELECT {_KEY}, running_code, sum(amount) AS plan_weight FROM ({_PLAN})
        WHERE running_code IS NOT NULL GROUP BY ALL HAVING plan_weight > 0) USING ({_KEY})
    WHERE spent <> 0),
ranked AS (
    SELECT *, pennies - sum(claim // whole) OVER (PARTITION BY {_KEY}) AS leftover,
        row_number() OVER (PARTITION BY {_KEY} ORDER BY claim % whole DESC, running_code) AS place
    FROM shares)
SELECT {_KEY}, running_code, coalesce(plan_weight, 0) AS plan_weight,
    coalesce((sign(spent) * (claim // whole + (place <= leftover)::INT))::DECIMAL(36,0) * 0.01, spent) AS allocated
FROM ranked"""

SERVICE_COST_REALLOCATION = f"""
WITH RECURSIVE flows AS (
    SELECT issuanee_dept AS centre, cost_center_code AS receiver, sum({DEBIT}) AS debit,
        debit::DOUBLE / sum(debit) OVER (PARTITION BY centre) AS portion
    FROM ledger_lines WHERE {DEBIT} > 0 AND centre IS NOT NULL AND receiver IS NOT NULL GROUP BY 1, 2),
centres AS (
    SELECT centre, {total("debit")} AS own_cost
    FROM (SELECT receiver AS centre, debit FROM flows UNION ALL SELECT centre, 0 FROM flows) GROUP BY 1),
held(step, centre, settled, amount) AS (
    SELECT 0, centre, false, own_cost::DOUBLE FROM centres
    UNION ALL
    SELECT step + 1, coalesce(receiver, centre), coalesce(receiver, centre) = centre, sum(amount * coalesce(portion, 1))
    FROM held LEFT JOIN flows USING (centre) WHERE step < 20 AND NOT settled GROUP BY 1, 2, 3)
SELECT centre AS cost_center_code, own_cost, sum(if(settled OR step = 20, amount, 0)) AS final_cost
FROM centres JOIN held USING (centre) GROUP BY ALL"""

PLAN_REPHASE_TO_TARGETS = f"""
WITH RECURSIVE cells AS (
    SELECT cost_center_code, date_trunc('month', plan_month)::DATE AS budget_month, sum(plan_amount) AS planned
    FROM expense
    WHERE cost_center_code IS NOT NULL AND year(plan_month) = 2025 AND plan_amount > 0 AND isfinite(plan_amount)
    GROUP BY ALL),
season AS (
    SELECT (booked_month + INTERVAL 1 YEAR)::DATE AS budget_month,
        sum({DEBIT})::DOUBLE / sum(sum({DEBIT})) OVER () AS portion
    FROM ({BOOKED_LINES}) WHERE year(booked_month) = 2024 AND {DEBIT} > 0 GROUP BY 1),
fitted AS (
    SELECT 0 AS step, cost_center_code, budget_month, planned, planned AS rephased,
        0.9 * sum(planned) OVER (PARTITION BY cost_center_code) AS centre_target,
        0.9 * sum(planned) OVER () * if(EXISTS (FROM season), coalesce(portion, 0), 1 / 12) AS month_target
    FROM cells LEFT JOIN season USING (budget_month)
    UNION ALL
    SELECT step + 1, cost_center_code, budget_month, planned,
        scaled * centre_target / sum(scaled) OVER (PARTITION BY cost_center_code), centre_target, month_target
    FROM (
        SELECT *, rephased * if(month_target = 0, 1, month_target / sum(rephased) OVER (PARTITION BY budget_month))
            AS scaled
        FROM fitted WHERE step < 20))
SELECT cost_center_code, budget_month, planned, rephased FROM fitted WHERE step = 20"""

RATIO_PLAN_VS_RESULT = """
SELECT cost_center_code, plan_month, process, count(*) AS pair_count, sum(wanted) AS plan_total,
    sum(reached) AS result_total, result_total / plan_total AS attainment,
    count(*) FILTER (reached < wanted) AS short_count
FROM (
    SELECT *, 'MC' AS process, ratio_plan_mc AS wanted, ratio_result_mc AS reached FROM expense
    UNION ALL SELECT *, 'ASSY', ratio_plan_assy, ratio_result_assy FROM expense)
WHERE isfinite(wanted) AND isfinite(reached) AND wanted > 0 AND cost_center_code IS NOT NULL AND plan_month IS NOT NULL
GROUP BY 1, 2, 3"""


def _pivot_months(first_month: int, last_month: int) -> str:
    return ", ".join(
        f"sum(amount) FILTER (month(plan_month) = {n}) AS m{n:02d}"
        for n in range(first_month, last_month + 1)
    )


EXPENSE_WIDE_REPORT = f"""
SELECT {_BUDGET}, running_code,
    {_pivot_months(1, 6)}, {total("if(month(plan_month) <= 6, amount, 0)")} AS first_half,
    {_pivot_months(7, 12)}, {total("if(month(plan_month) > 6, amount, 0)")} AS second_half, sum(amount) AS year_total
FROM (SELECT *, coalesce({round_to_cents("plan_amount")}, 0) AS amount FROM expense WHERE year(plan_month) = 2025)
GROUP BY ALL"""

ACCOUNT_RUNNING_BALANCE = f"""
WITH booked AS ({BOOKED_LINES}),
months AS (
    SELECT {_BUDGET},
        unnest(generate_series(min(booked_month), max(booked_month), INTERVAL 1 MONTH))::DATE AS booked_month
    FROM booked GROUP BY {_BUDGET}),
sums AS (
    SELECT {_BUDGET}, booked_month, count(net) AS line_count, {total(DEBIT)} AS debit, {total(CREDIT)} AS credit,
        sum(debit - credit) OVER (PARTITION BY {_BUDGET} ORDER BY booked_month) AS closing
    FROM (FROM booked UNION ALL BY NAME FROM months) GROUP BY 1, 2, 3)
SELECT {_BUDGET}, booked_month, line_count, closing - debit + credit AS opening, debit, credit, closing FROM sums"""

SPEND_YEAR_OVER_YEAR = f"""
WITH sums AS (
    SELECT cost_center_code, booked_month, sum(net) AS net_amount FROM ({BOOKED_LINES}) GROUP BY ALL)
SELECT s.*, max(e.net_amount) FILTER (datediff('month', e.booked_month, s.booked_month) = 12) AS prior_year_net,
    if(prior_year_net > 0, (s.net_amount - prior_year_net)::DOUBLE / prior_year_net::DOUBLE, NULL) AS growth,
    sum(e.net_amount) FILTER (datediff('month', e.booked_month, s.booked_month) BETWEEN 0 AND 11) AS trailing_net
FROM sums AS s JOIN sums AS e ON s.cost_center_code = e.cost_center_code GROUP BY 1, 2, 3"""

CROSS_DEPARTMENT_CHARGES = f"""
WITH used AS (
    SELECT {strip("issuanee_dept")} AS giver, {strip("cost_center_code")} AS taker, {NET} AS net,
        if({DEBIT} > 0, {DEBIT}, 0) AS debit
    FROM ledger_lines WHERE giver <> '' AND taker <> '')
SELECT giver AS issuanee_dept, taker AS cost_center_code, count(*) AS line_count, sum(net) AS net_amount,
    (SELECT {total("net")} FROM used WHERE giver = u.taker AND taker = u.giver) AS reverse_net,
    sum(debit)::DOUBLE / nullif((SELECT sum(debit) FROM used WHERE taker = u.taker), 0) AS debit_share
FROM used AS u WHERE giver <> taker GROUP BY giver, taker"""

_SUPPLIER_LINES = f"""
SELECT {strip("supplier_code")} AS code, {name("supplier_name")} AS spelled, {NET} AS net, invoice_no, cost_center_code
FROM ledger_lines WHERE code <> ''"""

SUPPLIER_SPEND_RANKING = f"""
SELECT *, row_number() OVER ranking AS rank_no,
    (sum(net_amount) OVER ranking)::DOUBLE / sum(net_amount) OVER () AS cumulative_share
FROM (
    SELECT code AS supplier_code, sum(net) AS net_amount, count(DISTINCT invoice_no) AS invoice_count,
        count(DISTINCT cost_center_code) AS cost_center_count
    FROM ({_SUPPLIER_LINES}) GROUP BY 1 HAVING net_amount > 0)
WINDOW ranking AS (ORDER BY net_amount DESC, supplier_code)"""

SUPPLIER_IDENTITY_GROUPS = f"""
WITH RECURSIVE spellings AS (SELECT code, spelled, sum(net) AS net FROM ({_SUPPLIER_LINES}) GROUP BY ALL),
links AS (
    SELECT DISTINCT a.code, b.code AS other
    FROM spellings AS a JOIN spellings AS b USING (spelled) WHERE spelled <> ''),
reach(supplier_code, code) AS (
    SELECT DISTINCT code, code FROM spellings UNION SELECT supplier_code, other FROM reach JOIN links USING (code))
SELECT supplier_code, min(code) AS group_code, count(DISTINCT code) AS group_size, sum(net) AS group_net
FROM reach JOIN spellings USING (code) GROUP BY 1"""

# DuckDB's levenshtein counts bytes, so remap non-ASCII name pairs to one byte per code point.
_ONE_BYTE_EACH = """array_to_string(list_distinct(split(name_a || name_b, '')), ''),
    array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')"""

SUPPLIER_NAME_NEAR_MATCHES = f"""
WITH spellings AS (
    SELECT DISTINCT {name("supplier_name")} AS spelled FROM ledger_lines WHERE length(spelled) >= 8),
pairs AS (
    SELECT a.spelled AS name_a, b.spelled AS name_b FROM spellings AS a JOIN spellings AS b
        ON a.spelled < b.spelled AND abs(length(a.spelled) - length(b.spelled)) <= 2)
SELECT name_a, name_b,
    if(strlen(name_a || name_b) = length(name_a || name_b), levenshtein(name_a, name_b),
        levenshtein(translate(name_a, {_ONE_BYTE_EACH}), translate(name_b, {_ONE_BYTE_EACH})))::INT AS edit_distance
FROM pairs WHERE edit_distance <= 2"""

EXACT_SUPPLIERS_TO_DATE = f"""
WITH seen AS (
    SELECT account_code, booked_month, supplier_code, count(*) AS n FROM ({BOOKED_LINES})
    WHERE supplier_code IS NOT NULL GROUP BY ALL),
months AS (SELECT account_code, booked_month, sum(n)::BIGINT AS line_count, count(*) AS in_month FROM seen GROUP BY ALL)
SELECT m.*, count(DISTINCT supplier_code) AS to_date
FROM months AS m JOIN seen AS s
    ON s.account_code = m.account_code AND s.booked_month BETWEEN date_trunc('year', m.booked_month) AND m.booked_month
GROUP BY ALL"""


def _code_occurrences(table: str, kind: str) -> str:
    return f"""SELECT '{kind}' AS code_kind, {text(f"{kind}_code")} AS code, {text(f"{kind}_name")} AS spelled,
        '{table}' AS origin FROM {table}"""


CODE_NAME_DIRECTORY = f"""
SELECT code_kind, code, first(spelled ORDER BY uses DESC, spelled) AS preferred_name,
    count(DISTINCT spelled) AS name_count, count(*) FILTER (origin = 'expense') AS plan_rows,
    count(*) FILTER (origin = 'ledger_lines') AS ledger_rows
FROM (
    SELECT *, count(spelled) OVER (PARTITION BY code_kind, code, spelled) AS uses FROM (
        {_code_occurrences("expense", "cost_center")} UNION ALL {_code_occurrences("expense", "account")}
        UNION ALL {_code_occurrences("ledger_lines", "cost_center")} UNION ALL {_code_occurrences("ledger_lines", "account")}
        UNION ALL {_code_occurrences("ledger_lines", "supplier")}))
WHERE code IS NOT NULL GROUP BY ALL"""
