"""Match each posting to its most likely planned activity.

A posting's candidates are its budget's planned amounts for the same month, or for any month if nothing
is planned for that one. The match score is

    the highest inverse document frequency (IDF) of any word shared by posting and activity (0 if none)
    - AMOUNT_PENALTY times the absolute difference between the two log amounts.

Candidates are blocked by budget, word and month, and the nearest amount in a block scores highest. Sorting
each block by amount and checking a posting's two neighbours therefore finds the exact best match without
cross joining a budget's postings with its plan lines.
"""

from pyspark.sql import DataFrame

from costloom.functions.money import as_total, total
from costloom.functions.sql import to_named_columns
from costloom.functions.text import words
from costloom.layouts import BUDGET, PLAN_YEAR
from costloom.operators.joins import lookup_join
from costloom.operators.ordered import lead_non_null, lag_non_null, split_window
from costloom.reports.budget import BUDGET_KEY, prepare_ledger_rows, prepare_plan_rows
from costloom.session import checkpoint, materialize

AMOUNT_PENALTY = 0.25

_POSTING_TEXT_COLUMNS = ("invoice_no", "description", "line_description")
_WORD_KEY = (*BUDGET, "word")
_BLOCKING_KEY = (*_WORD_KEY, "block_month")
_LOG_AMOUNT = "ln(1 + abs(double(amount))) AS size"


def match_activities(
    expense: DataFrame, ledger: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Return the year's distinct postings with their best-matching `running_code`.

    Identical postings are counted in `line_count`. The match is null only if the budget has no plan line
    with a positive amount.
    """
    plan_words = checkpoint(_aggregate_plan_lines(expense, year)).selectExpr(
        "*", _explode_words("name")
    )
    distinct_postings = checkpoint(
        prepare_ledger_rows(
            ledger, year, **{column: column for column in _POSTING_TEXT_COLUMNS}
        )
        .groupBy(
            *BUDGET_KEY,
            *_POSTING_TEXT_COLUMNS,
            *to_named_columns(amount=as_total("spent")),
        )
        .agg(*to_named_columns(line_count="count(*)"))
    )
    # Checkpointed rows have a stable order, unlike shuffle output, so the IDs are the same on every read.
    postings = distinct_postings.selectExpr(
        "*", "monotonically_increasing_id() AS posting_id"
    )

    posting_blocks = checkpoint(
        _assign_posting_blocks(postings, _build_vocabulary(plan_words))
    )
    plan_blocks = _assign_plan_blocks(plan_words, posting_blocks)
    best_matches = _find_best_matches(
        posting_blocks.unionByName(plan_blocks, allowMissingColumns=True)
    )
    return postings.join(best_matches, "posting_id", "left").selectExpr(
        *BUDGET_KEY,
        *_POSTING_TEXT_COLUMNS,
        "amount AS net_amount",
        "line_count",
        "best.running_code",
        "best.planned_month",
        "nullif(best.word, '') AS shared_word",
        "best.match_score",
    )


def _explode_words(text_expr: str) -> str:
    """Return SQL that emits a row per distinct word, plus an empty word that acts as a catch-all join key."""
    return f"explode(array_union({words(text_expr)}, array(''))) AS word"


def _aggregate_plan_lines(expense: DataFrame, year: int) -> DataFrame:
    """Return one row per plan line, with up to twelve positive monthly amounts in `plans`."""
    return (
        prepare_plan_rows(
            expense.filter("running_code IS NOT NULL"),
            year,
            running_code="running_code",
            name="activity_name",
        )
        .groupBy(*BUDGET_KEY, "running_code")
        .agg(*to_named_columns(amount="sum(planned)", name="max(name)"))
        .filter("amount > 0")
        .groupBy(*BUDGET, "running_code")
        .agg(
            *to_named_columns(
                name="coalesce(max(name), '')",
                plans=f"collect_list(struct(running_code, budget_month, {_LOG_AMOUNT}))",
            )
        )
    )


def _build_vocabulary(plan_words: DataFrame) -> DataFrame:
    """Return each budget's words with their IDF (`rarity`) and a bitmask of the budget's planned months.

    Words that occur in all of a budget's plan lines are excluded, except for the empty word.
    """
    month_mask_expr = "aggregate(plans, 0, (bits, plan) -> bits | shiftleft(1, month(plan.budget_month)))"
    word_counts = plan_words.groupBy(*BUDGET, "word").agg(
        *to_named_columns(lines="count(*)")
    )
    plan_lines = plan_words.filter("word = ''")
    budget_stats = plan_lines.groupBy(*BUDGET).agg(
        *to_named_columns(all_lines="count(*)", month_bits=f"bit_or({month_mask_expr})")
    )
    return materialize(
        lookup_join(word_counts, budget_stats, BUDGET, "inner")
        .filter("word = '' OR lines < all_lines")
        .selectExpr(*BUDGET, "word", "ln(all_lines / lines) AS rarity", "month_bits")
    )


def _assign_posting_blocks(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign each posting to one block per vocabulary word it contains. A null `block_month` matches any month."""
    text_expr = "concat_ws(' ', description, line_description)"
    posting_words = postings.selectExpr("*", _LOG_AMOUNT).selectExpr(
        "*", _explode_words(text_expr)
    )
    return (
        lookup_join(posting_words, vocabulary, _WORD_KEY, "inner")
        .selectExpr(
            "*",
            "if(getbit(month_bits, month(budget_month)) = 1, budget_month, NULL) AS block_month",
        )
        .select(*_BLOCKING_KEY, "size", "rarity", "posting_id")
    )


def _assign_plan_blocks(plan_words: DataFrame, posting_blocks: DataFrame) -> DataFrame:
    """Assign each planned amount to its blocks, skipping blocks that contain no postings."""
    blocks_by_word = (
        posting_blocks.select(*_BLOCKING_KEY)
        .distinct()
        .groupBy(*_WORD_KEY)
        .agg(*to_named_columns(blocks="collect_list(struct(block_month))"))
    )
    return (
        lookup_join(plan_words, blocks_by_word, _WORD_KEY, "inner")
        .selectExpr("*", "inline(blocks)")
        .selectExpr("*", "explode(plans) AS plan")
        .filter("block_month IS NULL OR block_month = plan.budget_month")
        .select(*_BLOCKING_KEY, "plan.size", "plan")
    )


def _find_best_matches(block_rows: DataFrame) -> DataFrame:
    """Return each `posting_id` and its `best` match among the neighbouring planned amounts in all its blocks."""
    neighbours = split_window(
        block_rows,
        _BLOCKING_KEY,
        ["size", "posting_id", "plan"],
        below=lag_non_null("plan"),
        above=lead_non_null("plan"),
    )
    score_expr = f"rarity - {AMOUNT_PENALTY}D * abs(size - near.size)"
    match_expr = f"struct({score_expr} AS match_score, near.running_code, near.budget_month AS planned_month, word)"
    return (
        neighbours.filter("posting_id IS NOT NULL")
        .selectExpr("*", "explode(array(below, above)) AS near")
        .filter("near IS NOT NULL")
        .groupBy("posting_id")
        .agg(*to_named_columns(best=f"max({match_expr})"))
    )


def spending_per_plan_line(
    expense: DataFrame, matches: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Compare each plan line's annual plan with its matched spending. Unmatched postings have a null running_code."""
    plan = prepare_plan_rows(expense, year, running_code="running_code")
    spending = matches.selectExpr(
        *BUDGET, "running_code", "line_count", "net_amount * line_count AS spent"
    )
    return (
        plan.unionByName(spending, allowMissingColumns=True)
        .groupBy(*BUDGET, "running_code")
        .agg(
            *to_named_columns(
                planned=total("planned"),
                spent=total("spent"),
                line_count="coalesce(sum(line_count), 0)",
            )
        )
        .selectExpr("*", "planned - spent AS remaining")
    )
