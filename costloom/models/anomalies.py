"""Anomaly scoring of incoming postings against the historical ledger.

An aspect models one feature of a posting conditioned on a context feature, such as amount magnitude
given the account. A value's surprise is its negative log-probability in that context minus the context's
entropy, so an unseen value scores low in a high-entropy context and high in a low-entropy one. For an
unseen context, the value is scored against the overall distribution and the context gets a novelty score.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import is_period, month_index, period_start
from costloom.functions.money import NET
from costloom.functions.sql import to_select_exprs, join_expressions, to_named_columns
from costloom.functions.text import strip
from costloom.layouts import BUDGET, ROW_ID
from costloom.ledger.extracts import AMOUNT_COLUMNS, clean_columns, extract_data_rows
from costloom.operators.joins import lookup_join
from costloom.session import checkpoint, materialize, shuffle_partitions
from costloom.sources.store import Table
from costloom.sources.tables import read_table

CONTEXTS = "contexts"

_CODES = (*BUDGET, "supplier_code", "issuer")
_DAY = "CAST(posting_date AS date)"
_FEATURE_EXPRS = {
    **{code: strip(code) for code in _CODES},
    "amount_class": f"signum(double({NET})) * ceil(log2(1 + abs(double({NET}))))",
    "months_late": (
        f"if({is_period('period_sort')}, {month_index(period_start('period_sort'))} - {month_index(_DAY)}, NULL)"
    ),
    "weekday": f"weekday({_DAY})",
}

# Maps each aspect to its (context column, scored column).
ASPECT_COLUMNS = {
    "amount_for_account": ("account_code", "amount_class"),
    "account_for_supplier": ("supplier_code", "account_code"),
    "account_for_centre": ("cost_center_code", "account_code"),
    "issuer_for_centre": ("cost_center_code", "issuer"),
    "delay_for_account": ("account_code", "months_late"),
    "weekday_for_issuer": ("issuer", "weekday"),
}
# Maps each kind of unseen code to the aspect that uses that code as its context.
NOVELTY_ASPECTS = {
    "new_supplier": "account_for_supplier",
    "new_account": "amount_for_account",
    "new_centre": "account_for_centre",
}
_CONTEXT_KEY = ["aspect", "overall", "context"]


def _extract_features(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    return lines.selectExpr(
        *passthrough_columns,
        *(f"string({expr}) AS {name}" for name, expr in _FEATURE_EXPRS.items()),
    )


def _unpivot_aspects(postings: DataFrame) -> DataFrame:
    stack_args = join_expressions(
        f"{index}, {context}, {value}"
        for index, (context, value) in enumerate(ASPECT_COLUMNS.values())
    )
    return postings.selectExpr(
        f"stack({len(ASPECT_COLUMNS)}, {stack_args}) AS (aspect, context, value)"
    )


def train(ledger: DataFrame, model_path: str) -> Table:
    """Compute surprise scores for seen and unseen values, per context and overall, and save them to `model_path`."""
    observations = _unpivot_aspects(_extract_features(ledger))
    value_counts = checkpoint(
        observations.groupBy("aspect", "context", "value").agg(
            *to_named_columns(seen="count(*)")
        )
    )
    all_counts = value_counts.selectExpr("*", "false AS overall").unionByName(
        value_counts.groupBy("aspect", "value").agg(
            *to_named_columns(seen="sum(seen)", overall="true")
        ),
        allowMissingColumns=True,
    )
    entropy = "ln(sum(seen)) - sum(seen * ln(seen)) / sum(seen)"
    transaction = Table(ledger.sparkSession, model_path).begin()
    # Additive smoothing of 0.5: a value seen n times is 2n + 1 times as likely as an unseen one.
    context_aggs = to_named_columns(
        postings="sum(seen)", surprise_if_new=f"ln(2 * sum(seen) + 1) - ({entropy})"
    )
    contexts = transaction.replace(
        all_counts.groupBy(*_CONTEXT_KEY).agg(*context_aggs), CONTEXTS
    )
    transaction.replace(
        lookup_join(all_counts, contexts, _CONTEXT_KEY, "inner").selectExpr(
            *_CONTEXT_KEY,
            "value",
            "greatest(surprise_if_new - ln(2 * seen + 1), 0) AS surprise",
        )
    )
    # Estimate the probability of an unseen context as distinct contexts divided by total postings.
    per_aspect = contexts.groupBy("aspect").agg(
        *to_named_columns(
            value="max(surprise_if_new) FILTER (WHERE overall)",
            context="ln(max(postings) / (count(*) - 1))",
        )
    )
    unseen_scores = {name: [0.0, 0.0] for name in ASPECT_COLUMNS}
    unseen_scores |= {
        list(ASPECT_COLUMNS)[aspect]: [value, context]
        for aspect, value, context in per_aspect.collect()
    }
    return transaction.commit(new_value_and_context=unseen_scores)


def _score_observations(observations: DataFrame, model: Table) -> DataFrame:
    """Add `is_new` (the context is unseen) and `surprise`, which is null if both context and value are unseen."""
    known_contexts = (
        model.read(CONTEXTS)
        .filter("NOT overall")
        .select("aspect", "context", "surprise_if_new")
    )
    with_context = (
        lookup_join(observations, known_contexts, ["aspect", "context"])
        .withColumnRenamed("context", "stated")
        .selectExpr(
            "*",
            "surprise_if_new IS NULL AS overall",
            "if(overall, NULL, stated) AS context",
        )
    )
    return lookup_join(with_context, model.read(), [*_CONTEXT_KEY, "value"]).selectExpr(
        "aspect",
        "stated AS context",
        "value",
        "overall AS is_new",
        "coalesce(surprise, surprise_if_new) AS surprise",
    )


def _with_anomaly_scores(postings: DataFrame, model: Table) -> DataFrame:
    """Score each distinct observation once and add a column per aspect and novelty, keeping one row per posting."""
    scored = materialize(
        _score_observations(_unpivot_aspects(postings).distinct(), model)
    )
    # Account lookups are small and rarely need a shuffle. Join them last to keep their columns out of other shuffles.
    for name in sorted(
        ASPECT_COLUMNS, key=lambda name: ASPECT_COLUMNS[name][0] == "account_code"
    ):
        context, value = ASPECT_COLUMNS[name]
        new_value_score, new_context_score = model.marks["new_value_and_context"][name]
        columns = {
            context: "context",
            value: "value",
            name: f"coalesce(surprise, {new_value_score!r}D)",
        }
        columns |= {
            novelty: f"if(is_new, {new_context_score!r}D, 0)"
            for novelty, aspect in NOVELTY_ASPECTS.items()
            if aspect == name
        }
        lookup = scored.filter(
            f"aspect = {list(ASPECT_COLUMNS).index(name)}"
        ).selectExpr(*to_select_exprs(columns))
        postings = lookup_join(postings, lookup, [context, value])
    return postings


def score(df: DataFrame, model: Table) -> DataFrame:
    """Return each data row's aspect and novelty scores, its `anomaly_score`, and the top contributor as `main_reason`.

    The anomaly score is the L2 norm of the individual scores, so one large score outweighs several small ones.
    """
    lines = clean_columns(df, *_CODES, "period_sort", "posting_date", *AMOUNT_COLUMNS)
    score_exprs = {
        name: f"round(sum({name}), 6)" for name in (*ASPECT_COLUMNS, *NOVELTY_ASPECTS)
    }
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in score_exprs)
    # Repartition first: map-side aggregation would buffer all of a task's rows and combine almost none. The
    # partition count is fixed because the rows use several times more memory than their shuffle size suggests.
    return (
        _with_anomaly_scores(materialize(_extract_features(lines, *ROW_ID)), model)
        .repartition(shuffle_partitions(df.sparkSession), *ROW_ID)
        .groupBy(*ROW_ID)
        .agg(*to_named_columns(**score_exprs))
        .selectExpr(
            *ROW_ID,
            f"sqrt({' + '.join(f'{name} * {name}' for name in score_exprs)}) AS anomaly_score",
            f"CASE greatest({join_expressions(score_exprs)}) WHEN 0 THEN NULL {reason_cases} END AS main_reason",
            *score_exprs,
        )
    )


def score_extracts(spark: SparkSession, source: str, model_path: str) -> DataFrame:
    """Train on the ledger in folder `source`, save the model to `model_path`, and score the folder's extracts."""
    ledger = read_table(spark, source, "ledger_lines")
    sheet = read_table(spark, source, "ledger_sheet")
    return score(extract_data_rows(sheet), train(ledger, model_path))
