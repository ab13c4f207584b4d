"""Suggest a posting's account from its description, supplier and cost centre.

The model is naive Bayes. The prior is the account distribution of the posting's cost centre, and the
features are the description words and the supplier. The model grows with the number of suppliers and
cost centres, so it is trained by aggregation, stored as a table and applied with joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.sql import literal, to_named_columns
from costloom.functions.text import is_blank, strip, strip_to_null, words
from costloom.layouts import ROW_ID
from costloom.ledger.extracts import extract_data_rows
from costloom.operators.joins import lookup_join, salted_lookup_join
from costloom.session import checkpoint
from costloom.sources.store import Table, save_table
from costloom.sources.tables import read_table

CENTRES = "centres"

# Minimum lift and conditional probability for a feature to count as evidence for an account.
MIN_LIFT = 2
MIN_SHARE = 0.03

# Pseudocount added to each feature, distributed by the global prior, so that rare features carry little weight.
SMOOTHING_PSEUDOCOUNT = 10

# Weight of the global prior, allowing for postings outside a cost centre's usual accounts.
UNUSUAL_ACCOUNT_SHARE = 0.01

_CENTRE = f"{strip('cost_center_code')} AS centre"
_WORDS = words("concat_ws(' ', description, line_description)")
_EXPLODE_FEATURES = (
    f"explode(concat({_WORDS}, array('supplier ' || {strip('supplier_code')}))) AS clue"
)


def train(ledger: DataFrame, model: str) -> Table:
    """Compute feature weights per account and each cost centre's account `share`s, and save them at `model`."""
    labelled_lines = ledger.filter(f"NOT {is_blank('account_code')}").selectExpr(
        f"{strip('account_code')} AS account",
        _CENTRE,
        "description",
        "line_description",
        "supplier_code",
    )
    centre_account_counts = checkpoint(
        labelled_lines.groupBy("centre", "account").agg(
            *to_named_columns(lines="count(*)")
        )
    )
    centre_totals = centre_account_counts.groupBy("centre").agg(
        *to_named_columns(all_lines="sum(lines)")
    )
    centre_shares = lookup_join(
        centre_account_counts, centre_totals, ["centre"], "inner"
    ).selectExpr("centre", "account", "lines / all_lines AS share")
    n_postings = centre_account_counts.selectExpr("coalesce(sum(lines), 1)").collect()[
        0
    ][0]
    priors = centre_account_counts.groupBy("account").agg(
        *to_named_columns(prior=f"sum(lines) / {n_postings}")
    )
    most_frequent = priors.orderBy(
        ["prior", "account"], ascending=[False, True]
    ).first()

    transaction = Table(ledger.sparkSession, model).begin()
    transaction.replace(_compute_feature_weights(labelled_lines, priors))
    transaction.replace(centre_shares, CENTRES)
    return transaction.commit(commonest=most_frequent)


def _compute_feature_weights(labelled_lines: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each feature (`clue`), its count (`seen`) and its `evidence` for at most 1 / `MIN_SHARE` accounts.

    Each evidence entry holds the account, its global `prior`, and the log of the feature's lift as `weight`.
    """
    features = labelled_lines.selectExpr("account", _EXPLODE_FEATURES).filter(
        "clue IS NOT NULL"
    )
    joint_counts = checkpoint(
        features.groupBy("clue", "account").agg(*to_named_columns(together="count(*)"))
    )
    feature_counts = joint_counts.groupBy("clue").agg(
        *to_named_columns(seen="sum(together)")
    )
    smoothed_share = f"((together + {SMOOTHING_PSEUDOCOUNT} * prior) / (seen + {SMOOTHING_PSEUDOCOUNT}))"
    informative_filter = (
        f"WHERE {smoothed_share} >= greatest({MIN_LIFT} * prior, {MIN_SHARE})"
    )
    return (
        lookup_join(
            lookup_join(joint_counts, feature_counts, ["clue"], "inner"),
            priors,
            ["account"],
            "inner",
        )
        .groupBy("clue", "seen")
        .agg(
            *to_named_columns(
                evidence=f"collect_list(struct(account, prior, ln({smoothed_share} / prior) AS weight)) FILTER ({informative_filter})"
            )
        )
    )


def suggest_accounts(data_rows: DataFrame, model: Table) -> DataFrame:
    """Return each data row's stated account, suggested account and the suggestion's probability.

    Rows without an informative feature fall back to the most frequent account.
    """
    features = data_rows.selectExpr(*ROW_ID, _CENTRE, _EXPLODE_FEATURES).filter(
        "clue IS NOT NULL"
    )
    candidates = (
        salted_lookup_join(
            features, model.read(), ["clue"], "seen", "file_id, row_no", "inner"
        )
        .selectExpr(*ROW_ID, "centre", "inline(evidence)")
        .groupBy(*ROW_ID, "centre", "account")
        .agg(*to_named_columns(weight="sum(weight)", prior="max(prior)"))
    )
    smoothed_prior = f"({1 - UNUSUAL_ACCOUNT_SHARE}D * coalesce(share, 0) + {UNUSUAL_ACCOUNT_SHARE}D * prior)"
    unnormalized_posterior = f"{smoothed_prior} * exp(least(weight, 600))"
    predictions = (
        lookup_join(candidates, model.read(CENTRES), ["centre", "account"])
        .groupBy(*ROW_ID)
        .agg(
            *to_named_columns(
                account=f"min_by(account, struct(-rint(1e9 * (weight + ln({smoothed_prior}))), account))",
                confidence=f"max({unnormalized_posterior}) / (sum({unnormalized_posterior}) + greatest(1 - sum({smoothed_prior}), 0))",
            )
        )
    )
    most_frequent = model.marks["commonest"]
    fallback_account, fallback_prior = (
        (literal(most_frequent[0]), f"{most_frequent[1]!r}D")
        if most_frequent
        else ("NULL", "NULL")
    )
    return data_rows.join(predictions, list(ROW_ID), "left").selectExpr(
        *ROW_ID,
        f"{strip_to_null('account_code')} AS stated_account",
        f"coalesce(account, {fallback_account}) AS suggested_account",
        f"coalesce(confidence, {fallback_prior}) AS confidence",
    )


@dataclass(frozen=True)
class SuggestionResult:
    """Accuracy of the suggestions, measured on rows that have a stated account."""

    stated_rows: int
    agreeing_rows: int
    accuracy: float | None


def run_suggestions(
    spark: SparkSession, source: str, model: str, target: str
) -> SuggestionResult:
    """Train on the ledger in directory `source`, save the `model`, and write its extracts' suggestions to `target`."""
    ledger = read_table(spark, source, "ledger_lines")
    sheet = read_table(spark, source, "ledger_sheet")
    suggestions = save_table(
        suggest_accounts(extract_data_rows(sheet), train(ledger, model)), target
    )
    n_labelled, n_correct = suggestions.selectExpr(
        "count(stated_account)", "count_if(stated_account = suggested_account)"
    ).collect()[0]
    return SuggestionResult(
        n_labelled, n_correct, n_correct / n_labelled if n_labelled else None
    )
