"""Model tests covering holdout accuracy, recovery of synthetic patterns, and brute-force reference results."""

import math
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from costloom.catalog import discover_queries
from costloom.layouts import DEBIT
from costloom.ledger.extracts import extract_data_rows
from costloom.models import account_suggestion, anomalies, phasing
from costloom.models.activity_matching import AMOUNT_PENALTY, match_activities
from costloom.models.forecast import forecast, run_forecast
from costloom.reports.queries import budget_vs_actual
from costloom.sources.store import Table
from costloom.sources.tables import read_table
from tests.builders import (
    expense_row,
    extract_row,
    make_dataframe,
    ledger_line,
    read_rows,
)
from tests.comparison import assert_same_rows, collect_rows

QUERIES = discover_queries()


def test_suggestions_are_accurate_on_holdout_rows(spark, sample_folder, tmp_path):
    model_path = str(tmp_path / "model")
    result = account_suggestion.run_suggestions(
        spark, sample_folder, model_path, str(tmp_path / "suggestions")
    )
    assert result.accuracy > 0.85

    account_counts = Counter(
        (line["account_code"] or "").strip()
        for line in read_rows(sample_folder, "ledger_lines")
    )
    featureless_df = extract_data_rows(
        make_dataframe(
            spark,
            "ledger_sheet",
            [extract_row(1, 13, account_code=" ", account_name="Travel")],
        )
    )
    row = account_suggestion.suggest_accounts(
        featureless_df, Table(spark, model_path)
    ).first()
    assert (row.stated_account, row.suggested_account) == (
        None,
        account_counts.most_common(1)[0][0],
    )


def test_only_words_and_suppliers_are_used_as_features(spark, tmp_path):
    ledger_df = make_dataframe(
        spark,
        "ledger_lines",
        [ledger_line(description="Rent", supplier_code="S1"), ledger_line()],
    )
    model = account_suggestion.train(ledger_df, str(tmp_path))
    assert sorted(row.clue for row in model.read().collect()) == ["rent", "supplier S1"]


def test_no_suggestion_without_labels(spark, tmp_path):
    model = account_suggestion.train(
        make_dataframe(spark, "ledger_lines", [ledger_line(account_code=" ")]),
        str(tmp_path),
    )
    extract_df = extract_data_rows(
        make_dataframe(spark, "ledger_sheet", [extract_row(1, 13, account_code="A")])
    )
    assert collect_rows(account_suggestion.suggest_accounts(extract_df, model)) == [
        (1, 13, "A", None, None)
    ]


@pytest.mark.parametrize(
    ("name", "valid"),
    [
        ("account_code_suggestion", "confidence BETWEEN 0 AND 1"),
        ("posting_anomaly_scores", "anomaly_score BETWEEN 0 AND 99"),
    ],
)
def test_every_edge_case_row_is_scored_once(spark, odd_folder, name, valid):
    expected_df = extract_data_rows(
        read_table(spark, odd_folder, "ledger_sheet")
    ).selectExpr("file_id", "row_no", "true")
    scored_df = QUERIES[name](spark, odd_folder).selectExpr("file_id", "row_no", valid)
    assert_same_rows(collect_rows(scored_df), collect_rows(expected_df))


def test_injected_anomalies_score_higher_with_expected_reason(
    spark, sample_folder, tmp_path
):
    model = anomalies.train(
        read_table(spark, sample_folder, "ledger_lines"), str(tmp_path)
    )
    baseline_rows = [
        row
        for row in read_rows(sample_folder, "ledger_sheet")
        if row["row_no"] > 12 and row["c34"]
    ][::20]
    # Synthetic anomalies: an extreme amount, an unknown issuer, and a date years before its period.
    overrides_by_reason = {
        "amount_for_account": {"c23": "900000000"},
        "issuer_for_centre": {"c28": "STRANGER"},
        "delay_for_account": {"c2": "2019-01-02"},
    }
    variants = enumerate([{}, *overrides_by_reason.values()])
    rows = [
        row | overrides | {"file_id": n, "row_no": 13 + k}
        for n, overrides in variants
        for k, row in enumerate(baseline_rows)
    ]
    scored_pdf = anomalies.score(
        extract_data_rows(make_dataframe(spark, "ledger_sheet", rows)), model
    ).toPandas()
    baseline_scores = scored_pdf[scored_pdf.file_id == 0].anomaly_score.to_numpy()
    for file_id, reason in enumerate(overrides_by_reason, 1):
        injected_pdf = scored_pdf[scored_pdf.file_id == file_id]
        assert (
            injected_pdf.anomaly_score.to_numpy()[:, None] > baseline_scores
        ).mean() > 0.9
        assert (injected_pdf.main_reason == reason).mean() > 0.8


def test_unknown_codes_increase_anomaly_score(spark, sample_folder, tmp_path):
    model = anomalies.train(
        read_table(spark, sample_folder, "ledger_lines"), str(tmp_path)
    )
    suppliers = {
        line["supplier_code"] for line in read_rows(sample_folder, "ledger_lines")
    } - {None}
    baseline_rows = [
        row
        for row in read_rows(sample_folder, "ledger_sheet")
        if row["c34"] in suppliers
    ][::20]
    # Synthetic codes that do not appear in the training ledger.
    variants = enumerate(
        [{}, {"c34": "NEW"}, dict.fromkeys(("c8", "c16", "c28", "c34"), "NEW")]
    )
    rows = [
        row | codes | {"file_id": n, "row_no": 13 + k}
        for n, codes in variants
        for k, row in enumerate(baseline_rows)
    ]
    scored_pdf = anomalies.score(
        extract_data_rows(make_dataframe(spark, "ledger_sheet", rows)), model
    ).toPandas()
    scores = scored_pdf.pivot(index="row_no", columns="file_id", values="anomaly_score")
    assert (scores[1] > scores[0]).mean() > 0.95
    assert scores[2].min() > scores[0].quantile(0.99)


@pytest.mark.usefixtures("many_tasks")
def test_surprisal_of_known_unseen_and_missing_codes(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ledger = [ledger_line(supplier_code="S1")] * 3 + [ledger_line(account_code="A2")]
    model = anomalies.train(
        make_dataframe(spark, "ledger_lines", ledger), str(tmp_path)
    )
    entropy = math.log(4) - 3 * math.log(3) / 4
    expected = {
        ("S1", "A1"): (0, 0),
        (" S1 ", "A1"): (0, 0),
        ("S1", "A2"): (math.log(7), 0),
        ("S1", None): (math.log(7), 0),
        (None, "A2"): (0, 0),
        (None, "A1"): (math.log(3), 0),
        ("", "A2"): (math.log(3) - entropy, math.log(2)),
        ("S2", "A1"): (0, math.log(2)),
        ("S2", "A2"): (math.log(3) - entropy, math.log(2)),
        ("S2", "A3"): (math.log(9) - entropy, math.log(2)),
    }
    rows = [
        extract_row(1, 13 + n, supplier_code=codes[0], account_code=codes[1])
        for n, codes in enumerate(expected)
    ]
    scored_rows = sorted(
        anomalies.score(
            extract_data_rows(make_dataframe(spark, "ledger_sheet", rows)), model
        ).collect()
    )
    for row, surprisals in zip(scored_rows, expected.values(), strict=True):
        assert (row.account_for_supplier, row.new_supplier) == pytest.approx(
            surprisals, abs=1e-6
        )


def test_forecast_outperforms_both_baselines_on_holdout_quarter(
    spark, sample_folder, tmp_path
):
    errors = run_forecast(
        spark, str(Path(sample_folder).with_name("sf0.1")), str(tmp_path)
    )
    assert errors.forecast < 0.75 * min(errors.always_zero, errors.repeat_last)


def test_forecast_ignores_open_months(spark, odd_folder):
    ledger_df = read_table(spark, odd_folder, "ledger_lines")
    all_months_forecast = collect_rows(forecast(ledger_df).drop("actual_net"))
    closed_months_forecast = collect_rows(
        forecast(ledger_df.where("period_sort < '202510'")).drop("actual_net")
    )
    assert_same_rows(all_months_forecast, closed_months_forecast)
    assert all(math.isfinite(row[3]) for row in all_months_forecast)


def test_forecast_is_zero_for_long_inactive_budget(spark):
    ledger_df = make_dataframe(
        spark,
        "ledger_lines",
        [ledger_line("200101"), ledger_line("202511", account_code="new")],
    )
    expected = [("D1", "A1", date(2025, month, 1), 0, 0.0, 0) for month in (10, 11, 12)]
    assert sorted(collect_rows(forecast(ledger_df))) == expected


def test_forecast_matches_spend_level_of_budget_with_short_history(spark):
    old_lines = [
        ledger_line(f"{year}{month:02d}", 7, account_code="old")
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    recent_lines = [ledger_line(f"2025{month:02d}", 5000) for month in range(1, 10)]
    steady_lines = [
        ledger_line(line["period_sort"], 90_000, cost_center_code="D2")
        for line in old_lines + recent_lines
    ]
    forecast_df = forecast(
        make_dataframe(spark, "ledger_lines", old_lines + recent_lines + steady_lines)
    )
    predictions = [
        row.forecast_net
        for row in forecast_df.where(
            "cost_center_code = 'D1' AND account_code = 'A1'"
        ).collect()
    ]
    assert predictions == pytest.approx([5000] * 3, rel=0.05)


def test_forecast_uses_full_history(spark):
    periods = [
        f"{year}{month:02d}" for year in range(2021, 2026) for month in range(1, 13)
    ]

    def forecast_december(december_2021_spend: int) -> float:
        lines = [
            ledger_line(period, december_2021_spend if period == "202112" else 100)
            for period in periods
        ]
        return max(
            forecast(make_dataframe(spark, "ledger_lines", lines)).collect()
        ).forecast_net

    assert forecast_december(100) == pytest.approx(100)
    assert forecast_december(500) > 150


def test_clustering_reduces_sse_nearly_as_much_as_best_kmeans_restart(
    spark, sample_folder
):
    profiles_pdf = phasing.build_phasing_profiles(
        read_table(spark, sample_folder, "expense")
    ).toPandas()
    shares = profiles_pdf[list(phasing.SHARE_COLUMNS)].to_numpy()
    rng = np.random.default_rng(0)
    single_cluster_sse = best_sse = ((shares - shares.mean(axis=0)) ** 2).sum()
    for _ in range(200):
        centroids = rng.choice(shares, 6, replace=False)
        for _ in range(15):
            distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    shares[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        best_sse = min(best_sse, distances.min(axis=1).sum())
    actual_sse = (
        QUERIES["plan_phasing_clusters"](spark, sample_folder)
        .toPandas()
        .squared_distance.sum()
    )
    assert single_cluster_sse - actual_sse >= 0.9 * (single_cluster_sse - best_sse)


def test_clustering_recovers_synthetic_profiles_regardless_of_scale(spark):
    rng, rows = random.Random(1), []
    for i in range(120):
        peak_month, scale = i % 6 * 2 + 1, 10 ** rng.randint(0, 6)
        codes = {"cost_center_code": str(i), "account_code": str(peak_month)}
        rows += [
            expense_row(m, scale * (rng.random() + 9 * (m == peak_month)), **codes)
            for m in range(1, 13)
        ]
    clustered_df = phasing.assign_clusters(
        phasing.build_phasing_profiles(make_dataframe(spark, "expense", rows))
    )
    pairs = collect_rows(clustered_df.select("cluster_no", "account_code").distinct())
    assert sorted(cluster for cluster, _ in pairs) == list(range(6))


def test_cluster_distances_are_measured_from_centroid(spark, odd_folder):
    profiles_pdf = (
        phasing.build_phasing_profiles(read_table(spark, odd_folder, "expense"))
        .drop("annual_plan")
        .toPandas()
    )
    result_pdf = (
        QUERIES["plan_phasing_clusters"](spark, odd_folder)
        .toPandas()
        .merge(profiles_pdf)
    )
    shares = result_pdf[list(phasing.SHARE_COLUMNS)]
    assert len(result_pdf) == len(profiles_pdf)
    centroids = shares.groupby(result_pdf.cluster_no).transform("mean")
    assert np.allclose(
        ((shares - centroids) ** 2).sum(axis=1), result_pdf.squared_distance
    )


def test_identical_profiles_form_one_cluster(spark):
    expense_df = make_dataframe(
        spark, "expense", [expense_row(account_code=code) for code in "ab"]
    )
    assert collect_rows(
        phasing.assign_clusters(phasing.build_phasing_profiles(expense_df)).select(
            "cluster_no"
        )
    ) == [(0,), (0,)]


@pytest.mark.usefixtures("many_tasks")
def test_activity_matching_agrees_with_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["fee", "rent", "repair", "travel", "usage", "works"]
    activity_words = {
        f"R{n}": rng.sample(vocabulary[: 2 + n % 4], 2) for n in range(15)
    }
    plan = {
        (code, month): rng.randint(1, 5000)
        for code in activity_words
        for month in rng.sample(range(1, 9), 3)
    }
    expense = [
        expense_row(
            month,
            amount,
            running_code=code,
            activity_name=" ".join(activity_words[code]).title(),
        )
        for (code, month), amount in plan.items()
    ]
    ledger = [
        ledger_line(
            f"2025{n % 12 + 1:02d}",
            rng.randint(-50, 9000),
            description=" ".join(rng.sample(vocabulary, n % 3)),
        )
        for n in range(200)
    ]
    ledger += [ledger_line(account_code="unplanned")] * 2

    def score_match(row, code: str, month: int) -> float:
        shared_words = set(row.description.split()) & set(activity_words[code])
        min_doc_freq = min(
            (
                sum(word in words for words in activity_words.values())
                for word in shared_words
            ),
            default=len(activity_words),
        )
        idf = math.log(len(activity_words) / min_doc_freq)
        log_amount_diff = abs(
            math.log1p(abs(row.net_amount)) - math.log1p(plan[code, month])
        )
        return idf - AMOUNT_PENALTY * log_amount_diff

    matches = match_activities(
        make_dataframe(spark, "expense", expense),
        make_dataframe(spark, "ledger_lines", ledger),
    ).collect()
    assert sum(row.line_count * row.net_amount for row in matches) == sum(
        line[DEBIT] for line in ledger
    )
    for row in matches:
        if row.account_code == "unplanned":
            assert (row.line_count, row.running_code) == (2, None)
        else:
            candidates = [
                key for key in plan if key[1] == row.budget_month.month
            ] or list(plan)
            assert (row.running_code, row.planned_month.month) in candidates
            assert row.match_score == pytest.approx(
                max(score_match(row, *key) for key in candidates)
            )
            assert row.match_score == pytest.approx(
                score_match(row, row.running_code, row.planned_month.month)
            )


def test_plan_line_tracking_totals_match_budget_vs_actual(spark, odd_folder):
    def collect_totals(df):
        return collect_rows(
            df.groupBy("cost_center_code", "account_code").sum("planned", "spent")
        )

    tracking_df = QUERIES["plan_line_spend_tracking"](spark, odd_folder)
    assert_same_rows(
        collect_totals(tracking_df), collect_totals(budget_vs_actual(spark, odd_folder))
    )
