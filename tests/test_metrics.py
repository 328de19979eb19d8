"""Check exact metrics against hand-computed values and approximations against brute force."""

import random
from datetime import timedelta

import pytest

from lapsewatch.operators import metrics
from lapsewatch.operators.customers import select_dated_bookings
from lapsewatch.queries import evaluation, preparation, reports
from lapsewatch.queries.data import load_examples, table
from lapsewatch.workspace import create_small_dataframe
from tests.helpers import collect_by_key, pairwise_auc


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, 0.9),
        (1, 0.7),
        (1, 0.5),
        (0, 0.7),
        (0, 0.6),
        (0, 0.3),
        (0, 0.2),
        (0, 0.1),
    ]
    return create_small_dataframe(spark, rows, "outcome int, probability double")


def test_confusion_matrix(scored):
    cells = {tuple(row) for row in metrics.compute_confusion_matrix(scored).collect()}
    assert cells == {(0, 0, 3), (0, 1, 2), (1, 0, 1), (1, 1, 2)}


def test_classification_report(scored):
    report_df = metrics.build_classification_report(scored)
    assert collect_by_key(report_df, *report_df.columns[1:], key="report_line") == {
        "0": pytest.approx((3 / 4, 3 / 5, 2 / 3, 5)),
        "1": pytest.approx((1 / 2, 2 / 3, 4 / 7, 3)),
        "accuracy": (None, None, 5 / 8, 8),
        "macro avg": pytest.approx((5 / 8, 19 / 30, 13 / 21, 8)),
        "weighted avg": pytest.approx((21 / 32, 5 / 8, 53 / 84, 8)),
    }


def test_roc_auc_gives_ties_half_credit(scored):
    assert tuple(metrics.compute_roc_auc(scored).first()) == (3, 5, 12.5 / 15)
    assert metrics.estimate_roc_auc(scored).first().approx_auc == pytest.approx(
        12.5 / 15, abs=0.003
    )


def test_exact_and_approx_auc_on_spread_clustered_and_tied_scores(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    samplers = {
        "spread": lambda outcome: rng.betavariate(1 + outcome, 2),
        "crowded": lambda outcome: 0.5 + rng.gauss(outcome, 1) * 1e-12,
        "tied": lambda outcome: rng.choice([0.0, 0.5, 0.5, 0.5 + outcome / 2]),
    }
    outcomes = [int(rng.random() < 0.1) for _ in range(3000)]
    scores_by_run = {
        name: [sampler(outcome) for outcome in outcomes]
        for name, sampler in samplers.items()
    }
    rows = [
        (name, *record)
        for name in scores_by_run
        for record in zip(scores_by_run[name], outcomes)
    ]
    scored_df = create_small_dataframe(
        spark, rows, "run string, probability double, outcome int"
    )
    expected = {
        name: pairwise_auc(scores_by_run[name], outcomes) for name in scores_by_run
    }
    assert collect_by_key(
        metrics.compute_roc_auc(scored_df, ["run"]), "auc", key="run"
    ) == pytest.approx(expected)
    estimated = collect_by_key(
        metrics.estimate_roc_auc(scored_df, ["run"]), "approx_auc", key="run"
    )
    assert estimated == pytest.approx(expected, abs=0.003)


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_is_close_to_exact_for_each_run(spark, data_dir):
    exact = {row[:4]: row.auc for row in evaluation.roc_auc(spark, data_dir).collect()}
    estimated = {
        row[:4]: row[4] for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.003)


def test_approx_active_customers_is_within_tolerance(spark, data_dir):
    bookings_pdf = select_dated_bookings(table(spark, data_dir, "bookings")).toPandas()
    days = bookings_pdf.booking_date.dt.normalize()
    estimates = reports.approx_active_customers(spark, data_dir).collect()
    assert sorted(row.booking_day for row in estimates) == sorted(set(days.dt.date))
    for day, row_count, customer_count in estimates:
        window_user_ids = bookings_pdf.user_id[
            days.between(str(day - timedelta(days=200)), str(day))
        ]
        assert row_count == len(window_user_ids)
        assert abs(customer_count - window_user_ids.nunique()) <= max(
            2, 0.05 * window_user_ids.nunique()
        )


def test_approx_medians_have_bounded_rank_error(spark, data_dir):
    examples_pdf = load_examples(spark, data_dir).toPandas()
    estimates = preparation.approx_feature_medians(spark, data_dir).collect()
    assert len(estimates) == 23
    for feature, count, median in estimates:
        values = examples_pdf[feature].dropna()
        assert count == len(values) and (median is None) == (count == 0)
        if count:
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.501 * count + 1
            )
