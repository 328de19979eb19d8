"""Queries over the score log: evaluation metrics per scoring run and latest score per customer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models import calibration
from lapsewatch.operators import metrics, scores
from lapsewatch.operators.scores import RUN_KEYS
from lapsewatch.plans.merges import merge_scores
from lapsewatch.plans.outcomes import refresh_outcomes
from lapsewatch.queries.data import (
    AS_OF,
    AS_OF_SQL,
    CUSTOMERS_SQL,
    PARSED_BOOKINGS_SQL,
    table,
)
from lapsewatch.sources.replay import split_into_batches
from lapsewatch.workspace import make_temp_path

# Filter NaN explicitly: DuckDB resolves range predicates from Parquet min/max stats, which omit it.
_VALID_SCORES_SQL = """(
    SELECT *, (probability > 0.5)::INT AS prediction FROM score_history
    WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
_LABELLED_SCORES_SQL = (
    f"(SELECT DISTINCT * FROM {_VALID_SCORES_SQL} WHERE outcome IN (0, 1))"
)

F1_SQL = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"

_CONFUSION_COUNTS_SQL = """
    count(*) FILTER (outcome = 1 AND prediction = 1) AS tp,
    count(*) FILTER (outcome = 0 AND prediction = 1) AS fp,
    count(*) FILTER (outcome = 1 AND prediction = 0) AS fn,
    count(*) FILTER (outcome = 0 AND prediction = 0) AS tn"""

RUN_CONFUSION_COUNTS_SQL = f"SELECT model_name, scored_at, {_CONFUSION_COUNTS_SQL} FROM {_LABELLED_SCORES_SQL} GROUP BY ALL"


def _ranking_metrics_sql(source_sql: str, group_cols: str) -> str:
    """Return SQL for confusion counts and ROC AUC (from the mean rank of positives) per group."""
    return f"""
        SELECT {group_cols}, {_CONFUSION_COUNTS_SQL},
               (avg(place) FILTER (outcome = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS place
              FROM {source_sql})
        GROUP BY {group_cols}"""


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "score_history")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.deduplicate_labelled_scores(_read_score_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's records by actual and predicted class."""
    return metrics.compute_confusion_matrix(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, scored_at, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted,
           unnest([tp, fp, fn, tn]) AS record_count
    FROM ({RUN_CONFUSION_COUNTS_SQL})"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.build_classification_report(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT model_name, scored_at, report_line,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
               {F1_SQL} AS f1_score, tp + fn AS support
        FROM (SELECT model_name, scored_at, '1' AS report_line, tp, fp, fn FROM ({RUN_CONFUSION_COUNTS_SQL})
              UNION ALL
              SELECT model_name, scored_at, '0', tn, fn, fp FROM ({RUN_CONFUSION_COUNTS_SQL})))
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, scored_at, 'macro avg', avg(precision_score), avg(recall_score),
           avg(f1_score), sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT model_name, scored_at, 'weighted avg', weighted_avg(precision_score, support),
           weighted_avg(recall_score, support), weighted_avg(f1_score, support),
           sum(support)::BIGINT
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT model_name, scored_at, 'accuracy', NULL, NULL, avg((prediction = outcome)::INT), count(*)
    FROM {_LABELLED_SCORES_SQL} GROUP BY ALL"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each run."""
    return metrics.compute_roc_auc(_read_labelled_scores(spark, data_dir), RUN_KEYS)


ROC_AUC_SQL = f"""
    SELECT model_name, scored_at, tp + fn AS positives, fp + tn AS negatives, auc
    FROM ({_ranking_metrics_sql(_LABELLED_SCORES_SQL, "model_name, scored_at")})"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.003, for logs too large to rank in full."""
    return metrics.estimate_roc_auc(_read_labelled_scores(spark, data_dir), RUN_KEYS)


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's positive-class F1 at the default and all other candidate thresholds."""
    return metrics.compute_f1_by_threshold(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


F1_CURVE_SQL = f"""
    WITH counted AS (
        SELECT DISTINCT model_name, scored_at, probability AS threshold,
               count(*) FILTER (outcome = 1) OVER above AS tp,
               count(*) FILTER (outcome = 0) OVER above AS fp,
               count(*) FILTER (outcome = 1) OVER (PARTITION BY model_name, scored_at) - tp AS fn
        FROM (SELECT model_name, scored_at, probability, outcome FROM {_LABELLED_SCORES_SQL}
              UNION ALL SELECT DISTINCT model_name, scored_at, 0.5, NULL FROM {_LABELLED_SCORES_SQL})
        WINDOW above AS (PARTITION BY model_name, scored_at ORDER BY probability
                         GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    SELECT *, row_number() OVER (PARTITION BY model_name, scored_at ORDER BY f1 DESC, threshold) = 1
                  AS is_best
    FROM (SELECT *, {F1_SQL} AS f1 FROM counted)"""


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains (share of churners captured) and lift by risk decile."""
    return metrics.compute_decile_gains(
        _read_labelled_scores(spark, data_dir), RUN_KEYS, tie_break="score_id"
    )


DECILE_GAINS_SQL = f"""
    SELECT *, sum(leavers) OVER (run ORDER BY decile) / nullif(sum(leavers) OVER run, 0)
                  AS captured_share,
           leavers / record_count * sum(record_count) OVER run / nullif(sum(leavers) OVER run, 0)
               AS lift
    FROM (SELECT model_name, scored_at, ((place - 1) * 10 // records + 1)::INT AS decile,
                 count(*) AS record_count, sum(outcome)::BIGINT AS leavers,
                 min(probability) AS min_probability
          FROM (SELECT *, count(*) OVER whole AS records,
                       row_number() OVER (whole ORDER BY probability DESC, score_id) AS place
                FROM {_LABELLED_SCORES_SQL} WINDOW whole AS (PARTITION BY model_name, scored_at))
          GROUP BY ALL)
    WINDOW run AS (PARTITION BY model_name, scored_at)"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed churn rates, by run and probability bin."""
    return metrics.compute_calibration(_read_labelled_scores(spark, data_dir), RUN_KEYS)


CALIBRATION_SQL = f"""
    SELECT model_name, scored_at, least(floor(probability * 10), 9)::INT AS band,
           count(*) AS record_count, avg(probability) AS mean_probability,
           avg(outcome) AS outcome_rate, avg((probability - outcome) ** 2) AS mean_squared_error
    FROM {_LABELLED_SCORES_SQL} GROUP BY ALL"""


def metrics_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 and ROC AUC by subscription status to find weak segments."""
    customers = table(spark, data_dir, "churn_customers")
    return scores.compute_metrics_by_segment(
        _read_score_log(spark, data_dir), customers, "subscription_status"
    )


_SEGMENTED_SCORES_SQL = f"""(
    SELECT settled.*, coalesce(subscription_status, '(none)') AS subscription_status
    FROM {_LABELLED_SCORES_SQL} AS settled LEFT JOIN {CUSTOMERS_SQL} USING (user_id))"""

SUBSCRIPTION_METRICS_SQL = f"""
    SELECT model_name, subscription_status, tp + fp + fn + tn AS record_count,
           tp + fn AS positives, {F1_SQL} AS f1, auc
    FROM ({_ranking_metrics_sql(_SEGMENTED_SCORES_SQL, "model_name, subscription_status")})"""


def compare_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted and stacked models on customers scored by both at the same time."""
    return scores.compare_models(_read_score_log(spark, data_dir), "boosted", "stacked")


_LATEST_SCORE_PER_RUN_SQL = f"""
    SELECT * FROM {_VALID_SCORES_SQL}
    QUALIFY row_number()
        OVER (PARTITION BY model_name, scored_at, user_id ORDER BY score_id DESC) = 1"""

MODEL_COMPARISON_SQL = f"""
    WITH kept AS ({_LATEST_SCORE_PER_RUN_SQL})
    SELECT scored_at, count(*) AS customer_count,
           count(*) FILTER (b.prediction <> s.prediction) AS disagreements,
           count(*) FILTER (b.prediction <> s.prediction AND b.prediction = b.outcome)
               AS boosted_right,
           count(*) FILTER (b.prediction <> s.prediction AND s.prediction = s.outcome)
               AS stacked_right,
           avg(abs(b.probability - s.probability)) AS mean_abs_difference
    FROM kept AS b JOIN kept AS s USING (scored_at, user_id)
    WHERE b.model_name = 'boosted' AND s.model_name = 'stacked'
    GROUP BY scored_at"""


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's population stability index (PSI) against the model's previous run."""
    return scores.compute_score_stability(_read_score_log(spark, data_dir))


STABILITY_INDEX_SQL = f"""
    WITH shares AS (
        SELECT model_name, scored_at, band, count(*) AS record_count,
               (count(*) FILTER (least(floor(probability * 10), 9) = band) + 0.5) / (count(*) + 5)
                   AS now
        FROM (SELECT *, unnest(range(10)) AS band FROM (SELECT DISTINCT * FROM {_VALID_SCORES_SQL}))
        GROUP BY model_name, scored_at, band)
    SELECT model_name, scored_at, previous_scored_at, record_count,
           sum((now - before) * ln(now / before)) AS stability_index
    FROM (SELECT *, lag(now) OVER runs AS before, lag(scored_at) OVER runs AS previous_scored_at
          FROM shares WINDOW runs AS (PARTITION BY model_name, band ORDER BY scored_at))
    GROUP BY ALL"""


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who are newly flagged, still flagged or cleared in each run."""
    return scores.compute_risk_migration(_read_score_log(spark, data_dir))


CHANGED_PREDICTIONS_SQL = f"""
    WITH kept AS ({_LATEST_SCORE_PER_RUN_SQL})
    SELECT now.model_name, now.scored_at, count(*) AS customer_count,
           count(*) - count(before.prediction) AS first_scored_count,
           count(*) FILTER (before.prediction = 0 AND now.prediction = 1) AS newly_flagged_count,
           count(*) FILTER (before.prediction = 1 AND now.prediction = 1) AS still_flagged_count,
           count(*) FILTER (before.prediction = 1 AND now.prediction = 0) AS cleared_count
    FROM kept AS now ASOF LEFT JOIN kept AS before
         ON now.model_name = before.model_name AND now.user_id = before.user_id
            AND now.scored_at > before.scored_at
    GROUP BY ALL"""


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log in batches into a table holding the latest score per customer."""
    batches = split_into_batches(_read_score_log(spark, data_dir), "score_id")
    return merge_scores(spark, batches, make_temp_path(spark, "current-scores"))


LATEST_SCORES_SQL = f"""
    SELECT user_id, score_id, model_name, scored_at, probability AS churn_probability,
           prediction AS churn_prediction
    FROM {_VALID_SCORES_SQL}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY scored_at DESC, score_id DESC) = 1"""


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores for the first ten customers, ordered by ID."""
    return scores.preview_scores(
        scores.get_latest_scores(_read_score_log(spark, data_dir))
    )


SCORE_PREVIEW_SQL = f"""
    SELECT user_id, (row_number() OVER (ORDER BY user_id))::INT AS preview_no, churn_probability,
           churn_prediction
    FROM ({LATEST_SCORES_SQL}) QUALIFY preview_no <= 10"""


def resolve_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each logged score's observed outcome, a quarter before ``AS_OF`` and again at it."""
    inputs = _read_score_log(spark, data_dir), table(spark, data_dir, "bookings")
    path = make_temp_path(spark, "score-outcomes")
    refresh_outcomes(*inputs, path, AS_OF - timedelta(days=91))
    return refresh_outcomes(*inputs, path, AS_OF)


SCORE_OUTCOMES_SQL = f"""
    SELECT score_id, user_id, model_name, scored_at,
           max(booking_date) FILTER (booking_date < scored_at) AS previous_booking_date,
           min(booking_date) FILTER (booking_date >= scored_at) AS next_booking_date,
           CASE WHEN next_booking_date < scored_at + INTERVAL 200 DAYS THEN 0
                WHEN scored_at + INTERVAL 200 DAYS <= {AS_OF_SQL} THEN 1 END AS went_idle
    FROM score_history
    LEFT JOIN (FROM {PARSED_BOOKINGS_SQL} WHERE booking_date < {AS_OF_SQL}) USING (user_id)
    GROUP BY score_id, user_id, model_name, scored_at"""


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's latest probabilities against observed churn rates."""
    return calibration.recalibrate_scores(_read_score_log(spark, data_dir))
