"""Build the labelled customer table: profile, booking summary, placeholders and rule-based label."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from lapsewatch.functions.draws import random_choice, random_int, random_uniform
from lapsewatch.functions.rules import churn_conditions, churn_label
from lapsewatch.operators.columns import drop_columns, fill_zero
from lapsewatch.operators.customers import (
    deduplicate_customer_rows,
    join_features,
    rename_profile_columns,
)
from lapsewatch.operators.features import (
    SUMMARY_COLUMNS,
    compute_booking_recency,
    with_booking_summary,
)
from lapsewatch.policy import SEED
from lapsewatch.schema import KEY_COL, LABEL_COL, PROFILE_COLUMNS, require_columns

# Synthetic placeholders for data missing from customer profiles. Each column maps to its random
# generator and its range or choices. Upper bounds are exclusive.
PLACEHOLDER_COLUMN_SPECS = {
    "app_logins_per_month": (random_int, 1, 20),
    "browsing_history_depth": (random_int, 1, 10),
    "search_queries_performed": (random_int, 1, 50),
    "click_through_rate": (random_uniform, 0.01, 0.5),
    "referral_usage": (random_int, 0, 5),
    "social_media_engagement": (random_int, 0, 20),
    "time_spent_on_platform_min": (random_int, 5, 40),
    "last_feedback_score": (random_uniform, 1, 5),
    "negative_reviews_count": (random_int, 0, 10),
    "complaints_raised": (random_int, 0, 5),
    "issue_resolution_time": (random_uniform, 1, 10),
    "customer_support_contacts": (random_int, 0, 20),
    "booking_frequency_change": (random_uniform, -0.5, 0.5),
    "spend_change_rate": (random_uniform, -0.5, 0.5),
    "service_type_change": (
        random_choice,
        ("None", "Beauty", "Home Cleaning", "Repair"),
    ),
    "unsubscribed_notifications": (random_choice, (0, 1)),
    "downgrade_service_usage": (random_choice, (0, 1)),
}

_STORED_SIGNALS = (
    "booking_frequency_change",
    "spend_change_rate",
    "unsubscribed_notifications",
    "downgrade_service_usage",
)


def add_generated_columns(
    customers: DataFrame,
    column_specs: Mapping[str, tuple] = PLACEHOLDER_COLUMN_SPECS,
    seed: int = SEED,
) -> DataFrame:
    """Add an independent random column for each spec, deterministic per customer across runs."""
    key = col(KEY_COL)
    return customers.withColumns(
        {
            name: generator(key, name, *args, seed=seed)
            for name, (generator, *args) in column_specs.items()
        }
    )


def with_engagement_columns(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the placeholder columns and the yearly login count derived from them."""
    generated_df = add_generated_columns(customers, seed=seed)
    return generated_df.withColumn("total_app_logins", col("app_logins_per_month") * 12)


def label_customer_profiles(
    profiles: DataFrame, bookings: DataFrame, as_of: datetime, seed: int = SEED
) -> DataFrame:
    """Return one labelled row per customer in ``profiles``, passing through any extra columns.

    Computed numeric columns are zero-filled after labelling, so a customer with no bookings shows
    0 inactive days. Nulls in the profile columns are preserved.
    """
    profiles_df = drop_columns(
        rename_profile_columns(profiles), ["_id", *SUMMARY_COLUMNS]
    )
    require_columns(profiles_df, PROFILE_COLUMNS, "the customer sheet")
    extra_cols = [
        name
        for name in profiles_df.columns
        if name not in (KEY_COL, "seq", *PROFILE_COLUMNS)
    ]
    customers = deduplicate_customer_rows(
        profiles_df, [*PROFILE_COLUMNS, *extra_cols]
    ).drop("seq")
    labelled_df = (
        with_engagement_columns(with_booking_summary(customers, bookings, as_of), seed)
        .withColumn("inactive_days", col("days_since_last_booking"))
        .withColumn(LABEL_COL, churn_label())
    )
    return fill_zero(labelled_df, [*SUMMARY_COLUMNS, "inactive_days"])


def compute_rule_labels(
    customers: DataFrame, bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate each customer's churn conditions and label from booking recency and stored signals."""
    inactivity_df = compute_booking_recency(bookings, as_of).select(
        KEY_COL, col("days_since_last_booking").alias("inactive_days")
    )
    return join_features(
        deduplicate_customer_rows(customers, _STORED_SIGNALS), inactivity_df
    ).select(
        KEY_COL,
        "inactive_days",
        *(condition.alias(name) for name, condition in churn_conditions().items()),
        churn_label().alias("rule_label"),
    )


def compute_label_distribution(
    customers: DataFrame, label_col: str = LABEL_COL
) -> DataFrame:
    """Return each non-null label's count, share and rank. The windows process one row per class."""
    counts_df = (
        customers.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(count("*").alias("customer_count"))
    )
    frequency_window = Window.orderBy(desc("customer_count"), label_col)
    total_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "label_share": col("customer_count")
            / F.sum("customer_count").over(total_window),
            "frequency_rank": row_number().over(frequency_window),
        }
    )
