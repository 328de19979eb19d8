"""Business rules for high-value customers, churn labels and predicted classes."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from lapsewatch.functions.numbers import flag, null_as_false
from lapsewatch.policy import (
    CHURN_THRESHOLD,
    HIGH_VALUE_SPEND,
    INACTIVITY_DAYS,
    SHARP_DROP_THRESHOLD,
)
from lapsewatch.schema import LABEL_COL


def high_value_flag(total_spend: Column, threshold: float = HIGH_VALUE_SPEND) -> Column:
    """Return 1 if total spend is strictly above the threshold, otherwise 0."""
    return flag(total_spend > threshold)


def churn_conditions(
    inactivity_days: int = INACTIVITY_DAYS, drop_threshold: float = SHARP_DROP_THRESHOLD
) -> dict[str, Column]:
    """Return the four churn conditions as non-null boolean columns, keyed by name."""
    unsubscribed = col("unsubscribed_notifications") == 1
    downgraded = col("downgrade_service_usage") == 1
    return {
        "by_inactivity": null_as_false(col("inactive_days") > inactivity_days),
        "by_frequency": null_as_false(col("booking_frequency_change") < drop_threshold),
        "by_spend": null_as_false(col("spend_change_rate") < drop_threshold),
        "by_disengagement": null_as_false(unsubscribed & downgraded),
    }


def churn_label(
    inactivity_days: int = INACTIVITY_DAYS, drop_threshold: float = SHARP_DROP_THRESHOLD
) -> Column:
    """Return 1 if the customer meets any churn condition, otherwise 0."""
    return reduce(or_, churn_conditions(inactivity_days, drop_threshold).values()).cast(
        "int"
    )


def is_labelled() -> Column:
    """Return whether the row has a valid label: 0 (retained) or 1 (churned)."""
    return col(LABEL_COL).isin(0, 1)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability is strictly above the churn threshold, otherwise 0."""
    return flag(probability > CHURN_THRESHOLD)


def segment_name(category: Column) -> Column:
    """Return the category's display name for reports, replacing null with ``(none)``."""
    return coalesce(category, lit("(none)"))
