"""Thresholds and constants used by the business rules."""

SEED = 42

# A customer has churned after more than this many days of inactivity.
INACTIVITY_DAYS = 200
# An estimated change in spend or booking frequency below this also counts as churn.
SHARP_DROP_THRESHOLD = -0.5
# Customers who have paid more than this in total are high-value.
HIGH_VALUE_SPEND = 4000
# Minimum number of bookings required to compute a trend.
MIN_TREND_ROWS = 4
# A probability above this predicts churn.
CHURN_THRESHOLD = 0.5

HOLDOUT_FRACTION = 0.2
NUM_FOLDS = 5

# Valid booking statuses (matched exactly) and the count column for each adverse status.
KNOWN_STATUSES = ("Completed", "Cancelled", "Rescheduled", "No Show", "Pending")
STATUS_COLUMNS = {
    "Cancelled": "cancellation_count",
    "Rescheduled": "reschedule_count",
    "No Show": "no_show_count",
}
