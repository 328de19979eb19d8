"""Data loaders for the queries and SQL fragments shared by their DuckDB reference queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.classifiers import Forest, fit_model
from lapsewatch.models.store import save_model
from lapsewatch.operators.features import build_training_examples
from lapsewatch.schema import BOOKINGS_SCHEMA, CSV_LINES_SCHEMA, SCORE_HISTORY_SCHEMA
from lapsewatch.sources.replay import replay_as_stream
from lapsewatch.workspace import materialize, make_temp_path

# Fixed timestamp that all built-in queries use as the current time.
AS_OF = datetime(2024, 12, 31)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a table from the data directory as a stream."""
    schemas = {
        "bookings": BOOKINGS_SCHEMA,
        "booking_csv_lines": CSV_LINES_SCHEMA,
        "score_history": SCORE_HISTORY_SCHEMA,
    }
    return replay_as_stream(
        spark, get_table_path(data_dir, table_name), schemas[table_name], batches
    )


def read_customers_and_bookings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the labelled customer table and the bookings table."""
    return table(spark, data_dir, "churn_customers"), table(spark, data_dir, "bookings")


def read_profiles_and_bookings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the customer profiles table and the bookings table."""
    return table(spark, data_dir, "user_profiles"), table(spark, data_dir, "bookings")


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples: labelled customers with their 25 features."""
    return build_training_examples(*read_customers_and_bookings(spark, data_dir), AS_OF)


def load_materialized_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the result of ``load_examples`` for queries that read it more than once."""
    return materialize(load_examples(spark, data_dir))


def train_and_save_forest(spark: SparkSession, data_dir: str) -> str:
    """Train a random forest on all examples, save it and return the model directory."""
    model_dir = make_temp_path(spark, "forest-model")
    save_model(
        spark,
        fit_model(load_materialized_examples(spark, data_dir), Forest()),
        model_dir,
    )
    return model_dir


AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a date string as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'
                    THEN try_cast({column} AS TIMESTAMP) END"""


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of days between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::BIGINT"


def first_row_per_customer_sql(table_name: str) -> str:
    """Return SQL that deduplicates a table by non-null ``user_id``, keeping the lowest ``seq``."""
    return f"""(SELECT * FROM {table_name} WHERE user_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1)"""


CUSTOMERS_SQL = first_row_per_customer_sql("churn_customers")
PROFILES_SQL = first_row_per_customer_sql("user_profiles")

PARSED_BOOKINGS_SQL = f"""(
    SELECT * REPLACE ({parse_timestamp_sql("booking_date")} AS booking_date,
                      {parse_timestamp_sql("service_date")} AS service_date)
    FROM bookings)"""

TOTAL_PAID_SQL = (
    "(SELECT user_id, sum(final_payment) AS paid FROM bookings GROUP BY user_id)"
)

STATUS_COUNTS_SQL = """
    count(*) FILTER (booking_status = 'Cancelled') AS cancellation_count,
    count(*) FILTER (booking_status = 'Rescheduled') AS reschedule_count,
    count(*) FILTER (booking_status = 'No Show') AS no_show_count"""
