"""Queries that profile the model's features and preprocess them for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.rules import is_labelled
from lapsewatch.models import preprocessing, store
from lapsewatch.operators import statistics
from lapsewatch.operators.customers import (
    deduplicate_customer_rows,
    get_labelled_customers,
)
from lapsewatch.operators.features import compute_feature_table
from lapsewatch.operators.ordering import last_per_key
from lapsewatch.queries.data import (
    AS_OF,
    CUSTOMERS_SQL,
    read_customers_and_bookings,
    load_examples,
    load_materialized_examples,
    table,
)
from lapsewatch.queries.features import FEATURE_TABLE_SQL
from lapsewatch.queries.loading import LATEST_DOCUMENTS_SQL
from lapsewatch.schema import (
    CATEGORICAL_INPUTS,
    KEY_COL,
    LABEL_COL,
    NUMERIC_ATTRIBUTES,
    NUMERIC_INPUTS,
)
from lapsewatch.sources.documents import get_valid_documents
from lapsewatch.workspace import materialize, make_temp_path

_LABELLED_FEATURES_SQL = f"""(
    SELECT * FROM ({FEATURE_TABLE_SQL})
    JOIN (SELECT user_id, churn_label FROM {CUSTOMERS_SQL}) USING (user_id))"""


def _unpivot_sql(rows: str, names: Sequence[str], kind: str = "DOUBLE") -> str:
    """Build SQL that unpivots the named columns into one row per customer and feature."""
    is_valid_sql = "isfinite(raw)" if kind == "DOUBLE" else "true"
    return f"""(
        SELECT user_id, churn_label, (churn_label IN (0, 1)) IS TRUE AS trains, feature,
               if({is_valid_sql}, raw, NULL) AS value
        FROM (SELECT user_id, churn_label, unnest({list(names)}) AS feature,
                     unnest([{", ".join(f"{name}::{kind}" for name in names)}]) AS raw
              FROM {rows}))"""


def _preprocess_numeric_sql(rows: str, names: Sequence[str]) -> str:
    """Build SQL for imputed and standardized numeric values, with their training statistics."""
    return f"""(
        SELECT *, avg(filled) FILTER (trains) OVER input AS mean_value,
               if(count(DISTINCT filled) FILTER (trains) OVER input = 1, 1,
                  stddev_pop(filled) FILTER (trains) OVER input) AS scale_value,
               (filled - mean_value) / scale_value AS prepared
        FROM (SELECT *, median(value) FILTER (trains) OVER (PARTITION BY feature) AS fill_number,
                     if(fill_number IS NULL, NULL, coalesce(value, fill_number)) AS filled
              FROM {_unpivot_sql(rows, names)})
        WINDOW input AS (PARTITION BY feature))"""


def _preprocess_categorical_sql(rows: str) -> str:
    """Build SQL for imputed and ordinal-encoded categories, with their training statistics."""
    return f"""(
        WITH texts AS {_unpivot_sql(rows, CATEGORICAL_INPUTS, "VARCHAR")}
        SELECT *, if(fill_text IS NULL, NULL, coalesce(value, fill_text)) AS filled,
               if(filled IS NULL, NULL, coalesce(list_position(categories, filled), 0) - 1)
                   AS prepared
        FROM texts LEFT JOIN (
            SELECT feature, first(value ORDER BY uses DESC, value) AS fill_text,
                   list(value ORDER BY value) AS categories
            FROM (SELECT feature, value, count(*) AS uses FROM texts
                  WHERE trains AND value IS NOT NULL GROUP BY ALL)
            GROUP BY feature) USING (feature))"""


def _pivot_sql(source_sql: str, value_col: str, names: Sequence[str]) -> str:
    """Build SQL that pivots long-format feature values back to one row per customer."""
    columns = ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}" for name in names
    )
    return f"SELECT user_id, {columns} FROM {source_sql} GROUP BY user_id"


def _read_attributes(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return materialize(
        deduplicate_customer_rows(
            table(spark, data_dir, "churn_customers"), [LABEL_COL, *names]
        )
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric attributes with the labelled customers' exact medians."""
    customers = _read_attributes(spark, data_dir, NUMERIC_ATTRIBUTES)
    imputer = preprocessing.fit_median_imputer(
        customers.filter(is_labelled()), NUMERIC_ATTRIBUTES
    )
    return imputer.transform(customers).select(KEY_COL, *NUMERIC_ATTRIBUTES)


IMPUTED_ATTRIBUTES_SQL = _pivot_sql(
    _preprocess_numeric_sql(CUSTOMERS_SQL, NUMERIC_ATTRIBUTES),
    "filled",
    NUMERIC_ATTRIBUTES,
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric attributes with a scaler fitted on the labelled customers."""
    customers = _read_attributes(spark, data_dir, NUMERIC_ATTRIBUTES)
    scaler = preprocessing.fit_standard_scaler(
        customers.filter(is_labelled()), NUMERIC_ATTRIBUTES
    )
    return scaler.transform(customers).select(KEY_COL, *NUMERIC_ATTRIBUTES)


SCALED_ATTRIBUTES_SQL = _pivot_sql(
    _preprocess_numeric_sql(CUSTOMERS_SQL, NUMERIC_ATTRIBUTES),
    "prepared",
    NUMERIC_ATTRIBUTES,
)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical attributes with the mode and ordinal-encode them; unseen values get -1."""
    code_cols = {
        "preferred_time_slots": "time_slot_code",
        "subscription_status": "subscription_code",
    }
    customers = _read_attributes(spark, data_dir, list(code_cols))
    encoded = preprocessing.ordinal_encode(
        customers.filter(is_labelled()), customers, code_cols
    )
    return encoded.select(
        KEY_COL, *(name for col_pair in code_cols.items() for name in col_pair)
    )


ENCODED_CATEGORIES_SQL = f"""
    SELECT user_id, max(filled) FILTER (is_slot) AS preferred_time_slots,
           max(prepared) FILTER (is_slot) AS time_slot_code,
           max(filled) FILTER (NOT is_slot) AS subscription_status,
           max(prepared) FILTER (NOT is_slot) AS subscription_code
    FROM (SELECT *, feature = 'preferred_time_slots' AS is_slot
          FROM {_preprocess_categorical_sql(CUSTOMERS_SQL)})
    GROUP BY user_id"""


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the imputation values, scaling statistics and categories of all 25 features."""
    preprocessor = preprocessing.fit_preprocessor(
        load_materialized_examples(spark, data_dir)
    )
    store.save_preprocessor(spark, preprocessor, make_temp_path(spark, "preprocessor"))
    return preprocessor.statistics(spark)


_PREPROCESSED_VALUES_SQL = f"""(
    WITH features AS MATERIALIZED {_LABELLED_FEATURES_SQL}
    SELECT * EXCLUDE (value, filled) FROM {_preprocess_numeric_sql("features", NUMERIC_INPUTS)}
    UNION ALL BY NAME
    SELECT * EXCLUDE (value, filled) FROM {_preprocess_categorical_sql("features")})"""
_OUTPUT_ORDER = [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]

FEATURE_STATISTICS_SQL = f"""
    SELECT feature, if(feature IN {CATEGORICAL_INPUTS}, 'categorical', 'numeric') AS kind,
           if(is_used, count(*) FILTER (is_used)
                       OVER (ORDER BY list_position({_OUTPUT_ORDER}, feature)) - 1, NULL)::INT
               AS output_no,
           fill_number, mean_value, scale_value, fill_text, categories
    FROM (SELECT DISTINCT ON (feature) *, prepared IS NOT NULL AS is_used FROM {_PREPROCESSED_VALUES_SQL})
    RIGHT JOIN (SELECT unnest({_OUTPUT_ORDER}) AS feature) USING (feature)"""


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the preprocessor, and apply it to every customer with bookings."""
    customers, bookings = read_customers_and_bookings(spark, data_dir)
    features = materialize(
        compute_feature_table(customers, bookings, AS_OF, keep=[LABEL_COL])
    )
    preprocessor_path = make_temp_path(spark, "preprocessor")
    fitted = preprocessing.fit_preprocessor(features.filter(is_labelled()))
    store.save_preprocessor(spark, fitted, preprocessor_path)
    loaded = store.load_preprocessor(spark, preprocessor_path)
    return preprocessing.build_preprocessed_matrix(loaded, features, _OUTPUT_ORDER)


PREPROCESSED_FEATURES_SQL = _pivot_sql(
    _PREPROCESSED_VALUES_SQL, "prepared", _OUTPUT_ORDER
)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate all numeric feature medians in one pass, for when exact ones are too costly."""
    return statistics.compute_approx_medians(
        load_examples(spark, data_dir), NUMERIC_INPUTS
    )


def feature_label_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC to assess predictive power or label leakage."""
    return statistics.compute_univariate_auc(
        load_examples(spark, data_dir), NUMERIC_INPUTS
    )


UNIVARIATE_AUC_SQL = f"""
    SELECT feature, count(value) AS value_count,
           avg(value) FILTER (churn_label = 0) AS mean_stayed,
           avg(value) FILTER (churn_label = 1) AS mean_churned,
           (avg(place) FILTER (churn_label = 1 AND value IS NOT NULL)
                - (count(value) FILTER (churn_label = 1) + 1) / 2)
               / nullif(count(value) FILTER (churn_label = 0), 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
                    + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
          FROM {_unpivot_sql(_LABELLED_FEATURES_SQL, NUMERIC_INPUTS)} WHERE trains)
    RIGHT JOIN (SELECT unnest({list(NUMERIC_INPUTS)}) AS feature) USING (feature)
    GROUP BY feature"""


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric attribute drift between the training data and the latest documents."""
    baseline = get_labelled_customers(
        table(spark, data_dir, "churn_customers"), NUMERIC_ATTRIBUTES
    )
    incoming = get_valid_documents(
        table(spark, data_dir, "customer_documents"), NUMERIC_ATTRIBUTES
    )
    return statistics.compute_drift(
        baseline, last_per_key(incoming, [KEY_COL], "seq"), NUMERIC_ATTRIBUTES
    )


ATTRIBUTE_DRIFT_SQL = f"""
    WITH before AS (
        SELECT feature, avg((value IS NULL)::INT) AS old_missing_share, avg(value) AS old_mean,
               if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS old_scale
        FROM {_unpivot_sql(CUSTOMERS_SQL, NUMERIC_ATTRIBUTES)} WHERE trains GROUP BY feature
    ), arrived AS (
        SELECT feature, avg((value IS NULL)::INT) AS new_missing_share, avg(value) AS new_mean
        FROM {_unpivot_sql(f"({LATEST_DOCUMENTS_SQL})", NUMERIC_ATTRIBUTES)} GROUP BY feature)
    SELECT feature, old_missing_share, new_missing_share, old_mean, new_mean, old_scale,
           (new_mean - old_mean) / old_scale AS mean_shift
    FROM (SELECT unnest({list(NUMERIC_ATTRIBUTES)}) AS feature)
    LEFT JOIN before USING (feature) LEFT JOIN arrived USING (feature)"""
