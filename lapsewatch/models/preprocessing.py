"""Feature preprocessing: imputation, standardisation and ordinal encoding.

MLlib's built-in estimators give different results: its median is approximate, its scaler uses the
sample standard deviation and its indexer cannot encode unseen values as -1. The statistics are
therefore fitted here and passed to built-in transformers that only apply them, so a saved model
loads in any Spark application.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from lapsewatch.operators.columns import unpivot_features, split_by_type
from lapsewatch.operators.ordering import with_window_columns
from lapsewatch.operators.skew import look_up
from lapsewatch.operators.statistics import compute_exact_medians, compute_moments
from lapsewatch.schema import KEY_COL, MODEL_INPUTS, quoted
from lapsewatch.workspace import materialize, create_small_dataframe

_FILLED = "filled_"
_PLACE = "place_"
_PREPARED = "prepared_"
_STATISTICS_SCHEMA = (
    "feature string, kind string, output_no int, fill_number double, mean_value double, "
    "scale_value double, fill_text string, categories array<string>"
)


def _double_literal(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{value!r}' AS DOUBLE)"


def _string_literal(value: str | None) -> str:
    """Return a SQL string literal, hex-encoded so that no character needs escaping."""
    return (
        "CAST(NULL AS STRING)"
        if value is None
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


@dataclass(frozen=True)
class NumericFeatureStats:
    """Fitted statistics for a numeric feature. The mean and scale reflect the imputed values."""

    name: str
    fill: float | None = None
    mean: float | None = None
    scale: float | None = None

    def filled(self) -> str:
        """Return a SQL expression that imputes null and non-finite values with the median."""
        if self.fill is None:
            return _double_literal(None)
        value = f"CAST({quoted(self.name)} AS DOUBLE)"
        return f"IF(abs({value}) < {_double_literal(math.inf)}, {value}, {_double_literal(self.fill)})"

    def prepared(self) -> str:
        """Return a SQL expression that imputes and standardises the value."""
        return f"({self.filled()} - {_double_literal(self.mean)}) / {_double_literal(self.scale)}"


@dataclass(frozen=True)
class CategoricalFeatureStats:
    """Fitted statistics for a categorical feature. Categories are sorted by code point."""

    name: str
    fill: str | None = None
    categories: tuple[str, ...] | None = None

    def filled(self) -> str:
        """Return a SQL expression that imputes nulls with the mode."""
        if self.fill is None:
            return _string_literal(None)
        return f"coalesce({quoted(self.name)}, {_string_literal(self.fill)})"

    def indexer(self) -> StringIndexerModel:
        """Return a stage that maps the imputed value to its category index by hash lookup."""
        columns = _FILLED + self.name, _PLACE + self.name
        return StringIndexerModel.from_labels(list(self.categories), *columns, "keep")

    def prepared(self) -> str:
        """Return a SQL expression for the category index, or -1 for a value unseen in training."""
        if self.fill is None:
            return _double_literal(None)
        index_col = quoted(_PLACE + self.name)
        return f"IF({index_col} < {len(self.categories)}, {index_col}, -1D)"


def _compute_imputed_stats(moments: Row, median: float) -> NumericFeatureStats:
    """Pool the moments of the observed and imputed values, avoiding another pass over the data."""
    if moments.is_constant:
        return NumericFeatureStats(moments.feature, median, median, 1.0)
    observed_ratio = moments.value_count / moments.row_count
    offset = median - moments.mean
    variance = (
        observed_ratio * moments.variance
        + observed_ratio * (1 - observed_ratio) * offset * offset
    )
    mean = moments.mean + (1 - observed_ratio) * offset
    return NumericFeatureStats(
        moments.feature, median, mean, math.sqrt(variance) or 1.0
    )


def fit_numeric(train: DataFrame, columns: Sequence[str]) -> list[NumericFeatureStats]:
    """Compute each column's exact median, mean and population standard deviation in two passes."""
    if not columns:
        return []
    moments = compute_moments(train, columns).filter("value_count > 0").collect()
    bounds = {row.feature: row.median_bounds for row in moments}
    medians = {name: low for name, (low, high) in bounds.items() if low == high}
    unresolved_bounds = {name: bounds[name] for name in bounds if name not in medians}
    if unresolved_bounds:
        medians.update(compute_exact_medians(train, unresolved_bounds).collect())
    feature_stats = {
        row.feature: _compute_imputed_stats(row, medians[row.feature])
        for row in moments
    }
    return [feature_stats.get(name, NumericFeatureStats(name)) for name in columns]


def _count_categories(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_features(train, columns, "string")
        .dropna()
        .groupBy("feature", "value")
        .count()
    )


def fit_categorical(
    train: DataFrame, columns: Sequence[str]
) -> list[CategoricalFeatureStats]:
    """Compute each column's categories and mode, breaking ties by the smallest value.

    The category lists are stored in the model, which must be self-contained. Use
    ``ordinal_encode`` for columns whose cardinality is too high to store in a model.
    """
    if not columns:
        return []
    rows = _count_categories(train, columns).collect()
    feature_stats = []
    for name in columns:
        counts = {value: count for feature, value, count in rows if feature == name}
        categories = tuple(sorted(counts))
        most_frequent = max(categories, key=counts.get, default=None)
        feature_stats.append(
            CategoricalFeatureStats(name, most_frequent, categories or None)
        )
    return feature_stats


def _make_add_columns_transformer(
    expressions: Mapping[str, str], kept: str = "*"
) -> SQLTransformer:
    added_columns = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT {kept}, {added_columns} FROM __THIS__")


def _make_replace_columns_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    return _make_add_columns_transformer(
        expressions, kept=f"* EXCEPT ({', '.join(map(quoted, expressions))})"
    )


def fit_median_imputer(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a transformer that imputes missing numeric values with the training medians."""
    return _make_replace_columns_transformer(
        {stats.name: stats.filled() for stats in fit_numeric(train, columns)}
    )


def fit_standard_scaler(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a transformer that imputes and standardises numeric columns."""
    return _make_replace_columns_transformer(
        {stats.name: stats.prepared() for stats in fit_numeric(train, columns)}
    )


def fit_mode_imputer(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a transformer that imputes nulls in string columns with the training modes."""
    most_frequent = min_by("value", struct(-col("count"), "value"))
    modes = dict(
        _count_categories(train, columns)
        .groupBy("feature")
        .agg(most_frequent)
        .collect()
    )
    return _make_replace_columns_transformer(
        {
            name: CategoricalFeatureStats(name, modes.get(name)).filled()
            for name in columns
        }
    )


def ordinal_encode(
    train: DataFrame, df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Impute and ordinal-encode the string columns of a DataFrame with one row per customer.

    Each code is the value's index in the sorted training categories, or -1 for an unseen value.
    The codes are ranked and joined as a lookup table, so there is no limit on cardinality.
    """
    encoded_df = fit_mode_imputer(train, list(output_cols)).transform(df)
    for name, output_col in output_cols.items():
        categories_df = materialize(train.select(name).dropna().distinct())
        lookup_df = with_window_columns(categories_df, [], [col(name)]).selectExpr(
            name, f"position - 1 AS {output_col}"
        )
        category_index = when(
            col(name).isNotNull(), coalesce(output_col, lit(-1))
        ).cast("int")
        encoded_df = look_up(encoded_df, lookup_df, [name], KEY_COL, "left").withColumn(
            output_col, category_index
        )
    return encoded_df


@dataclass(frozen=True)
class Preprocessor:
    """Fitted statistics for all features. The vector excludes features with no training values."""

    numeric: Sequence[NumericFeatureStats]
    categorical: Sequence[CategoricalFeatureStats]

    @property
    def used_inputs(self) -> list[str]:
        """The input column names in feature vector order, numeric columns first."""
        return [
            stats.name
            for stats in (*self.numeric, *self.categorical)
            if stats.fill is not None
        ]

    def pipeline(self) -> PipelineModel:
        """Build a pipeline that adds each preprocessed column and the ``features`` vector."""
        expressions = {
            _PREPARED + stats.name: stats.prepared() for stats in self.numeric
        }
        expressions |= {
            _PREPARED + stats.name: stats.prepared() for stats in self.categorical
        }
        encodable = [stats for stats in self.categorical if stats.fill is not None]
        imputers = (
            [
                _make_add_columns_transformer(
                    {_FILLED + stats.name: stats.filled() for stats in encodable}
                )
            ]
            if encodable
            else []
        )
        indexers = [stats.indexer() for stats in encodable]
        input_cols = [_PREPARED + name for name in self.used_inputs]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return PipelineModel(
            [
                *imputers,
                *indexers,
                _make_add_columns_transformer(expressions),
                assembler,
            ]
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics as a DataFrame with one row per feature."""
        get_index = {name: index for index, name in enumerate(self.used_inputs)}.get
        rows = [
            (
                stats.name,
                "numeric",
                get_index(stats.name),
                stats.fill,
                stats.mean,
                stats.scale,
                None,
                None,
            )
            for stats in self.numeric
        ] + [
            (
                stats.name,
                "categorical",
                get_index(stats.name),
                None,
                None,
                None,
                stats.fill,
                stats.categories,
            )
            for stats in self.categorical
        ]
        return create_small_dataframe(spark, rows, _STATISTICS_SCHEMA)


def fit_preprocessor(
    train: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> Preprocessor:
    """Fit each feature according to its type. ``train`` is read three times, so materialize it."""
    numeric_cols, categorical_cols = split_by_type(train, columns)
    return Preprocessor(
        fit_numeric(train, numeric_cols), fit_categorical(train, categorical_cols)
    )


def get_input_columns(preprocessor: PipelineModel) -> list[str]:
    """Return a saved preprocessor's input columns in feature vector order."""
    return [
        name.removeprefix(_PREPARED) for name in preprocessor.stages[-1].getInputCols()
    ]


def build_preprocessed_matrix(
    preprocessor: PipelineModel, features_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the preprocessed values passed to classifiers, as one scalar column per feature."""
    select_exprs = [f"{quoted(_PREPARED + name)} AS {quoted(name)}" for name in columns]
    return preprocessor.transform(features_df).selectExpr(KEY_COL, *select_exprs)
