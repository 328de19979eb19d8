"""Column selection, renaming and cleaning."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lapsewatch.schema import (
    KEY_COL,
    MODEL_INPUTS,
    SchemaError,
    get_feature_type,
    quoted,
    require_columns,
)

# The only source header whose normalized name is not simply its snake_case form.
_HEADER_OVERRIDES = {"Click-Through-Rate (CTR)": "click_through_rate"}


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def _require_unique_names(names: list[str]) -> list[str]:
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise SchemaError(f"several columns would be called {', '.join(duplicates)}")
    return names


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns case-sensitively, so names differing only in case are mapped separately."""
    return df.toDF(
        *_require_unique_names([mapping.get(name, name) for name in df.columns])
    )


def normalize_column_name(header: str) -> str:
    """Convert a source header to a lowercase identifier: ``User_ID`` becomes ``user_id``."""
    return _HEADER_OVERRIDES.get(header) or re.sub(r"\W+", "_", header.lower()).rstrip(
        "_"
    )


def normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Normalize a table's headers, naming empty ones by their column index.

    A labelled sheet contains both the manually maintained ``last_booking_date`` and the computed
    ``Last_Booking_Date``; the former becomes ``profile_last_booking_date`` to avoid a collision.
    """
    mapping = {name: normalize_column_name(name) for name in headers}
    if {"last_booking_date", "Last_Booking_Date"} <= mapping.keys():
        mapping["last_booking_date"] = "profile_last_booking_date"
    if {"feedback_score", "Feedback_Score"} <= mapping.keys():
        mapping["Feedback_Score"] = "copied_feedback_score"
    return _require_unique_names(
        [mapping[name] or f"_c{index}" for index, name in enumerate(headers)]
    )


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name."""
    return df.toDF(*normalize_column_names(df.columns))


def select_features(
    df: DataFrame, columns: Sequence[str] = MODEL_INPUTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the key, feature and ``keep`` columns in order, raising if any is missing."""
    require_columns(df, [KEY_COL, *columns, *keep], "the feature table")
    return df.select(KEY_COL, *columns, *keep)


def split_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split columns into numeric and categorical. Other types raise rather than being dropped."""
    require_columns(df, columns, "the feature table")
    feature_types = {
        name: get_feature_type(df.schema[name].dataType) for name in columns
    }
    unsupported_cols = [name for name in columns if feature_types[name] == "other"]
    if unsupported_cols:
        raise SchemaError(
            f"inputs must be numbers or text: {', '.join(unsupported_cols)}"
        )
    return (
        [name for name in columns if feature_types[name] == "numeric"],
        [name for name in columns if feature_types[name] == "categorical"],
    )


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns, ignoring non-numeric ones."""
    return df.fillna(0, subset=list(columns))


def transform_float_columns(
    df: DataFrame, func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: func(col(quoted(name))) for name in float_cols})


def unpivot_features(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into ``feature`` and ``value``, preserving nulls."""
    cast_exprs = [
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*keep, *cast_exprs).unpivot(
        list(keep), None, "feature", "value"
    )
