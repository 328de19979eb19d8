"""Helpers for backfilling an incremental job by replaying an existing table in batches."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.schema import to_ddl, require_columns
from lapsewatch.workspace import make_temp_path


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split a DataFrame into equal-width ranges of a non-null integer column."""
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    if low is None:
        return [df]
    boundaries = sorted(
        {low + (high - low + 1) * i // num_batches for i in range(num_batches + 1)}
    )
    return [
        df.filter(col(order_col).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def replay_as_stream(
    spark: SparkSession, path: str, schema: Mapping[str, str], num_batches: int = 3
) -> DataFrame:
    """Read a Parquet table with the given schema as a stream of several micro-batches.

    A directory with enough files is read in place. Otherwise, the data is first copied to a
    temporary directory and split into more files.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema, path)
    if len(df.inputFiles()) < max(num_batches, 2):
        rows_per_file = math.ceil(df.count() / num_batches)
        path = make_temp_path(spark, "replay")
        df.select(*schema).write.option("maxRecordsPerFile", rows_per_file).parquet(
            path
        )
        df = spark.read.parquet(path)
    files_per_batch = max(1, len(df.inputFiles()) // num_batches)
    return spark.readStream.load(
        path, "parquet", to_ddl(schema), maxFilesPerTrigger=files_per_batch
    )
