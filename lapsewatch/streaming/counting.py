"""Running counts over a stream, deduplicating rows no matter how late a duplicate arrives."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from lapsewatch.sources.stored import KeyedTable
from lapsewatch.streaming.runner import run_stream
from lapsewatch.workspace import materialize


def flag_new_rows(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows, with ``is_new`` set for those not in any earlier batch.

    Requires update output mode. ``dropDuplicates`` would shuffle every duplicate of a row to one
    task, whereas an aggregation combines them map-side first. In a stream, ``current_timestamp``
    is the batch timestamp, which does not change if the batch is replayed.
    """
    grouped = stream.withColumn("_arrived", current_timestamp()).groupBy(
        *stream.columns
    )
    return grouped.agg((F.min("_arrived") == F.max("_arrived")).alias("is_new"))


def count_distinct_rows(
    stream: DataFrame,
    table: KeyedTable,
    count: Callable[[DataFrame], DataFrame],
    derived: Mapping[str, Column],
) -> DataFrame:
    """Aggregate new rows with ``count``, add to the stored totals and recompute ``derived``."""

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        counts = count(batch_df.filter("is_new"))
        if table.log.latest():
            counts = materialize(counts)
            existing_df = (
                table.read(counts)
                .select(*counts.columns)
                .join(counts, table.keys, "semi")
            )
            measure_dtypes = counts.drop(*table.keys).dtypes
            sums = [
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in measure_dtypes
            ]
            counts = counts.unionByName(existing_df).groupBy(*table.keys).agg(*sums)
        table.write(counts.withColumns(dict(derived)), batch_number)

    run_stream(flag_new_rows(stream), table.log, upsert_batch, "update")
    return table.read()
