"""Helpers for running Python on executors with bounded memory and materializing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.arrays import run_bounds
from lapsewatch.schema import quoted
from lapsewatch.workspace import make_temp_path, add_package_to_worker_path

# Text processing uses about 30x the input size in memory, so tasks work in batches of this size.
BATCH_BYTES = 4 * 2**20
_ROW_GROUP_BYTES = 16 * 2**20


def select_texts_with_ids(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id.

    Any ``passthrough_cols`` are packed into a ``carried`` struct. All other columns are dropped to
    avoid name collisions with an operator's own columns. Invalid UTF-8 bytes become the Unicode
    replacement character.
    """
    passthrough = (
        [struct(*map(quoted, passthrough_cols)).alias("carried")]
        if passthrough_cols
        else []
    )
    text = make_valid_utf8(col("text").cast("string")).alias("text")
    columns = [col("doc_id").cast("long"), text, *passthrough]
    return documents.select(*columns).where("doc_id IS NOT NULL")


def with_passthrough_field(schema: str, df: DataFrame) -> StructType:
    """Return the schema with the ``carried`` field appended if ``df`` has one."""
    passthrough = [field for field in df.schema if field.name == "carried"]
    return StructType([*StructType.fromDDL(schema), *passthrough])


def spark_to_arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_table(columns: dict, arrow_schema: pa.Schema) -> pa.Table:
    """Build an Arrow table by selecting, ordering and casting columns to match the schema."""
    return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
        arrow_schema
    )


def table_to_columns(table: pa.Table | pa.RecordBatch) -> dict:
    """Return a table's columns keyed by name."""
    return dict(zip(table.column_names, table.columns))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    size_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to batches of about ``batch_bytes``."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = spark_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[size_col]).fill_null(0).to_numpy()
            bounds = run_bounds(np.cumsum(sizes, dtype=np.int64) // batch_bytes)
            for start, end in zip(bounds, bounds[1:]):
                yield from to_arrow_table(
                    func(batch.slice(start, end - start)), arrow_schema
                ).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields output rows as tuples."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = spark_to_arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from batch.slice(start, 256).to_pylist()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += 256 + sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if buffer_size >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func`` without loading the group into memory."""

    def process_groups(rows: Iterator[dict]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet table, keeping row groups small regardless of text length."""
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=list(partition_by), compression="zstd")


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared storage so it is computed once and allows column pruning."""
    path = make_temp_path(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
