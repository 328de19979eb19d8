"""Distributed connected components for graphs that do not fit on one machine.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbourhoods are
reduced with aggregations and joins are salted, so nodes may have arbitrarily high degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from lapsewatch.llm.tasks import materialize_to_storage
from lapsewatch.operators.skew import look_up


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``.

    The ``component_id`` is the smallest id in the component. That root node has no output row.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize_to_storage(edges.filter("child != parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_to_storage(_small_star(_large_star(edges)), "links")
    return edges.toDF("doc_id", "component_id")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = bool_or("has_parent") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent, if it has one."""
    joined = look_up(edges, _min_parents(edges, "parent"), ["parent"], "child", "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = look_up(edges, _min_parents(edges, "child"), ["child"], "parent")
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return joined.select(
        new_child.alias("child"), col("least").alias("parent")
    ).distinct()
