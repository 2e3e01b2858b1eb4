"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from accrue.llm.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two columns of node ids. In each iteration, a node takes its smallest neighbor
    as its parent and relinks to its grandparent, while its other edges are rewired to the parents
    of their endpoints (Liu and Tarjan, 2019). The edge count never grows and path lengths halve.
    High-degree nodes only go through a min aggregation or a join, and Spark can split both across
    tasks to handle the skew.
    """
    edges = edges_df.select(inline(array(_canonical_edge(*map(col, edges_df.columns)))))
    edges = edges.filter("node != other")
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        parent = col("parent")
        target = coalesce("onward", "other")
        source = when(col("other") == parent, col("node")).otherwise(parent)
        rewired_edges = scratch.store(
            edges.join(parents, "node")
            .join(parents.toDF("other", "onward"), "other", "left")
            .select(
                inline(array(_canonical_edge(source, target))),
                (parent != target).alias("moved"),
            )
            .filter("node != other")
        )
        if rewired_edges.filter("moved").count() == 0:
            return parents.toDF("node", "root")
        edges = rewired_edges.select("node", "other")


def _canonical_edge(source: Column, target: Column) -> Column:
    return struct(
        greatest(source, target).alias("node"), least(source, target).alias("other")
    )
