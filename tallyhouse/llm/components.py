"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import Store
from tallyhouse.operators.joins import lookup


def connected_components(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps (Kiveris et al., 2014) alternate until the
    graph is a forest of stars. The edge count never grows, and neighbours are only ever aggregated to their minimum.
    """
    edges = checkpoint(_canonicalise_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "root")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("neighbour"),
    )
    return oriented.where("node <> neighbour").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "neighbour"),
        ["neighbour"],
    )
    return joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _canonicalise_edges(
        lookup(edges, _min_neighbours(edges), ["node"]).select(
            source.alias("moved"), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, is_leaf)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()
