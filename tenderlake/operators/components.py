"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.joins import join_skewed
from tenderlake.storage.scratch import IterationCheckpoint


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    The number of iterations is logarithmic in the graph's size, regardless of its diameter, and no iteration
    adds edges. Neighbours are only aggregated or joined, so high-degree nodes are not a bottleneck.
    """
    parent_edges = edges.select(
        *alias_columns(node=greatest(source, target), parent=least(source, target))
    )
    checkpoint = IterationCheckpoint()
    parent_edges = checkpoint.replace(
        parent_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_forest_of_stars(parent_edges):
        parent_edges = checkpoint.replace(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, with the smaller endpoint as ``least``."""
    return edges.select(
        explode(array("node", "parent")).alias("end"), col("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = join_skewed(edges, min_neighbours, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_skewed(edges, min_neighbours, ["node"])
        .select(*alias_columns(node=child, parent="least"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("end")
        .agg(*alias_columns(degree=count("*"), least=F.min("least")))
    )
    return degrees.filter((col("least") < col("end")) & (col("degree") > 1)).isEmpty()
