"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.execution import materialize
from pulseloom.operators.joins import shuffle_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its component as ``root``. Root nodes are omitted.

    ``edges`` must be materialized ``(node, root)`` rows with ``root < node``. Each iteration links every node
    to its smallest neighbour, compresses the paths to point at roots, and contracts the graph to those
    roots. Both loops take a logarithmic number of iterations. All joins are between materialized tables,
    so adaptive query execution can split the skewed partition of a root shared by many nodes.
    """
    forest = None
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("root"))
        forest = _compress_paths(
            materialize(parents if forest is None else forest.unionByName(parents))
        )
        contracted = _replace_with_parents(
            _replace_with_parents(edges, "node", forest), "root", forest
        ).filter("node != root")
        edges = materialize(
            contracted.selectExpr(
                "greatest(node, root) AS node", "least(node, root) AS root"
            )
        )
        if not edges.count():
            return forest


def _compress_paths(forest: DataFrame) -> DataFrame:
    while True:
        compressed = materialize(
            _replace_with_parents(
                forest.withColumn("before", F.col("root")), "root", forest
            )
        )
        forest = compressed.drop("before")
        if not compressed.filter("root != before").count():
            return forest


def _replace_with_parents(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its parent in ``forest``, if it has one."""
    parents = forest.select(
        F.col("node").alias(column), F.col("root").alias("hooked_to")
    )
    joined = shuffle_join(df, parents, [column], "left")
    return joined.withColumn(column, F.coalesce("hooked_to", column)).drop("hooked_to")
