"""Distributed connected components for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from panelmend.llm.staging import materialize
from panelmend.operators.skew import prepare_for_skew_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, as `root`. The roots themselves are omitted.

    Edges are directed from the larger node to the smaller. Each iteration links a node's parents to its minimum parent
    and applies pointer jumping, until every component is a star. All steps are partial aggregations and joins, so node
    degree is not limited. Self-loops and edges with a null endpoint are ignored. `edges` must have two columns and
    should be materialized.
    """
    endpoints = [edges[name] for name in edges.columns]
    while True:
        edges = edges.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        ).filter("node != parent")
        min_parents = prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        hops = (
            edges.distinct()
            .join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
        )
        edges = materialize(hops)
        if edges.filter("parent != lowest OR grandparent IS NOT NULL").isEmpty():
            return edges.select("node", col("parent").alias("root"))
        endpoints = [
            expr("if(parent = lowest, node, lowest)"),
            coalesce("grandparent", "parent"),
        ]
