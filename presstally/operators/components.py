"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.operators.joins import salted_join
from presstally.storage import materialize
from presstally.tasks.edge_merging import label_batches


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in `edges` (bigint columns `a` and `b`).

    A component's ID is one of its nodes. Self-loops and edges with a null endpoint are ignored.

    The graph is contracted by minimum selection until no edges remain (Lulli et al., "Fast
    connected components computation in large graphs by vertex pruning", 2017). In each iteration,
    a node receives the minimum labels from its neighbourhood, merges into the smallest and links
    the other labels to it. Nodes are ordered by hash, so even a chain converges in a logarithmic
    number of iterations.
    """
    edges = edges.filter("a <> b")
    contractions = []
    while not (contractions and edges.isEmpty()):
        min_labels = materialize(_min_neighbour_labels(edges))
        contractions.append(min_labels.selectExpr("node", "labels[0] AS component"))
        edges = min_labels.selectExpr(
            "labels[0] AS a", "explode(slice(labels, 2, size(labels))) AS b"
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        resolved_labels = labels.selectExpr("node AS component", "component AS label")
        labels = salted_join(contraction, resolved_labels, ["component"]).selectExpr(
            "node", "coalesce(label, component) AS component"
        )
    return labels


def _min_neighbour_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `labels` in ascending hash order, at most one per edge batch.

    The labels are correct under any partitioning, so Spark may split a high-degree node's edges.
    """
    sort_key_sql = "struct(xxhash64(label) AS order, label)"
    return (
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .selectExpr("a", "b", "xxhash64(a) AS a_order", "xxhash64(b) AS b_order")
        .mapInArrow(label_batches, "node bigint, label bigint")
        .groupBy("node")
        .agg(F.expr(f"sort_array(collect_set({sort_key_sql})).label AS labels"))
    )
