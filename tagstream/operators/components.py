"""Connected components of a graph of any size or shape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tagstream.operators.joins import Dimension, join_dimension
from tagstream.sources.workspace import materialize


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with their ``component``, leaving unlabelled nodes unchanged."""
    can_broadcast = Dimension.of(labels).small
    for column in columns:
        joined = join_dimension(
            df, Dimension(labels.toDF(column, "label"), can_broadcast), [column], "left"
        )
        df = joined.withColumn(column, coalesce("label", column)).select(*df.columns)
    return df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _rank(node_column: str, iteration: int) -> Column:
    # The first iteration ranks by node ID, which fully contracts any star centred on its smallest node.
    priority = xxhash64(lit(iteration), node_column) if iteration else lit(0)
    return struct(priority.alias("priority"), col(node_column).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its ``component``, a member node's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash, itself included, until no edges remain. Each iteration shrinks any graph,
    including long chains, by a constant factor on average, and a high-degree node is just an
    aggregation key. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        neighbours = edges.union(edges.select("other", "node"))
        ranks = [_rank(column, len(contractions)) for column in edges.columns]
        representative = F.min(least(*ranks))["id"].alias("component")
        contractions.append(materialize(neighbours.groupBy("node").agg(representative)))
        edges = _normalize_edges(relabel(edges, contractions[-1], "node", "other"))

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = materialize(relabel(contraction, labels, "component"))
    return labels
