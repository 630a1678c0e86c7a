"""Group tag ids that are linked through shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagstream.operators.components import connected_components, relabel
from tagstream.operators.joins import join_dimension
from tagstream.sources.workspace import materialize


def alias_groups(id_name_pairs: DataFrame) -> DataFrame:
    """Find the connected components of ``tagid`` and ``tagname`` pairs.

    Return one row per id, with its group's smallest id and the group's id and name counts.
    """
    id_name_pairs = materialize(id_name_pairs.dropna().distinct())
    # Linking all ids that share a name to one hub id connects them without generating every pair.
    hubs = materialize(
        id_name_pairs.groupBy("tagname").agg(F.min("tagid").alias("hub"))
    )
    edges = (
        join_dimension(id_name_pairs, hubs, ["tagname"])
        .select("tagid", "hub")
        .toDF("node", "other")
    )

    nodes = (
        id_name_pairs.select("tagid", lit(0).alias("names"))
        .union(hubs.select("hub", lit(1)))
        .groupBy("tagid")
        .agg(F.sum("names").alias("own_names"), col("tagid").alias("component"))
    )
    members = materialize(relabel(nodes, connected_components(edges), "component"))
    group_stats = members.groupBy("component").agg(
        F.min("tagid").alias("group_id"),
        count("*").alias("ids"),
        F.sum("own_names").alias("names"),
    )
    return join_dimension(members, group_stats, ["component"]).select(
        "tagid", "group_id", "ids", "names"
    )
