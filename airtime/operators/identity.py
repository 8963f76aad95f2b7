"""Which lookup ids report as one: connected groups of ids sharing a name.

The reviews group by name, so ids sharing a name merge, and an id with two
names links both groups.  Each name links its ids to the smallest of them, and
the groups are the connected components of these links.  A name shared by many
ids therefore makes as many links as it has ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.graph import smallest_reachable


def connected_groups(edges: DataFrame, node: str, name: str) -> DataFrame:
    """(node, label) for every node of ``edges`` (distinct node-name pairs),
    the label being the smallest node of its connected group."""
    first = edges.groupBy(name).agg(F.min(node).alias("_first"))
    labels = smallest_reachable(edges.join(first, name).select(node, "_first"), node, "_first")
    return labels.select(F.col("node").alias(node), F.col("label").alias("_label"))


def identity_groups(pairs: DataFrame, node: str, name: str, group: str) -> DataFrame:
    """One row per node having a non-NULL name: its group (smallest node of
    the connected group), the group's size and its distinct names."""
    edges = pairs.filter(F.col(name).isNotNull()).select(node, name).distinct()
    labels = connected_groups(edges, node, name)
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("group_size"))
    names = (
        edges.join(labels, node)
        .select("_label", name)
        .distinct()
        .groupBy("_label")
        .agg(F.count(F.lit(1)).alias("n_names"))
    )
    return (
        labels.join(sizes, "_label")
        .join(names, "_label")
        .select(node, F.col("_label").alias(group), "group_size", "n_names")
    )


def brand_identity_groups(brands: DataFrame) -> DataFrame:
    return identity_groups(brands, "brand_id", "brand_name", "group_id")


def program_identity_groups(programs: DataFrame) -> DataFrame:
    return identity_groups(programs, "program_key", "program_name", "group_key")
