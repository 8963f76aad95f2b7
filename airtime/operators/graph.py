"""Connected components of a large graph, by hooking and shortcutting.

Every node points to a parent, at first itself.  In each round a node, and
the parent it had before, move to the smallest grandparent seen across their
edges, and every pointer skips one step ahead.  Chains halve instead of
creeping one edge a round, so even a path of thousands of nodes settles in a
few rounds; the loop ends only when nothing moves.

Minimums are taken map-side first, so a node with very many edges is no hot
spot, and each round's pointers are checkpointed to cut the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans.workspace import ensure_checkpoint_dir


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node in columns ``a`` and ``b`` of ``edges``;
    the label is the smallest node that can be reached, itself included.
    Edges with a null end are ignored."""
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    both = (
        known.select(F.col(a).alias("u"), F.col(b).alias("v"))
        .union(known.select(F.col(b), F.col(a)))
        .distinct()
        .checkpoint()
    )
    parents = both.groupBy(F.col("u").alias("node")).agg(F.least(F.col("node"), F.min("v")).alias("parent"))
    parents = parents.checkpoint()
    while True:
        ahead = parents.select(F.col("node").alias("parent"), F.col("parent").alias("ahead"))
        pointers = parents.join(ahead, "parent").select("node", "parent", "ahead")
        across = both.join(pointers.select(F.col("node").alias("v"), F.col("ahead").alias("offer")), "v")
        offers = across.groupBy(F.col("u").alias("node")).agg(F.min("offer").alias("offer"))
        hooked = pointers.join(offers, "node")
        moved = (
            hooked.select("node", F.least("ahead", "offer").alias("parent"))
            .union(hooked.select(F.col("parent"), F.col("offer")))
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
            .checkpoint()
        )
        before = parents.withColumnRenamed("parent", "before")
        changed = moved.join(before, "node").where(F.col("parent") != F.col("before")).limit(1).count()
        parents = moved
        if not changed:
            return parents.select("node", F.col("parent").alias("label"))
