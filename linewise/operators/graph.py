"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): each node labelled with the smallest id in its
    connected component.  ``nodes`` has ``id``; ``edges`` has ``src`` and
    ``dst`` of the same type and is read as undirected.

    Minimum-label propagation with pointer jumping: in every round a node
    takes the smallest label among its own and its neighbours', then the
    label of that label.  Labels only decrease and always name a node of
    the same component, so at the fixed point every component carries its
    smallest id; jumping shortens long chains to a logarithmic number of
    rounds.  Each round's labels are checkpointed to the shared folder, so
    the plan stays one round deep and a lost executor costs one round.

    All joins are merge joins.  A broadcast table takes some 30 MB of the
    driver however small it is, and those of many rounds would add up there.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct()
            .checkpoint())
    labels = nodes.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        offers = (both.join(labels.withColumnRenamed("id", "src").hint("merge"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("offer")))
        stepped = labels.join(offers.hint("merge"), "id", "left").select(
            "id", F.col("component").alias("before"),
            F.least("component", F.coalesce("offer", "component")).alias("component"))
        targets = stepped.select(F.col("id").alias("component"), F.col("component").alias("jump"))
        jumped = stepped.join(targets.hint("merge"), "component", "left").select(
            "id", "before", F.least("component", F.coalesce("jump", "component")).alias("component"))
        jumped = jumped.checkpoint()
        if jumped.where(F.col("component") != F.col("before")).isEmpty():
            return jumped.select("id", "component")
        labels = jumped.select("id", "component")
