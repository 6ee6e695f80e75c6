"""Labels of connected components for documents linked as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.graph import connected_components


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label): the smallest ``label`` in each node's component.

    ``nodes`` has a unique ``id`` and a ``label``; ``links`` joins ids by
    ``src`` and ``dst``.  Only linked nodes take part in the search.
    """
    links = links.checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    members = connected_components(linked, links).checkpoint()
    smallest = (members.join(nodes, "id").groupBy("component").agg(F.min("label").alias("least")))
    best = members.join(smallest, "component").select("id", "least")
    return nodes.join(best, "id", "left").select("id", F.coalesce("least", "label").alias("label"))
