"""Connected components of leads that share a phone, an email or a website.

Leads sharing a value are joined to the smallest ``seq`` holding that value (a
star, never all pairs), so the edge count is linear in the leads. Components
are found by alternating star contraction: every round links the neighbours of
a node straight to the smallest of them, which halves long chains, until each
component is one star around its smallest id. Each round's edges are
checkpointed so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

LINK_KEYS = ("phone", "email", "website")


def star_edges(leads: DataFrame, keys=LINK_KEYS) -> DataFrame:
    """(src, dst): each lead linked to the smallest seq sharing one of its non-empty keys."""
    edges = None
    for key in keys:
        has = leads.filter(F.col(key) != "").select("seq", key)
        roots = has.groupBy(key).agg(F.min("seq").alias("root"))
        e = has.join(roots, key).select(F.col("seq").alias("src"), F.col("root").alias("dst"))
        e = e.filter(F.col("src") != F.col("dst"))
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) of every node with an edge to another: label is the smallest id of its component.

    ``edges`` has the columns src and dst, in either direction. Rounds go on
    until the edges no longer change.
    """
    links = edges.filter(F.col("src") != F.col("dst"))
    links = cut_lineage(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        count, digest = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if (count, digest) == state or not count:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("label")).unionByName(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("label")).distinct()
            )
        state = count, digest
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        larger = both.filter(F.col("dst") > F.col("src")).join(lowest, "src")
        larger = larger.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(lowest, "src").filter(F.col("dst") != F.col("low"))
        links = cut_lineage(
            smaller.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(lowest.select("src", F.col("low").alias("dst")))
            .distinct()
        )


def lead_entity_clusters(leads: DataFrame) -> DataFrame:
    """seq, cluster_id (smallest seq in the cluster) and cluster_size for every lead."""
    linked = connected_components(star_edges(leads)).withColumnRenamed("id", "seq")
    labels = leads.select("seq").join(linked, "seq", "left").select("seq", F.coalesce("label", "seq").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "seq", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")
    )
