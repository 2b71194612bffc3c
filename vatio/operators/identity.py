"""Identity clusters: customer ids linked by a shared email or phone.

1. Each contact key (a normalised email or a phone) links its ids to the smallest id
   holding it: one edge per (id, key), a star per key, never the pairs of ids sharing
   a key.
2. Connected components of those edges come from the large-star / small-star rounds of
   Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Edges
   are kept as (hi, lo) with hi > lo. With m(x) the smallest of x and its lower
   neighbours:

   * large-star replaces every edge (hi, lo) by (hi, m(lo));
   * small-star replaces every edge (hi, lo) by (lo, m(hi)) and adds (hi, m(hi)).

   Both are a group-by (the minimum per node, combined map-side) and one join; the edge
   set never grows beyond the input. Rounds repeat until the edges form stars around
   each component's smallest id, which takes O(log^2 n) rounds.
3. Each round's edges are checkpointed to the shared checkpoint folder, which bounds the
   plan and lets a lost executor be recovered from the last round.

The large-star join is keyed by the lower end of each edge; once a big component has
formed, its smallest id is the lower end of many edges, so that join salts hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.operators.joins import salted_join
from vatio.sources.storage import cut_lineage


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def contact_keys(customers: DataFrame) -> DataFrame:
    """(cliente_id, key) for each distinct email (trimmed, lower-cased) and phone."""
    email = F.lower(_strip(F.col("email")))
    by_email = customers.where(F.col("email").isNotNull()).select(
        "cliente_id", F.concat(F.lit("e:"), email).alias("key")
    )
    by_phone = customers.where(F.col("telefono").isNotNull()).select(
        "cliente_id", F.concat(F.lit("t:"), F.col("telefono")).alias("key")
    )
    return by_email.unionByName(by_phone).distinct()


def _lowest_neighbour(edges: DataFrame, node: str) -> DataFrame:
    """(node, m): m is the smallest of the node and its lower neighbours, for every node
    that has a lower neighbour."""
    return edges.groupBy(F.col("hi").alias(node)).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    mins = _lowest_neighbour(edges, "lo")
    moved = salted_join(edges, mins, "lo", "left")
    return moved.select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    mins = _lowest_neighbour(edges, "hi")
    moved = edges.join(mins, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.where(F.col("hi") != F.col("lo")).unionByName(mins.select(F.col("hi"), F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one edge to a lower node and that node has none:
    each component is a star around its smallest id."""
    ends = [
        F.struct(F.col(end).alias("node"), F.lit(lower).alias("lower"), F.lit(1 - lower).alias("higher"))
        for end, lower in (("hi", 1), ("lo", 0))
    ]
    nodes = edges.select(F.explode(F.array(*ends)).alias("end")).groupBy("end.node").agg(
        F.sum("end.lower").alias("lower"), F.max("end.higher").alias("higher")
    )
    return nodes.where("lower > 1 or lower = 1 and higher = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) for every id that an edge (hi, lo), hi > lo, touches: the label is the
    smallest id of its connected component. Rounds go on until they change nothing."""
    edges = cut_lineage(edges.where(F.col("hi") > F.col("lo")).distinct())
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("label")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("label")).unionByName(roots)


def connected_labels(ids: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label every id with the smallest id of its connected component.

    ``ids`` has one column ``cliente_id``; ``memberships`` has (cliente_id, key). A key that
    many ids share (a placeholder phone) is a hot join key, so the join is salted."""
    key_min = memberships.groupBy("key").agg(F.min("cliente_id").alias("lo"))
    edges = salted_join(memberships, key_min, "key", "inner").select(F.col("cliente_id").alias("hi"), "lo")
    labels = connected_components(edges).withColumnRenamed("id", "cliente_id")
    return (
        ids.distinct()
        .join(labels, "cliente_id", "left")
        .select("cliente_id", F.coalesce("label", "cliente_id").alias("label"))
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per distinct cliente_id: cluster_id (smallest id in its cluster) and
    cluster_size (distinct ids in it). Ids linked to nothing are clusters of one."""
    ids = customers.select("cliente_id").where(F.col("cliente_id").isNotNull())
    labels = connected_labels(ids, contact_keys(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "cliente_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
