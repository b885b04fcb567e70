"""Grouped checks: keys carrying several distinct values, and key clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualstar.session import checkpoint_root


def multi_valued_keys(df: DataFrame, key: str, value: str, count_col: str, list_col: str | None = None) -> DataFrame:
    """Keys with two or more distinct non-null values.

    Pairs are deduplicated first (combined map-side), so a hot key costs no
    more than its number of distinct values. ``list_col`` adds the values in
    ascending binary order.
    """
    pairs = df.select(key, value).where(F.col(key).isNotNull() & F.col(value).isNotNull()).distinct()
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if list_col:
        aggs.append(F.sort_array(F.collect_list(value)).alias(list_col))
    return pairs.groupBy(key).agg(*aggs).where(F.col(count_col) >= 2)


def component_labels(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the undirected graph whose links are the rows of ``pairs``.

    Alternates two steps until the links stop changing: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The links turn into one
    star around the smallest node of each component, in few rounds even on long chains.
    A node's minimum is a grouped aggregation and the links are joined to it, so a node
    with very many neighbours is never gathered. Returns (node, component) for every node
    that has a link to another; component is the smallest node of its component.
    """
    checkpoint_root(pairs.sparkSession)

    def stored(links: DataFrame) -> tuple[DataFrame, tuple]:
        kept = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        kept = kept.checkpoint(eager=True)
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    links, state = stored(pairs.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null"))
    while True:
        both = links.union(links.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, _ = stored(larger)
        smallest = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, now = stored(smaller.union(smallest))
        if now == state:
            break
        state = now
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Cluster ``node`` values linked through shared ``link`` values, over any number of steps.

    The nodes that share a link value are all tied to the smallest of them, which joins the
    same nodes with as many ties as there are rows. Returns (node, cluster_id, cluster_size),
    where cluster_id is the cluster's smallest node; a node without links is its own cluster.
    """
    nodes = edges.select(node).where(F.col(node).isNotNull()).distinct()
    shared = edges.select(node, link).where(F.col(node).isNotNull() & F.col(link).isNotNull()).distinct()
    first = shared.groupBy(link).agg(F.min(node).alias("__first"))
    labels = component_labels(shared.join(first, link), node, "__first").withColumnRenamed("node", node)
    clustered = nodes.join(labels, node, "left").select(node, F.coalesce("component", node).alias("cluster_id"))
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clustered.join(sizes, "cluster_id").select(node, "cluster_id", "cluster_size")
