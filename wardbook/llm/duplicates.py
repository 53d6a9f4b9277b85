"""Steps shared by both near-duplicate searches: exact deduplication before, and connected components after.

Rows with the same ``fingerprint`` are exact duplicates and collapse into one ``node``, so the cost of a text or
vector does not depend on how often it occurs. Instead of pairs, each comparison task emits every node's link count
and the smallest node reachable within that task. This is sufficient for connected components and keeps the output
linear rather than quadratic in the number of nodes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.operators.components import connected_components

LINKS_SCHEMA = "node long, root long, links long"


def row_key(row_id: Column, content: Column) -> Column:
    """Build the sort key for rows in a component: ``id`` with nulls last, then a hash of the ID and content."""
    return F.struct(
        row_id.isNull().alias("lacks_id"),
        row_id.alias("id"),
        F.xxhash64(row_id, content).alias("hash"),
    )


def build_nodes(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Materialize one row per fingerprint with a ``node`` ID, ``copies`` count, minimum ``key`` and ``aggregates``."""
    grouped = members.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    aggregates |= {"copies": F.count("*"), "key": F.min("key")}
    nodes = grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return stored(nodes.withColumn("node", F.monotonically_increasing_id()))


def summarize_links(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return each linked node's root and link count as ``LINKS_SCHEMA`` rows.

    ``left`` and ``right`` hold the linked pairs as indices into ``nodes``. Each pair must appear only once.
    """
    degrees = np.bincount(left, copy_counts[right], len(nodes)) + np.bincount(
        right, copy_counts[left], len(nodes)
    )
    sort_order = np.argsort(nodes)
    ranks = np.argsort(sort_order)
    roots = np.arange(len(nodes))
    left, right = ranks[left], ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    linked = np.flatnonzero(degrees)
    root_nodes = nodes[sort_order[roots[ranks[linked]]]]
    return pa.table(
        {
            "node": nodes[linked],
            "root": root_nodes,
            "links": degrees[linked].astype(np.int64),
        }
    )


def with_components(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add each member's ``n_links``, including exact duplicates, and its component's minimum key as ``leader``.

    A member with a null fingerprint has no links and is its own leader.
    """
    links = stored(links)
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.select("node", "fingerprint", "copies", "key").join(
        degrees.join(components, "node"), "node", "left"
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    component = F.coalesce("component", "node").alias("component")
    linked = stored(
        joined.select("fingerprint", "key", n_links, component).where("n_links > 0")
    )
    leaders = stored(linked.groupBy("component").agg(F.min("key").alias("leader")))
    # Both joins have freshly shuffled inputs, so AQE can split partitions skewed by a huge component or duplicate group.
    with_leaders = linked.join(leaders, "component").select(
        "fingerprint", "n_links", "leader"
    )
    labelled = members.join(with_leaders, "fingerprint", "left")
    return labelled.withColumns(
        {"n_links": F.zeroifnull("n_links"), "leader": F.coalesce("leader", "key")}
    )
