"""Partition similar shingle sets into groups of bounded size using their bottom-k sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import integer_divide, stored
from wardbook.operators.joins import lookup_join

SKETCH_SIZE = 12
MAX_GROUP_MEMBERS = 512
MAX_GROUP_BYTES = 8 << 20

_NODE_COLUMNS = ["node", "key", "copies"]


def group_similar(
    nodes: DataFrame, max_group_members: int, with_hubs: bool
) -> DataFrame:
    """Assign each node a ``group``, limited to about ``max_group_members`` nodes and ``MAX_GROUP_BYTES`` of text.

    Each input node has its text size in ``bytes``, its ``private`` shingle count and a ``sketch`` of its lowest
    hashes. Nodes with the same anchor form one group, or several if they exceed the limits. If ``with_hubs`` is
    set, one central node is replicated to all groups of a split anchor as their ``hub``. Otherwise ``hub`` is null.
    """
    anchored = stored(_with_anchors(nodes))
    hot_anchors = stored(_find_hot_anchors(anchored, max_group_members))
    hub = F.col("centre.node") if with_hubs else F.lit(None).cast("long")
    joined = lookup_join(anchored, hot_anchors, ["anchor"], "left").fillna(1, "parts")
    members = joined.select(
        *_NODE_COLUMNS,
        "anchor",
        hub.alias("hub"),
        F.pmod("key.hash", "parts").alias("part")
    )
    if with_hubs:
        all_parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        members = members.union(
            hot_anchors.select("centre.*", "anchor", hub.alias("hub"), all_parts)
        )
    return members.withColumn("group", F.xxhash64("anchor", "part"))


def _with_anchors(nodes: DataFrame) -> DataFrame:
    """Add ``typical``, the hashes with a frequency near the sketch's median, and their minimum as the ``anchor``.

    This excludes both a node's unique edits and common boilerplate, so near-duplicates tend to share an anchor.
    """
    node_columns = [*_NODE_COLUMNS, "bytes", "private"]
    exploded = nodes.select(*node_columns, F.explode("sketch").alias("shingle"))
    shared_shingles = stored(
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    by_node = (
        exploded.join(shared_shingles, "shingle", "left")
        .fillna(1, "frequency")
        .groupBy(*node_columns)
    )
    ranked = by_node.agg(
        F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("ranked")
    )
    median = F.get("ranked", integer_divide(F.size("ranked"), 2).cast("int"))[
        "frequency"
    ]
    typical = F.filter(
        "ranked",
        lambda x: (2 * x["frequency"] > median) & (x["frequency"] <= 2 * median),
    )
    return ranked.select(*node_columns, typical["shingle"].alias("typical")).withColumn(
        "anchor", F.array_min("typical")
    )


def _find_hot_anchors(anchored: DataFrame, max_group_members: int) -> DataFrame:
    """Return the anchors that need multiple ``parts``, each with the node estimated to be least edited as ``centre``.

    Edits spread a large near-duplicate cluster over a few anchors. The centre is chosen from all nodes that have
    the anchor among their ``typical`` hashes, so that these anchors select the same centre.
    """
    candidates = anchored.withColumn("shingle", F.explode("typical"))
    is_anchor = F.col("shingle") == F.col("anchor")
    load_factor = F.greatest(
        F.count_if(is_anchor) / max_group_members,
        F.sum(F.when(is_anchor, F.col("bytes"))) / MAX_GROUP_BYTES,
    )
    centre_sort_key = F.struct(
        -F.size("typical"), F.array_max("typical"), "private", -F.col("copies"), "key"
    )
    anchor_stats = candidates.groupBy(F.col("shingle").alias("anchor")).agg(
        F.ceil(load_factor).alias("parts"),
        F.min_by(F.struct(*_NODE_COLUMNS), centre_sort_key).alias("centre"),
    )
    return anchor_stats.where("parts > 1")
