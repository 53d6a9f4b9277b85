"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``. Edges join ``a`` and ``b``.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, until no edges remain.
    Random ranks shrink any graph by a constant factor, so even a long chain takes O(log n) iterations of
    decreasing cost. Each ranking is used for two iterations, enough to contract a star graph of any size.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, ranking=len(contractions) // 2))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges_with_leader = lookup_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges_with_leader.drop(endpoint).withColumnRenamed(
                "leader", endpoint
            )
        edges = _normalize_edges(edges)

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for leaders in reversed(contractions):
        joined_df = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = materialize(
            joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order endpoints so that ``a`` < ``b``, and deduplicate the edges."""
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, ranking: int) -> DataFrame:
    """Select each node's ``leader``: the lowest-ranked of the node and its neighbours.

    Ranking 0 uses the natural node order, because callers often link every node to the minimum of its group.
    """

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(ranking), endpoint) if ranking else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_endpoint("a"), rank_endpoint("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))
