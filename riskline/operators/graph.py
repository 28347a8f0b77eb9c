"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from riskline.operators.skew import HotKeys, skew_aware_join
from riskline.sources.scratch import Scratch

# Most graphs here are stars centred on their smallest node ID, so ranking by ID contracts them in one iteration.
_STEPS_BY_ID = 2


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node in the undirected `edges_df` (`node`, `other`) with a representative node as its `component`.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. Rehashing on each
    iteration shrinks any graph, including chains, by a constant factor in expectation, so the iteration count is
    logarithmic and the total work is linear in the graph size (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020). Nodes with only self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    arcs_df, arc_count = scratch.store_and_count(_symmetrize_edges(edges_df))
    while arc_count:
        rank_cols = [
            _rank_node(endpoint, len(mappings)) for endpoint in ("node", "other")
        ]
        mapping_df = scratch.store(
            arcs_df.groupBy("node").agg(
                F.min(least(*rank_cols))["id"].alias("component")
            )
        )
        mappings.append(mapping_df)
        # Arcs are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = HotKeys.find(arcs_df, ["node"])
        relabelled_df = arcs_df.filter("node < other")
        for _ in range(2):
            relabelled_df = hot_keys.join(relabelled_df, mapping_df).selectExpr(
                "other AS node", "component AS other"
            )
        arcs_df, arc_count = scratch.store_and_count(_symmetrize_edges(relabelled_df))

    labels_df = (
        mappings.pop() if mappings else arcs_df.withColumnRenamed("other", "component")
    )
    for mapping_df in reversed(mappings):
        members_df = mapping_df.selectExpr("node AS member", "component AS node")
        labels_df = skew_aware_join(members_df, labels_df, ["node"], "left").selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return labels_df


def _rank_node(node_col: str, iteration: int) -> Column:
    rank = lit(0) if iteration < _STEPS_BY_ID else xxhash64(lit(iteration), node_col)
    return struct(rank.alias("rank"), col(node_col).alias("id"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("node <> other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
