"""Multi-source shortest paths, using path doubling to traverse long chains in far fewer iterations than hops."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskline.operators.skew import skew_aware_join, with_group_aggregates
from riskline.sources.scratch import Scratch


def find_nearest_sources(
    edges_df: DataFrame, sources_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and distance in `steps`. Ties go to the smallest source.

    `edges_df` (`node`, `other`) holds distinct undirected edges, and `sources_df` has `node` and `source`. Each
    iteration relaxes all edges, plus shortcuts through degree-2 nodes. Shortcuts double in length on every
    iteration until they reach a junction, so the iteration count for a chain is logarithmic in its length.
    """
    arcs_df = edges_df.selectExpr("stack(2, node, other, other, node) AS (node, far)")
    neighbour_aggs = {
        "degree": F.count("*"),
        "one": F.min("node"),
        "another": F.max("node"),
    }
    # A path starts at `node` with first hop `via` and reaches `far` after `length` hops; `onward` is its next hop.
    one_hop_df, arc_count = scratch.store_and_count(
        with_group_aggregates(arcs_df, ["far"], **neighbour_aggs).selectExpr(
            "node",
            "far AS via",
            "far",
            "IF(degree = 2, IF(node = one, another, one), NULL) AS onward",
            "1L AS length",
        )
    )
    shortcuts_df = one_hop_df
    distances_df = sources_df.selectExpr("node", "struct(0L AS steps, source) AS best")
    for iteration in count(1):
        if 2**iteration < arc_count:
            shortcuts_df = scratch.store(_double_paths(shortcuts_df))
        paths_df = one_hop_df.union(shortcuts_df.filter("length > 1")).select(
            "node", "far", "length"
        )
        candidates_df = skew_aware_join(
            paths_df, distances_df.selectExpr("node AS far", "best"), ["far"]
        ).selectExpr(
            "node", "struct(best.steps + length AS steps, best.source) AS offer"
        )
        distances_df = scratch.store(
            candidates_df.unionByName(
                distances_df.select("node", "best"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(expr("min(least(best, offer)) AS best"), F.min("best").alias("before"))
        )
        if distances_df.filter("best IS DISTINCT FROM before").isEmpty():
            return distances_df.select("node", "best.*")


def _double_paths(paths_df: DataFrame) -> DataFrame:
    next_paths_df = paths_df.toDF(
        "far", "onward", "next_far", "next_onward", "next_length"
    )
    extended_df = paths_df.join(next_paths_df, ["far", "onward"]).selectExpr(
        "node", "via", "next_far", "next_onward", "length + next_length"
    )
    return paths_df.filter("onward IS NULL").union(extended_df)
