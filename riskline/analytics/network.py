"""Graph analytics on accounts that share devices.

The graph is bipartite: accounts connect through device nodes, never pairwise, so a device with a million users
needs only a million edges. Most devices have one user and are pruned or collapsed before any iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, least, lit, when
from pyspark.sql.types import IntegerType

from riskline.functions.fields import has_device
from riskline.functions.rules import ALERT_THRESHOLD, is_alert
from riskline.operators.graph import connected_components
from riskline.operators.paths import find_nearest_sources
from riskline.operators.skew import HotKeys, prefilter_by_keys, with_group_aggregates
from riskline.schemas import TEXT, schema
from riskline.sources.scratch import Scratch

_STEPS_PER_STORE = 2
# Nearly every user reachable from a source is within this many hops.
_MAX_BFS_HOPS = 12


def find_account_rings(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each user to a ring: the connected component of accounts linked by shared devices."""
    user_devices = scratch.store(_get_user_device_pairs(payments))
    edges = with_group_aggregates(
        user_devices.filter("device_id IS NOT NULL"),
        ["device_id"],
        keeper=F.min("user_id"),
    )
    # Contract each device into its lowest user id (`keeper`), which links to the other users and counts the device.
    user_edges = scratch.store(
        edges.groupBy("user_id", "keeper").agg(count("*").alias("devices"))
    )
    components = connected_components(
        user_edges.selectExpr("user_id AS node", "keeper AS other"), scratch
    )
    members = scratch.store(
        user_devices.select("user_id")
        .distinct()
        .join(user_edges.filter("user_id = keeper"), "user_id", "left")
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(component, user_id) AS component",
            "coalesce(devices, 0) AS devices",
        )
    )
    ring_aggs = {
        "ring_id": F.min("user_id"),
        "ring_users": count("*"),
        "ring_devices": F.sum("devices"),
    }
    return with_group_aggregates(members, ["component"], **ring_aggs).select(
        "user_id", *ring_aggs
    )


def compute_hop_distances(
    payments: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each user's nearest user in `sources` and its distance in shared-device `hops`, breaking ties by lowest id.

    Breadth-first search (BFS) covers the first hops, shuffling only the frontier's edges in each iteration. The
    rest of the graph is mostly long chains, which are handled by a path-doubling search.
    """
    user_devices = scratch.store(_get_user_device_pairs(payments))
    users = user_devices.select("user_id").distinct()
    edges = scratch.store(
        _with_shared_flag(user_devices).filter("is_shared").drop("is_shared")
    )
    user_hot_keys = HotKeys.find(edges, ["user_id"])
    device_hot_keys = HotKeys.find(edges, ["device_id"])
    min_source = F.min("nearest_source").alias("nearest_source")

    levels_dir = scratch.new_folder()
    next_frontier = users.join(sources, "user_id", "left_semi").selectExpr(
        "user_id", "user_id AS nearest_source"
    )
    previous_frontier = next_frontier.limit(0)
    for hops in range(_MAX_BFS_HOPS + 1):
        frontier, frontier_size = (levels_dir / f"hops={hops}").write_and_count(
            next_frontier
        )
        if not frontier_size:
            break
        user_to_device = user_hot_keys.join(
            prefilter_by_keys(edges, frontier.select("user_id")), frontier
        )
        devices = user_to_device.groupBy("device_id").agg(min_source)
        device_to_user = device_hot_keys.join(
            prefilter_by_keys(edges, user_to_device.select("device_id")), devices
        )
        neighbours = device_to_user.groupBy("user_id").agg(min_source)
        # Edges are undirected, so an already visited neighbour must be in the current or previous frontier.
        next_frontier = neighbours.join(
            frontier.unionByName(previous_frontier), "user_id", "left_anti"
        )
        previous_frontier = frontier

    distances = levels_dir.read(
        schema(user_id=TEXT, nearest_source=TEXT, hops=IntegerType())
    )
    if frontier_size:
        remaining_edges = scratch.store(
            user_hot_keys.join(edges, distances.filter(f"hops < {hops}"), "left_anti")
        )
        distant_users = find_nearest_sources(
            remaining_edges.selectExpr(
                "'u' || user_id AS node", "'d' || device_id AS other"
            ),
            frontier.selectExpr("'u' || user_id AS node", "nearest_source AS source"),
            scratch,
        ).filter("node LIKE 'u%' AND steps > 0")
        distances = distances.union(
            distant_users.selectExpr(
                "substr(node, 2)", "source", f"int({hops} + steps div 2)"
            )
        )
    return users.join(distances, "user_id", "left").select(
        "user_id", "hops", "nearest_source"
    )


def propagated_risk(
    scored: DataFrame,
    scratch: Scratch,
    steps: int = 10,
    own_weight: float = 0.5,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each user's own alert rate and their risk after `steps` iterations of propagation over shared devices.

    Each iteration sets a device's risk to the mean of its users. A user's risk is then a weighted average of their
    own rate (`own_weight`) and the mean of their devices. Users with no shared device are skipped and keep their rate.
    """
    user_devices = scratch.store(
        scored.groupBy(
            "user_id", when(has_device(), col("device_id")).alias("device_id")
        ).agg(count("*").alias("rows"), count_if(is_alert(threshold)).alias("alerts"))
    )
    agg_exprs = ["count(device_id) AS devices", "sum(alerts) / sum(rows) AS own_risk"]
    users = scratch.store(user_devices.groupBy("user_id").agg(*map(expr, agg_exprs)))
    # A user's unshared devices all have that user's risk, so collapse them into one node with their combined weight.
    nodes = _with_shared_flag(user_devices.select("user_id", "device_id")).selectExpr(
        "user_id", "IF(is_shared, 'device ' || device_id, 'user ' || user_id) AS node"
    )
    edges = scratch.store(
        HotKeys.find(user_devices, ["user_id"])
        .join(nodes.groupBy("user_id", "node").count(), users)
        .filter("node LIKE 'device %' OR count < devices")
        .selectExpr("user_id", "node", "own_risk", "count / devices AS share")
    )
    user_hot_keys = HotKeys.find(edges, ["user_id"])
    node_hot_keys = HotKeys.find(edges, ["node"])
    weighted_risk = least(
        own_weight * F.max("own_risk") + (1 - own_weight) * expr("sum(share * risk)"),
        lit(1.0),
    )

    user_risks = users.selectExpr("user_id", "own_risk AS risk")
    for step in range(1, steps + 1):
        node_risks = (
            user_hot_keys.join(edges, user_risks)
            .groupBy("node")
            .agg(avg("risk").alias("risk"))
        )
        user_risks = (
            node_hot_keys.join(edges, node_risks)
            .groupBy("user_id")
            .agg(weighted_risk.alias("risk"))
        )
        if step % _STEPS_PER_STORE == 0 and step < steps:
            user_risks = scratch.store(user_risks)
    return users.join(user_risks, "user_id", "left").selectExpr(
        "user_id", "devices", "own_risk", "coalesce(risk, own_risk) AS propagated_risk"
    )


def _get_user_device_pairs(payments: DataFrame) -> DataFrame:
    """Return the distinct user-device pairs, with a null `device_id` for payments without a device."""
    device = when(has_device(), col("device_id")).alias("device_id")
    return payments.filter("user_id IS NOT NULL").select("user_id", device).distinct()


def _with_shared_flag(user_devices: DataFrame) -> DataFrame:
    """Drop pairs with a null device and add `is_shared`, which is true if the device has more than one user."""
    with_user_counts = with_group_aggregates(
        user_devices.filter("device_id IS NOT NULL"), ["device_id"], users=count("*")
    )
    return with_user_counts.selectExpr("user_id", "device_id", "users > 1 AS is_shared")
