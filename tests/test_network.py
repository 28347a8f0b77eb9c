from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from riskline.analytics import network
from riskline.operators.graph import connected_components
from riskline.sources.scratch import Scratch
from tests.support import collect_by_key, frame, collect_records

DEVICE_USAGE_SCHEMA = "user_id string, device_id string, risk_score long"


def create_device_usage_df(spark, *rows: tuple):
    return frame(
        spark,
        DEVICE_USAGE_SCHEMA,
        [dict(zip(("user_id", "device_id", "risk_score"), row)) for row in rows],
    )


def collect_metrics_by_user(df) -> dict[str, tuple]:
    return {
        user_id: tuple(row.values())[1:]
        for user_id, row in collect_by_key(df, "user_id").items()
    }


def test_connected_components_match_brute_force_and_converge_quickly_on_long_chain(
    spark, scratch
):
    rng = Random(3)
    edges = [(f"chain{i:04}", f"chain{i + 1:04}") for i in range(500)]
    edges += [("hub", f"spoke{i}") for i in range(100)]
    edges += [(f"n{rng.randrange(200)}", f"m{rng.randrange(200)}") for _ in range(150)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for left, right in edges:
        merged_component = expected[left] | expected[right]
        expected |= dict.fromkeys(merged_component, merged_component)
    edges_df = frame(
        spark,
        "node string, other string",
        [{"node": a, "other": b} for a, b in [*edges, ("loop", "loop")]],
    )

    nodes_by_component = defaultdict(set)
    for row in collect_records(connected_components(edges_df, scratch)):
        nodes_by_component[row["component"]].add(row["node"])

    assert {frozenset(nodes) for nodes in nodes_by_component.values()} == set(
        expected.values()
    )
    assert int(scratch.new_folder().uri.rpartition("-")[2]) < 40


def test_account_rings_distinguish_user_ids_from_device_ids(spark, scratch):
    usage_df = create_device_usage_df(
        spark,
        ("b", "x"),
        ("c", "x"),
        ("c", "y"),
        ("a", "y"),
        ("x", "a"),
        ("d", ""),
        ("e", ""),
        (None, "z"),
    )

    assert collect_metrics_by_user(network.find_account_rings(usage_df, scratch)) == {
        **dict.fromkeys("abc", ("a", 3, 2)),
        "x": ("x", 1, 1),
        "d": ("d", 1, 0),
        "e": ("e", 1, 0),
    }


def test_hop_distances_use_nearest_source_and_break_ties_by_lowest_id(spark, scratch):
    chain = ["s2", "a", "middle", "b", "s1"]
    edges = [
        (user, f"d{i + offset}") for i, user in enumerate(chain) for offset in (0, 1)
    ]
    sources_df = create_device_usage_df(
        spark, ("s1",), ("s2",), ("never paid",)
    ).select("user_id")

    actual = collect_metrics_by_user(
        network.compute_hop_distances(
            create_device_usage_df(spark, *edges, ("island", None)), sources_df, scratch
        )
    )

    assert actual == {
        "s1": (0, "s1"),
        "s2": (0, "s2"),
        "a": (1, "s2"),
        "b": (1, "s1"),
        "middle": (2, "s1"),
        "island": (None, None),
    }


def test_risk_propagates_only_through_shared_devices(either):
    linked_user_rows = [
        ("risky", "shared", 90),
        ("clean", "shared", 0),
        ("clean", "own", 0),
    ]
    usage_df = create_device_usage_df(
        either, *linked_user_rows, ("alone", "x", 75), ("alone", "", 0)
    )

    with Scratch(either) as scratch:
        actual = collect_metrics_by_user(
            network.propagated_risk(usage_df, scratch, steps=1)
        )

    assert actual == {
        "risky": pytest.approx((1, 1.0, 0.75)),
        "clean": pytest.approx((2, 0.0, 0.125)),
        "alone": pytest.approx((1, 0.5, 0.5)),
    }


def test_hop_distances_converge_quickly_on_long_chain(spark, scratch):
    edges = [(f"u{i:04}", f"d{i + offset}") for i in range(1001) for offset in (0, 1)]
    edges += [
        ("branch", "d300"),
        ("branch", "d800"),
        ("ring1", "x"),
        ("ring1", "y"),
        ("ring2", "x"),
        ("ring2", "y"),
    ]
    users_by_device, expected = defaultdict(set), {
        "u0000": (0, "u0000"),
        "u1000": (0, "u1000"),
    }
    for user, device in edges:
        users_by_device[device].add(user)
    for hops in range(500):
        for users in users_by_device.values():
            for source in [
                expected[user][1]
                for user in users
                if expected.get(user, (None,))[0] == hops
            ]:
                expected |= {
                    user: min(expected.get(user, (999,)), (hops + 1, source))
                    for user in users
                }
    sources_df = create_device_usage_df(spark, ("u0000",), ("u1000",)).select("user_id")

    actual = collect_metrics_by_user(
        network.compute_hop_distances(
            create_device_usage_df(spark, *edges), sources_df, scratch
        )
    )

    assert actual == expected | dict.fromkeys(["ring1", "ring2"], (None, None))
    assert int(scratch.new_folder().uri.rpartition("-")[2]) < 40
