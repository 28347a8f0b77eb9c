"""Tests that skew-aware operators match brute-force results and distribute hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from riskline.operators import dedup, features, skew
from riskline.operators.nearby import with_range_aggregates
from riskline.operators.running import (
    Frame,
    Running,
    with_previous_row,
    with_running_aggregates,
)
from riskline.operators.skew import (
    SLICE_ROWS_SETTING,
    HotKeys,
    apply_by_group_size,
    broadcast_or_salted_join,
    skew_aware_join,
    prefilter_by_keys,
    with_group_aggregates,
)
from riskline.sizes import is_small
from riskline.sources.scratch import Scratch
from tests.support import at, collect_by_key, frame, collect_records, create_session

SCHEMA = "id long, key string, position long, value long"


def make_skewed_rows() -> list[dict]:
    """Generate rows with two hot keys among low-frequency keys, and many ties at one position."""
    rng = Random(1)
    return [
        {
            "id": i,
            "key": rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(30)}"]),
            "position": rng.choice([7, rng.randint(-40, 40)]),
            "value": rng.choice([None, rng.randint(-9, 9), rng.randint(-9, 9)]),
        }
        for i in range(300)
    ]


SKEWED_ROWS = make_skewed_rows()


@pytest.fixture
def cluster(spark):
    """Return a session with many shuffle partitions and no AQE coalescing, so per-task load is observable."""
    settings = {
        SLICE_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    return create_session(spark, settings)


@pytest.fixture
def short_tasks(monkeypatch):
    """Lower the target task size to 1,000 rows of `spark.range`."""
    monkeypatch.setattr("riskline.sizes._SORT_BYTES", 8_000)


def create_hot_key_df(spark, position_expr: str = "id"):
    key_expr = "IF(id % 3 = 0, -1, id div 9) AS key"
    return spark.range(90_000, numPartitions=16).selectExpr(
        "id", key_expr, f"{position_expr} AS position"
    )


def to_landed_payments(df, transaction_id_expr: str):
    """Build a synthetic landed payment for each row, using `id` as the amount."""
    return df.selectExpr(
        "id AS ingest_id",
        f"string({transaction_id_expr}) AS transaction_id",
        "'u1' AS user_id",
        "timestamp_millis(id) AS event_time",
        "double(id) AS amount",
    )


def get_max_partition_share(df, required_column: str) -> float:
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max(required_column))
        .collect()
    )
    return max(row.size for row in sizes) / sum(row.size for row in sizes)


def test_hot_key_detection_runs_only_on_large_inputs(spark, splitting):
    assert is_small(frame(spark, SCHEMA, SKEWED_ROWS))
    assert not is_small(spark.range(10**9))
    assert HotKeys.find(frame(spark, SCHEMA, SKEWED_ROWS), ["key"]).table is None

    hot_keys = HotKeys.find(frame(splitting, SCHEMA, SKEWED_ROWS), ["key"])

    assert {row["key"] for row in collect_records(hot_keys.table)} == {"hot", "warm"}


@pytest.mark.parametrize(("partitions", "hot"), [(4, {-1}), (64, {-1, -2})])
def test_hot_key_threshold_depends_on_partition_count(spark, partitions, hot):
    session = create_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id END AS key"
    )

    actual = HotKeys.find(
        session.range(9_000_000, numPartitions=8).selectExpr(key_expr), ["key"]
    )

    assert {row["key"] for row in collect_records(actual.table)} == hot


@pytest.mark.parametrize("limit", [1, 2], ids=["too many to broadcast", "few"])
def test_apply_by_group_size_routes_whole_groups(splitting, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    tag_ordinary, tag_large = (
        lambda df, route=route: df.withColumn("way", lit(route))
        for route in ("ordinary", "large")
    )

    actual = collect_by_key(
        apply_by_group_size(
            frame(splitting, SCHEMA, SKEWED_ROWS), ["key"], 8, tag_ordinary, tag_large
        ),
        "id",
    )

    assert actual == {
        row["id"]: row
        | {
            "way": (
                "large" if limit == 1 or row["key"] in ("hot", "warm") else "ordinary"
            )
        }
        for row in SKEWED_ROWS
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(splitting, how):
    df = frame(
        splitting, SCHEMA, SKEWED_ROWS + [{"id": -n, "key": None} for n in range(1, 20)]
    )
    lookup_rows = [{"key": key, "name": "x"} for key in ("hot", "cold3", "other", None)]
    lookup_df = frame(splitting, "key string, name string", lookup_rows)

    assert collect_by_key(
        skew_aware_join(df, lookup_df, ["key"], how), "id"
    ) == collect_by_key(df.join(lookup_df, "key", how), "id")


@pytest.mark.parametrize("limit", [1, 100])
def test_broadcast_or_salted_join_is_correct_above_and_below_broadcast_limit(
    splitting, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = frame(splitting, SCHEMA, SKEWED_ROWS)
    group_sizes = Counter(row["key"] for row in SKEWED_ROWS)

    actual = collect_by_key(
        broadcast_or_salted_join(df, df.groupBy("key").count(), ["key"]), "id"
    )

    assert actual == {
        row["id"]: row | {"count": group_sizes[row["key"]]} for row in SKEWED_ROWS
    }


def test_group_aggregates(either):
    group_sizes = Counter(row["key"] for row in SKEWED_ROWS)

    totals_df = with_group_aggregates(
        frame(either, SCHEMA, SKEWED_ROWS), ["key"], size=count("*")
    )

    assert collect_by_key(totals_df, "id") == {
        row["id"]: row | {"size": group_sizes[row["key"]]} for row in SKEWED_ROWS
    }


def test_running_aggregates(either):
    frame_predicates = {
        Frame.EARLIER: int.__lt__,
        Frame.SO_FAR: int.__le__,
        Frame.LATER: int.__gt__,
    }
    python_aggregates = {F.sum: sum, F.min: min, F.max: max}
    measures = {
        f"{aggregate.__name__}_{window_frame.name}": Running(
            aggregate, col("value"), window_frame
        )
        for aggregate in python_aggregates
        for window_frame in Frame
    }

    actual = collect_by_key(
        with_running_aggregates(
            frame(either, SCHEMA, SKEWED_ROWS), ["key"], ["position"], **measures
        ),
        "id",
    )

    assert len(actual) == len(SKEWED_ROWS)
    for row in SKEWED_ROWS:
        group_rows = [
            other
            for other in SKEWED_ROWS
            if other["key"] == row["key"] and other["value"] is not None
        ]
        for name, measure in measures.items():
            values = [
                other["value"]
                for other in group_rows
                if frame_predicates[measure.frame](other["position"], row["position"])
            ]
            assert actual[row["id"]][name] == (
                python_aggregates[measure.aggregate](values) if values else None
            )


def test_previous_row(either):
    actual = collect_by_key(
        with_previous_row(
            frame(either, SCHEMA, SKEWED_ROWS), ["key"], ["position", "id"], ["value"]
        ),
        "id",
    )

    previous_by_key = {}
    for row in sorted(SKEWED_ROWS, key=lambda row: (row["position"], row["id"])):
        assert actual[row["id"]]["previous"] == previous_by_key.get(row["key"])
        previous_by_key[row["key"]] = {
            name: row[name] for name in ("position", "id", "value")
        }


@pytest.mark.parametrize("offsets", [(-6, -1), (1, 4), (-3, 3), (0, 0)])
def test_range_aggregates(either, offsets):
    events = [
        {
            "id": row["id"],
            "user_id": row["key"],
            "event_time": at(microseconds=row["position"]),
            "value": row["value"],
        }
        for row in SKEWED_ROWS
    ]
    df = frame(
        either, "id long, user_id string, event_time timestamp, value long", events
    )
    distinct_counts = {"kinds": col("value").cast("string")}
    min_max_aggregates = {"top": (F.max, col("value"))}

    with Scratch(either) as scratch:
        actual = collect_by_key(
            with_range_aggregates(
                df.drop("value"),
                df,
                offsets,
                distinct_counts,
                min_max_aggregates,
                scratch,
            ),
            "id",
        )

    for row in SKEWED_ROWS:
        values_in_range = {
            other["value"]
            for other in SKEWED_ROWS
            if other["key"] == row["key"]
            and offsets[0] <= other["position"] - row["position"] <= offsets[1]
        } - {None}
        assert (actual[row["id"]]["kinds"], actual[row["id"]]["top"]) == (
            len(values_in_range),
            max(values_in_range, default=None),
        )


@pytest.mark.parametrize(
    "position", ["id", "0"], ids=["spread in time", "all at one instant"]
)
def test_running_aggregates_split_hot_key_across_partitions(cluster, position):
    running_count = Running(F.sum, lit(1), Frame.SO_FAR)
    df = with_running_aggregates(
        create_hot_key_df(cluster, position),
        ["key"],
        ["position"],
        so_far=running_count,
    )
    assert get_max_partition_share(df, "so_far") < 0.12


def test_join_and_group_aggregates_split_hot_key_across_partitions(cluster):
    df = create_hot_key_df(cluster)
    assert (
        get_max_partition_share(
            skew_aware_join(df, df.groupBy("key").count(), ["key"]), "count"
        )
        < 0.12
    )
    assert (
        get_max_partition_share(
            with_group_aggregates(df, ["key"], total=F.sum("id")), "total"
        )
        < 0.12
    )


@pytest.mark.parametrize(
    ("add_features", "needed"),
    [
        (features.with_trailing_activity, "tx_count_5m"),
        (features.with_user_history, "is_new_device"),
    ],
)
def test_features_split_hot_user_across_partitions(cluster, add_features, needed):
    payments_df = create_hot_key_df(cluster).selectExpr(
        "string(key) AS user_id",
        "timestamp_millis(position) AS event_time",
        "1D AS amount",
        *[f"'x' AS {field}" for field in ("payment_status", "country", "device_id")],
    )
    assert get_max_partition_share(add_features(payments_df), needed) < 0.12


@pytest.mark.parametrize(
    "key", ["id div 9", "IF(id % 3 = 0, -1, id div 9)"], ids=["even", "one hot key"]
)
def test_running_aggregate_parallelism_scales_with_input_size(cluster, key):
    def count_tasks(rows_per_core: int) -> int:
        source_df = cluster.range(
            rows_per_core * cluster.sparkContext.defaultParallelism
        ).filter("id < 9000")
        running_count = Running(F.sum, lit(1), Frame.SO_FAR)
        totals_df = with_running_aggregates(
            source_df.selectExpr("id", f"{key} AS key"),
            ["key"],
            ["id"],
            so_far=running_count,
        )
        return totals_df.rdd.getNumPartitions()

    assert count_tasks(16_000_000) == 2 * count_tasks(8_000_000)


@pytest.mark.parametrize(
    "limit",
    [1, skew.MAX_BROADCAST_ROWS],
    ids=["too many resends to broadcast", "few resends"],
)
def test_deduplication_parallelism_scales_with_input_size(
    cluster, short_tasks, monkeypatch, limit
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_ROWS", limit)

    def count_tasks(rows_per_core: int) -> int:
        landed_df = to_landed_payments(
            cluster.range(rows_per_core * cluster.sparkContext.defaultParallelism),
            "id div 2",
        )
        with Scratch(cluster) as scratch:
            # Each task writes one file, so the file count equals the task count.
            return len(
                dedup.materialize_unique_payments(
                    landed_df, scratch, ["transaction_id", "amount"]
                ).inputFiles()
            )

    assert count_tasks(4_000) == 2 * count_tasks(2_000) > 0


def test_deduplication_keeps_first_ingested_row_for_regular_and_hot_keys(
    cluster, short_tasks
):
    landed_df = to_landed_payments(create_hot_key_df(cluster), "nullif(key, 5)")
    expected = {("-1", 0.0, 30_000)} | {
        (str(key), 9.0 * key + 1, 6) for key in range(10_000) if key != 5
    }

    first_ingested = (
        dedup.get_first_ingested(landed_df, ["amount"])
        .select("transaction_id", "amount", "copies")
        .collect()
    )
    with Scratch(cluster) as scratch:
        unique_payments = dedup.materialize_unique_payments(
            landed_df, scratch, ["transaction_id", "amount"]
        ).collect()

    assert sorted(first_ingested) == sorted(expected)
    assert sorted(unique_payments) == sorted(row[:2] for row in expected)


def test_aggregate_high_cardinality_keeps_hot_key_distributed(cluster, short_tasks):
    aggregation_input_df = skew.aggregate_high_cardinality(
        create_hot_key_df(cluster), ["key"], lambda df: df
    )
    assert get_max_partition_share(aggregation_input_df, "id") < 0.12


def test_get_first_ingested_supports_streaming_input(spark):
    landed_df = to_landed_payments(
        spark.readStream.format("rate").load().selectExpr("value AS id"), "id"
    )
    assert dedup.get_first_ingested(landed_df, ["amount"]).isStreaming


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(cluster):
    df = cluster.range(500_000).selectExpr("string(id) AS key")

    filtered_df = prefilter_by_keys(
        df, cluster.range(0, 600_000, 100).selectExpr("string(id) AS key")
    )

    assert (
        filtered_df.filter("key % 100 = 0").count()
        == 5_000
        <= filtered_df.count()
        < 5_010
    )
    assert filtered_df.rdd.getNumPartitions() == df.rdd.getNumPartitions()


def test_fits_broadcast_rejects_wide_rows_despite_low_row_count(cluster):
    assert skew.fits_broadcast(cluster.range(100))
    assert not skew.fits_broadcast(
        cluster.range(100).selectExpr("repeat('x', 1000000) AS wide")
    )
