from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from riskline.operators.tiers import union_tiers
from riskline.plans.storage import merge_backfill_into_hot
from riskline.schemas import SCORED_PAYMENT_SCHEMA, schema
from riskline.sources.buffered import BufferedTable
from riskline.sources.files import Folder
from riskline.sources.scratch import Scratch
from riskline.sources.tables import SCORED_LAYOUT, FolderTable
from tests.support import (
    START_TIME,
    create_arrow_table,
    assert_same_rows,
    at,
    collect_by_key,
    list_data_files,
    frame,
    landed,
    payment,
    get_physical_plan,
    scored,
)


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, SCORED_PAYMENT_SCHEMA, records)


def make_scored_row_on_day(day: int, transaction_id: str, **fields) -> dict:
    return scored(transaction_id, event_time=at(days=day), **fields)


def list_partition_files(table_dir: Path, day: int) -> set[Path]:
    return {
        path
        for path in list_data_files(table_dir)
        if path.parent.name == f"event_date={at(days=day).date()}"
    }


def create_orphaned_task_output(table_dir: Path, *records: dict) -> None:
    """Simulate the output left when an application crashes after a task commit but before the job commit."""
    partition_dir = (
        table_dir
        / "_temporary/0/task_202503011200_0001_m_000000"
        / f"event_date={START_TIME.date()}"
    )
    partition_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(SCORED_PAYMENT_SCHEMA, records),
        partition_dir / "part-00000-dead.parquet",
    )


def test_append_splits_large_date_partition_across_tasks(spark, tmp_path):
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SCORED_PAYMENT_SCHEMA[2:]
    ]
    single_date_df = spark.range(200_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS transaction_id",
        "timestamp_micros(id) AS event_time",
        *null_exprs,
    )

    assert (
        FolderTable(spark, str(tmp_path), SCORED_LAYOUT).append(single_date_df)
        == 200_000
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(tmp_path))
        <= 100_000
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent DataFrame write."""
    original_init = DataFrameWriter.__init__
    plans = []

    def capture_plan_and_init(writer, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    return plans


def test_append_writes_one_file_per_date_for_scattered_and_colocated_rows(
    splitting, tmp_path
):
    rows_by_file = [
        [
            make_scored_row_on_day(0, f"scattered{day}"),
            make_scored_row_on_day(day, f"alone{day}"),
        ]
        for day in (1, 2, 3)
    ]
    rows_by_file[0].append(scored("undated", event_time=None))
    (tmp_path / "source").mkdir()
    for file_index, file_rows in enumerate(rows_by_file):
        pq.write_table(
            create_arrow_table(SCORED_PAYMENT_SCHEMA, file_rows),
            tmp_path / f"source/{file_index}.parquet",
        )
    source_df = splitting.read.parquet(f"{tmp_path}/source")
    hot_table = FolderTable(splitting, f"{tmp_path}/hot", SCORED_LAYOUT)

    assert hot_table.append(source_df) == 7

    assert_same_rows(hot_table.read(), source_df)
    assert [len(list_partition_files(tmp_path, day)) for day in range(4)] == [1] * 4


def test_union_tiers_prefers_hot_table_for_overlapping_dates(rows):
    history_df = union_tiers(
        rows(make_scored_row_on_day(1, "hot")),
        rows(
            make_scored_row_on_day(0, "cold"), make_scored_row_on_day(1, "superseded")
        ),
    )
    assert {key: row["tier"] for key, row in collect_by_key(history_df).items()} == {
        "hot": "hot",
        "cold": "archive",
    }


ROWS_WITH_DUPLICATES = [
    make_scored_row_on_day(0, "moved", risk_score=10),
    make_scored_row_on_day(1, "moved", risk_score=20),
    make_scored_row_on_day(1, "tied", device_id=None),
    make_scored_row_on_day(1, "tied", device_id="z"),
    make_scored_row_on_day(2, "copied"),
    make_scored_row_on_day(2, "copied"),
]
EXPECTED_COMPACTED_ROWS = [
    ROWS_WITH_DUPLICATES[1],
    ROWS_WITH_DUPLICATES[3],
    ROWS_WITH_DUPLICATES[4],
]


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, rows, tmp_path
):
    (tmp_path / "someone else's").write_text("kept")
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, _jvm=spark._jvm, _jsc=spark._jsc
    )

    with Scratch(stub_session) as scratch:
        Folder(spark, scratch.path("step")).write(rows(scored("a")))
        assert list_data_files(tmp_path)

    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(cluster_session)


def test_small_upserts_to_large_partition_are_buffered_until_flush_threshold(
    splitting, tmp_path
):
    key_columns = ["transaction_id"]
    table = BufferedTable(splitting, str(tmp_path), SCORED_LAYOUT, key_columns)
    ids = [f"{i * 2654435761 % 2**32:x}" for i in range(30_000)]

    def upsert(changed_ids: list[str], score: int) -> None:
        table.upsert(
            frame(
                splitting,
                SCORED_PAYMENT_SCHEMA,
                [
                    scored(transaction_id, risk_score=score)
                    for transaction_id in changed_ids
                ],
            ),
            key_columns,
        )

    def count_by_score(df) -> dict[int, int]:
        return dict(df.groupBy("risk_score").count().collect())

    upsert(ids, 0)
    original_files = list_partition_files(tmp_path, 0)
    upsert(ids[:2], 1)
    upsert([ids[0], "new"], 2)

    assert list_partition_files(tmp_path, 0) == original_files
    assert (
        count_by_score(table.read())
        == count_by_score(table.read([START_TIME.date()]))
        == {0: 29_998, 1: 1, 2: 2}
    )

    upsert(ids[10_000:], 3)

    assert (
        count_by_score(table.read())
        == count_by_score(splitting.read.parquet(str(tmp_path)))
        == {0: 9_998, 1: 1, 2: 2, 3: 20_000}
    )
