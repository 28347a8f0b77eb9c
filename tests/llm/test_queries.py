"""Check the corpus queries against brute-force DuckDB SQL, and their models against ground-truth labels."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskline.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, data_dir

QUERY_SQL_PAIRS = [
    (queries.license_labels, queries_sql.LICENSE_NAME_MATCHES),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_WINDOW_HITS),
    (queries.quality_verdicts, queries_sql.TEXT_STATISTICS),
    (queries.near_duplicate_groups, queries_sql.SHINGLE_COMPONENTS),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write realistic documents and benchmark items with edge cases appended, and return the directory."""
    path = tmp_path_factory.mktemp("corpus")
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        edge_cases = [
            {id_column: 10_000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)]),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(statement).to_arrow_table()

    assert_same_rows(query(spark, folder).select(*expected.column_names), expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")

    held_out = (
        queries.predicted_languages(spark, data_dir("sf0.01"))
        .filter("held_out")
        .join(docs, "doc_id")
    )

    n_rows, accuracy, acceptance_rate = held_out.selectExpr(
        "count(1)", "avg(int(lang = lang_pred))", "avg(int(accepted))"
    ).first()
    assert 200 < n_rows < 300 and accuracy > 0.97 and acceptance_rate > 0.98


def test_quality_verdicts_agree_with_labels(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")

    assessed_df = (
        queries.quality_verdicts(spark, data_dir("sf0.01"))
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )

    retention_by_label = dict(
        assessed_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.95 and retention_by_label[0] < 0.35
