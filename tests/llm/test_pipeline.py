from __future__ import annotations

import random

import corpus_pipeline
import pytest

from riskline.llm.pieces import decode, load_model
from tests.llm.corpus import (
    documents,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, frame, collect_records

RNG = random.Random(4)
ITEM, FIRST, SECOND = (" ".join(generate_words(RNG, 120, 200)) for _ in range(3))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items = frame(spark, "item_id long, text string", [{"item_id": 1, "text": ITEM}])
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    # The card number is synthetic test data.
    texts = [
        FIRST,
        FIRST.upper(),
        f"{FIRST} abc",
        f"{SECOND} 4111111111111111",
        f"abc {ITEM[:60]}",
        None,
        "",
        "1 2 3",
    ]
    documents(spark, texts, lang="en").write.parquet(f"{folder}/documents.parquet")

    rows_by_id = collect_by_key(
        decode(corpus_pipeline.run(spark, folder), load_model()), "doc_id"
    )

    assert sorted(rows_by_id) == [0, 3]
    assert rows_by_id[0]["text"] == FIRST
    assert (
        rows_by_id[3]["text"][:-15] == texts[3][:-15]
        and rows_by_id[3]["text"] != texts[3]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, FIRST), (1, FIRST), (None, SECOND * 300), (2, None)]],
    ids=["empty", "odd"],
)
def test_stages_preserve_input_schema(spark, folder, scratch, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "score",
        "component_id",
        "matches",
        "token_ids",
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES

    for _, stage in filter_stages:
        output_df = scratch.store(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        docs = output_df

    assert [
        row["round_trip"] for row in collect_records(encode(spark, docs, folder))
    ] == [True, True][: len(rows)]
