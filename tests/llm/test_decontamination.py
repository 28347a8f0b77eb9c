from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskline.llm.decontamination import find_contamination, remove_contaminated
from riskline.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    collect_sorted_column,
    frame,
    get_physical_plan,
    collect_records,
)


def benchmark(spark, items):
    return frame(
        spark,
        "item_id long, text string",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window, len(item))
        windows = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions |= set(range(start, start + size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_item_ids)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_contamination_matches_brute_force_for_any_block_size(spark):
    rng = random.Random(5)
    items = [
        (item_id, " ".join(generate_words(rng, rng.randint(3, 30), 4)))
        for item_id in range(14)
    ]
    items += [
        (None, "Two, WORDS"),
        (3, items[9][1]),
        (20, None),
        (21, "..."),
        (22, "same " * 9),
        items[0],
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_words(rng, rng.randint(0, 60), 5)) for _ in range(150)
    ]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, items)

    rows_by_id = collect_by_key(
        find_contamination(docs, benchmark_df, window=6), "doc_id"
    )

    expected = [brute_force_contamination(text, items, 6) for text in texts]
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for _, row in sorted(rows_by_id.items())
    ] == expected
    assert (
        collect_by_key(
            find_contamination(docs, benchmark_df, window=6, block_bytes=500), "doc_id"
        )
        == rows_by_id
    )
    clean_ids = [doc_id for doc_id, (_, n_hit, _) in enumerate(expected) if not n_hit]
    assert 20 < len(clean_ids) < 140
    for block_bytes in (500, 10_000):
        assert (
            collect_sorted_column(
                remove_contaminated(docs, benchmark_df, 6, block_bytes), "doc_id"
            )
            == clean_ids
        )


def test_locates_longest_match_and_ignores_nine_word_overlap(spark):
    item = [f"w{i}" for i in range(30)]
    texts = [
        "a b " + " ".join(item[5:25]).upper() + " c",
        " ".join(item[:9]),
        " ".join(item[9:18]),
    ]
    texts.append("filler " * 300_000 + "-".join(item[-10:]))

    result = find_contamination(
        documents(spark, texts), benchmark(spark, [(7, " ".join(item))])
    )

    assert [
        row["matches"] for _, row in sorted(collect_by_key(result, "doc_id").items())
    ] == [
        [{"start": 2, "n_words": 20, "item_id": "7", "item_start": 5}],
        [],
        [],
        [{"start": 300_000, "n_words": 10, "item_id": "7", "item_start": 20}],
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_tables_null_or_duplicate_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")]),
        "found",
        "text_key",
    )
    items = benchmark(spark, [(1, "a b"), (2, "d")])

    assert sorted(
        row["n_hit"] for row in collect_records(find_contamination(docs, items))
    ) == [0, 2, 2, 2]
    for block_bytes in (1, 100):
        assert collect_records(
            remove_contaminated(docs, items, block_bytes=block_bytes)
        ) == collect_records(docs.filter("text = 'c'"))
    assert remove_contaminated(docs, benchmark(spark, [])).count() == 4
    assert collect_records(find_contamination(documents(spark, []), items)) == []
