from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from riskline.llm import jaccard
from riskline.llm.jaccard import (
    jaccard_join,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_records


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    return {
        (left, right): (len(a & b), len(a | b))
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted([component_ids[left], component_ids[right]])
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate duplicates, near-duplicate clusters, an edit chain, texts sharing a passage and low-vocabulary texts."""
    rng = random.Random(10)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 2), 6
            )
        return words

    corpus = []
    for size, n_copies in ((90, 60), (40, 15), (12, 6), (200, 4)):
        base = generate_words(rng, size)
        corpus += [apply_random_edits(base, rng.randint(0, 3)) for _ in range(n_copies)]
    corpus.append(generate_words(rng, 100))
    for _ in range(25):
        corpus.append(apply_random_edits(corpus[-1], 1))
    passage = generate_words(rng, 50)
    corpus += [passage + generate_words(rng, rng.randint(1, 20)) for _ in range(30)]
    corpus += [generate_words(rng, rng.randint(1, 40), 2) for _ in range(40)] + [
        generate_words(rng, 80) for _ in range(20)
    ]
    rng.shuffle(corpus)
    return (
        [" ".join(words) for words in corpus]
        + EDGE_CASE_TEXTS
        + [text and text.upper() for text in EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"), [(4, 0.85, 256), (3, 0.7, 7)]
)
def test_groups_match_brute_force(
    spark, splitting, monkeypatch, texts, size, threshold, block_sets
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    shingle_sets = [shingles(text, size) for text in texts]
    docs = documents(spark if block_sets == 256 else splitting, texts)

    rows_by_id = collect_by_key(near_duplicate_groups(docs, size, threshold), "doc_id")

    assert [rows_by_id[doc_id]["n_shingles"] for doc_id in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    expected = find_connected_components(
        len(texts), brute_force_similar_pairs(shingle_sets, threshold)
    )
    assert [
        rows_by_id[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == expected


def test_links_and_link_counts_match_brute_force(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 9)
    shingle_sets = [shingles(text, 5) for text in texts]
    expected_links = brute_force_similar_pairs(shingle_sets, 0.8)

    result = jaccard_join(documents(spark, texts))

    representatives = {shingle_sets.index(shingle_set) for shingle_set in shingle_sets}
    assert sorted(
        tuple(row.values()) for row in collect_records(result.links)
    ) == sorted(
        (*pair, *sizes)
        for pair, sizes in expected_links.items()
        if representatives.issuperset(pair)
    )
    counts = {
        doc_id: row["n_links"]
        for doc_id, row in collect_by_key(result.link_counts(), "doc_id").items()
    }
    assert counts == {
        doc_id: sum(doc_id in pair for pair in expected_links)
        for doc_id in range(len(texts))
    }


def test_large_near_duplicate_clusters_skip_pairwise_block_comparison(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    rng = random.Random(3)
    shared_words = generate_words(rng, 170)
    # Three versions of a text, similar enough to share posting lists but below the Jaccard threshold.
    versions = [shared_words + generate_words(rng, 30) for _ in range(3)]
    texts = [
        " ".join([*version, f"copy{i}"]) for version in versions for i in range(200)
    ]
    runner = jaccard._JaccardJoinRunner(documents(spark, texts), 5, 0.8, scratch)

    blocks = runner.in_blocks(runner.with_clusters(runner.families()))
    tasks = runner.of_blocks(
        blocks, lambda sets, _: pa.table({"sets": [len(sets)]}), "sets long"
    )

    assert sum(row["sets"] for row in collect_records(tasks)) <= len(texts)


def test_duplicate_id_merges_components_of_all_its_texts(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (5, "a"),
        (5, "b"),
        (5, "c"),
        (5, None),
        (7, "c"),
        (8, "d"),
        (None, "a"),
        (None, "d"),
    ]

    actual = {
        (row["doc_id"], row["component_id"])
        for row in collect_records(
            near_duplicate_groups(create_documents_df(spark, rows))
        )
    }

    assert actual == {(1, 1), (2, 1), (5, 1), (7, 1), (8, 8), (None, 1), (None, 8)}


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c f g"),
        (4, "q"),
        (4, "q"),
        (5, "Q"),
        (None, "q"),
    ]
    rows += [
        (6, None),
        (7, None),
        (8, ""),
        (9, long_text + " end"),
        (10, "start " + long_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "count", "set", "size"
    )

    deduplicated_df = remove_near_duplicates(docs, shingle_words=1)

    assert deduplicated_df.columns == docs.columns
    # The similarity of documents 1 and 2 is exactly at the threshold.
    assert sorted(
        (row["doc_id"] for row in collect_records(deduplicated_df)), key=str
    ) == [1, 3, 4, 6, 7, 8, 9, None]


def test_empty_table_has_no_groups(spark):
    assert collect_records(near_duplicate_groups(documents(spark, []))) == []
