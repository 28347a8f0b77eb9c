"""Detect and remove training documents that contain benchmark text.

Each task splits its documents into shards and builds a suffix array over each shard's words. Every suffix of every
benchmark item is binary-searched in every shard, which gives the longest verbatim matches and their locations
(Lee et al., "Deduplicating training data makes language models better", 2022). The corpus is never shuffled.
The benchmark is broadcast in blocks of bounded size, and each block takes one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A match must span at
least `window` words, or the entire item if the item is shorter than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode_outer,
    get,
    inline,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from riskline.llm.batches import (
    to_list_array,
    dictionary_encode,
    offsets_to_segment_ids,
    concat_ranges,
    to_struct_array,
    make_text_udf,
)
from riskline.llm.expressions import total
from riskline.llm.suffix_array import ABSENT, SuffixArray
from riskline.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from riskline.operators.skew import skew_aware_join
from riskline.sources.scratch import Scratch

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
_SHARD_BYTES = 4 << 20
_SEARCH_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " matches array<struct<start: long, n_words: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find verbatim matches between each document and the `benchmark` items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a match), `contaminated`, `item_ids` (all matched
    items, as sorted distinct strings) and `matches`. `matches` excludes matches contained in a longer one and is
    sorted by `start` in the document. Each has its `n_words` and the smallest matching `item_id` and `item_start`.

    Null and empty texts, on either side, have no words and match nothing. A null `item_id` is treated as the empty
    string, and items that share an id count as one. There is one output row per input row, regardless of `doc_id`.
    """
    first_block, remaining_blocks = _split_first_block(
        _broadcast_blocks(benchmark, block_bytes)
    )
    if remaining_blocks is None:
        results = docs.select(
            "doc_id", _search_block(first_block, window).alias("found")
        ).select("doc_id", "found.*")
    else:
        merged = _merge_block_results(
            _search_in_passes(docs, chain([first_block], remaining_blocks), window)
        )
        results = skew_aware_join(
            docs.select("doc_id", _text_key().alias("text_key")), merged, ["text_key"]
        )
    return results.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        (size("matches") > 0).alias("contaminated"),
        "item_ids",
        "matches",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match."""
    first_block, remaining_blocks = _split_first_block(
        _broadcast_blocks(benchmark, block_bytes)
    )
    if remaining_blocks is None:
        return docs.where(size(_search_block(first_block, window)["matches"]) == 0)
    contaminated_keys = (
        _search_in_passes(docs, chain([first_block], remaining_blocks), window)
        .where(size("matches") > 0)
        .select("text_key")
    )
    return docs.join(
        contaminated_keys, _text_key() == contaminated_keys["text_key"], "left_anti"
    )


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the items in one or more blocks of at most `block_bytes`. An oversized item gets its own block."""
    sc = benchmark.sparkSession.sparkContext
    item_id_col = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.where(col("text").isNotNull()).select(
        item_id_col, col("text").cast("binary")
    )
    block, size_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        size_bytes += len(item_id) + len(text) + 1
        if block and size_bytes > block_bytes:
            yield sc.broadcast(_build_block(block))
            block = []
            size_bytes = len(item_id) + len(text) + 1
        block.append((item_id, bytes(text)))
    yield sc.broadcast(_build_block(block))


def _split_first_block(
    blocks: Iterator[Broadcast],
) -> tuple[Broadcast, Iterator[Broadcast] | None]:
    first, second = next(blocks), next(blocks, None)
    return first, None if second is None else chain([second], blocks)


def _build_block(items: list[tuple[str, bytes]]) -> dict:
    """Encode the items' words in id order, terminating each item with `ABSENT`, and add per-position metadata."""
    items = sorted(set(items))
    words = TokenizedTexts.split(
        pa.array([text for _, text in items], pa.binary()), NON_ALPHANUMERIC
    )
    id_codes, ids = dictionary_encode(
        pa.array([item_id for item_id, _ in items], pa.string())
    )
    offsets = words.bounds + np.arange(len(items) + 1)
    item_by_position = offsets_to_segment_ids(offsets)
    return {
        "vocabulary": words.vocabulary,
        "ids": ids,
        "codes": np.insert(words.codes, words.bounds[1:], ABSENT).astype(np.int32),
        "id_number": id_codes[item_by_position].astype(np.int32),
        "item_start": (
            np.arange(len(item_by_position)) - offsets[item_by_position]
        ).astype(np.int32),
        "item_words": words.counts[item_by_position].astype(np.int32),
    }


def _search_block(block: Broadcast, window: int) -> Column:
    if window < 1:
        raise ValueError("a window has at least one word")
    return make_text_udf(
        lambda texts: _search_shard(texts, block.value, window),
        _SEARCH_RESULT_SCHEMA,
        _SHARD_BYTES,
    )("text")


def _search_shard(texts: pa.Array, block: dict, window: int) -> pa.Array:
    words = TokenizedTexts.split(texts, NON_ALPHANUMERIC)
    doc_indices = np.arange(len(texts) + 1)
    doc_offsets = words.bounds + doc_indices
    doc_by_position = offsets_to_segment_ids(doc_offsets)
    # Terminate each document with a unique sentinel so that matches can't cross document boundaries.
    suffix_array = SuffixArray(
        np.insert(
            words.codes, words.bounds[1:], len(words.vocabulary) + doc_indices[:-1]
        )
    )
    shard_codes = (
        pc.index_in(block["vocabulary"], words.vocabulary).fill_null(ABSENT).to_numpy()
    )
    query = np.append(shard_codes, ABSENT)[block["codes"]]

    match_lengths = np.zeros_like(doc_by_position)
    query_starts = np.zeros_like(doc_by_position)
    doc_item_pairs = [np.empty((0, 2), np.int64)]
    for length, starts, low, high in suffix_array.search(query):
        min_lengths = np.minimum(block["item_words"][starts], window)
        starts, low, high, min_lengths = (
            values[length >= min_lengths] for values in (starts, low, high, min_lengths)
        )
        # Suffixes with a common prefix have the same occurrences, so deduplicate their ranges before expanding them.
        range_starts, first_indices = np.unique(low, return_index=True)
        range_sizes = high[first_indices] - range_starts
        positions = suffix_array.order[concat_ranges(range_starts, high[first_indices])]
        match_lengths[positions], query_starts[positions] = length, np.repeat(
            starts[first_indices], range_sizes
        )
        if (is_min_length := min_lengths == length).any():
            doc_hits = pd.DataFrame(
                {
                    "passage": np.repeat(range_starts, range_sizes),
                    "doc": doc_by_position[positions],
                }
            )
            item_hits = pd.DataFrame(
                {
                    "passage": low[is_min_length],
                    "item": block["id_number"][starts[is_min_length]],
                }
            )
            pairs = doc_hits.drop_duplicates().merge(item_hits.drop_duplicates())
            doc_item_pairs.append(pairs[["doc", "item"]].drop_duplicates().to_numpy())

    positions = np.flatnonzero(match_lengths)
    ends = positions + match_lengths[positions]
    positions = positions[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
    matches = to_struct_array(
        start=positions - doc_offsets[doc_by_position[positions]],
        n_words=match_lengths[positions],
        item_id=block["ids"].take(block["id_number"][query_starts[positions]]),
        item_start=block["item_start"][query_starts[positions]].astype(np.int64),
    )
    matched_docs, matched_items = np.unique(np.concatenate(doc_item_pairs), axis=0).T
    return to_struct_array(
        n_words=words.counts,
        item_ids=to_list_array(
            block["ids"].take(matched_items), np.searchsorted(matched_docs, doc_indices)
        ),
        matches=to_list_array(matches, np.searchsorted(positions, doc_offsets)),
    )


def _text_key() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _search_in_passes(
    docs: DataFrame, blocks: Iterable[Broadcast], window: int
) -> DataFrame:
    """Search `docs` once per block and materialize the results, keyed by `text_key`.

    The first pass writes a row for every text; later passes write rows only for texts with a match.
    """
    folder = Scratch(docs.sparkSession).new_folder()
    for block_index, block in enumerate(blocks):
        block_results = docs.select(
            _text_key().alias("text_key"), _search_block(block, window).alias("found")
        )
        # Drop rows with a generator, because a filter would make Spark evaluate the search UDF twice.
        rows_to_emit = when(
            lit(block_index == 0) | (size("found.matches") > 0), array("found")
        )
        results = folder.write(
            block_results.select("text_key", inline(rows_to_emit)), "append"
        )
        block.destroy()
    return results


def _merge_block_results(block_results: DataFrame) -> DataFrame:
    """Merge per-block results into one row per text, equivalent to searching a single block."""
    end = col("start") + col("n_words")
    window_spec = Window.partitionBy("text_key").orderBy(
        "start", desc("n_words"), "item_id", "item_start"
    )
    matches = (
        block_results.select("text_key", inline("matches"))
        .distinct()
        .withColumn(
            "covered",
            F.max(end).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(end > coalesce("covered", lit(0)))
        .groupBy("text_key")
        .agg(
            sort_array(
                collect_list(struct("start", "n_words", "item_id", "item_start"))
            ).alias("matches")
        )
    )
    items = (
        block_results.select(
            "text_key", "n_words", explode_outer("item_ids").alias("item_id")
        )
        .groupBy("text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return items.join(matches, "text_key", "left").withColumn(
        "matches", coalesce("matches", array())
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Match starts and ends must both be ascending."""

    def non_overlapping_length(match: Column, index: Column) -> Column:
        return least(
            match["n_words"], get(matches, index + 1)["start"] - match["start"]
        )

    return total(transform(matches, non_overlapping_length))
