"""Score documents with a stupid-backoff n-gram model by joining against corpus-wide count tables.

A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, times a fixed
factor for each context word dropped (Brants et al., "Large language models in machine translation", 2007).

The model is one count table per order, partitioned by n-gram hash; it is never broadcast or collected.
Documents are grouped into shards. Each shard is exploded into n-grams, which are joined to the tables partition by
partition, and the resulting counts are converted to scores and summed per document. N-grams are deduplicated within
each shard before the shuffle, so frequent ones do not become hot keys. All n-grams for one (shard, partition) pair
are shuffled as a single packed row, which takes a third of the bytes of one row per n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from riskline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_binary_array,
    to_list_array,
    offsets_to_segment_ids,
)
from riskline.llm.words import NON_ALPHANUMERIC, TokenizedTexts, extend_ngram_hashes
from riskline.llm.workspace import kept, workspace
from riskline.sources.scratch import Scratch

ORDER = 3
BACKOFF = 0.4

_SHARD_BYTES = 6 << 20
_PARTITION_WORDS = 1_000_000
_LEAST_PARTITION_WORDS = 10_000
# Number of hash bytes used as an n-gram's key within its partition. Fewer than one in 10 ** 8 n-grams collides.
_KEY_BYTES = 6
_SHARD = "doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary, n_words long"
_SCORES = "doc_id long, n_words long, log10_score double, n_by_order array<long>"


@dataclass(frozen=True)
class NgramCounts:
    """Count tables (`partition`, `ngram`, `count`), one per order starting at 1, for a corpus of `n_words` words."""

    tables: tuple[DataFrame, ...]
    partitions: int
    n_words: int


def count_ngrams(
    docs_df: DataFrame, order: int = ORDER, min_count: int = 1
) -> NgramCounts:
    """Count n-grams up to `order` over the full text of every document, keeping those seen at least `min_count` times.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. N-grams never span
    documents, and duplicate rows are all counted. The tables are persisted until the application ends.
    """
    with workspace(docs_df.sparkSession) as scratch:
        return _counted(
            _build_shards(docs_df, scratch),
            order,
            min_count,
            Scratch(docs_df.sparkSession),
        )


def score_documents(
    docs_df: DataFrame, counts: NgramCounts, backoff: float = BACKOFF
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log10_score` (summed over words), `perplexity` and `n_by_order` for each row.

    `n_by_order[k]` is the number of words scored by a k-gram. Index 0 counts out-of-vocabulary words, which are
    scored as a word seen once, with one extra backoff. The first words of a text are not penalized for their shorter
    context. A null or empty text has no words, a `log10_score` of 0 and a null `perplexity`.
    """
    with workspace(docs_df.sparkSession) as scratch:
        return _score_shards(
            _build_shards(docs_df, scratch), counts, backoff, scratch, leave_out=False
        )


def score_leave_one_out(
    docs_df: DataFrame, order: int = ORDER, backoff: float = BACKOFF
) -> DataFrame:
    """Like `score_documents`, but score each row using the counts from all other rows.

    This allows scoring a corpus against itself, where a document's own n-grams would otherwise inflate its score.
    """
    with workspace(docs_df.sparkSession) as scratch:
        shards_df = _build_shards(docs_df, scratch)
        # An n-gram seen only once occurs in no other row, so pruning it does not affect any score.
        return _score_shards(
            shards_df,
            _counted(shards_df, order, 2, scratch),
            backoff,
            scratch,
            leave_out=True,
        )


def _build_shards(docs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Tokenize the texts once and materialize them as one row per shard, with a unique `shard` ID."""
    packed_df = docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        _pack_shards, _SHARD
    )
    return scratch.store(packed_df.withColumn("shard", monotonically_increasing_id()))


def _counted(
    shards_df: DataFrame, order: int, min_count: int, scratch: Scratch
) -> NgramCounts:
    if order < 1:
        raise ValueError("the order is at least 1")
    n_words = shards_df.agg(F.sum("n_words")).first()[0] or 0
    n_tasks = int(shards_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        1,
        math.ceil(n_words / _PARTITION_WORDS),
        min(4 * n_tasks, n_words // _LEAST_PARTITION_WORDS),
    )

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams, inverse_indices = np.unique(
            _unpack_integers(rows["ngrams"], _KEY_BYTES)[0], return_inverse=True
        )
        totals = np.bincount(
            inverse_indices, _unpack_integers(rows["counts"], 4)[0]
        ).astype(np.int64)
        is_frequent = totals >= min_count
        partition = pa.repeat(rows["partition"][0], np.count_nonzero(is_frequent))
        return pa.table(
            {
                "partition": partition,
                "ngram": ngrams[is_frequent],
                "count": totals[is_frequent],
            }
        )

    schema = "partition long, ngram long, count long"
    tables = (
        scratch.store(
            _count_shard_ngrams(shards_df, n, n_partitions)
            .groupBy("partition")
            .applyInArrow(sum_counts, schema)
        )
        for n in range(1, order + 1)
    )
    return NgramCounts(tuple(tables), n_partitions, n_words)


def _count_shard_ngrams(shards_df: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Count each shard's distinct n-grams of length `n`, packing them into one row per hash partition."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                shard = _Shard(batch, row_index)
                ngrams, counts = np.unique(shard.ngrams(n), return_counts=True)
                partition_ids = (
                    (ngrams >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
                ).view(np.int64)
                offsets = np.append(
                    np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(ngrams)
                )
                yield pa.record_batch(
                    {
                        "shard": pa.repeat(batch["shard"][row_index], len(offsets) - 1),
                        "partition": partition_ids[offsets[:-1]],
                        "ngrams": _pack_integers(ngrams, _KEY_BYTES, offsets),
                        "counts": _pack_integers(counts, 4, offsets),
                    }
                )

    return shards_df.drop("doc_ids").mapInArrow(
        explode_ngrams, "shard long, partition long, ngrams binary, counts binary"
    )


def _score_shards(
    shards_df: DataFrame,
    counts: NgramCounts,
    backoff: float,
    scratch: Scratch,
    leave_out: bool,
) -> DataFrame:
    order = len(counts.tables)
    n_words = counts.n_words
    count_bytes = n_words.bit_length() // 8 + 1

    def look_up_counts(exploded: pa.Table, table: pa.Table) -> pa.Table:
        keys, offsets = _unpack_integers(exploded["ngrams"], _KEY_BYTES)
        indices = pc.index_in(keys, table["ngram"].combine_chunks())
        packed = _pack_integers(
            table["count"].combine_chunks().take(indices).fill_null(0).to_numpy(),
            count_bytes,
            offsets,
        )
        return pa.table(
            {
                "shard": exploded["shard"],
                "partition": exploded["partition"],
                "counts": packed,
            }
        )

    def score_shard(shard: pa.Table, joined_counts: pa.Table) -> pa.Table:
        sorted_counts = joined_counts.sort_by(
            [("length", "ascending"), ("partition", "ascending")]
        )["counts"]
        scores = _Shard(shard, 0).scores(
            _unpack_integers(sorted_counts, count_bytes)[0],
            order,
            n_words,
            backoff,
            leave_out,
        )
        return pa.table({"doc_id": shard["doc_ids"][0].values, **scores})

    # The longest n-grams have the largest shuffle, so process them first, while disk usage is lowest.
    joined_dfs = [
        scratch.store(
            _count_shard_ngrams(shards_df, n, counts.partitions)
            .drop("counts")
            .groupBy("partition")
            .cogroup(counts_df.groupBy("partition"))
            .applyInArrow(look_up_counts, "shard long, partition long, counts binary")
        ).withColumn("length", lit(n))
        for n, counts_df in reversed(list(enumerate(counts.tables, 1)))
    ]
    by_shard = shards_df.groupBy("shard").cogroup(
        reduce(DataFrame.union, joined_dfs).groupBy("shard")
    )
    perplexity = F.pow(10, -try_divide("log10_score", "n_words")).alias("perplexity")
    scores_df = kept(by_shard.applyInArrow(score_shard, _SCORES))
    return scores_df.select(
        "doc_id", "n_words", "log10_score", perplexity, "n_by_order"
    )


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _SHARD_BYTES):
            words = TokenizedTexts.split(batch["text"][chunk], NON_ALPHANUMERIC)
            shard_offsets = np.array([0, len(words.counts)])
            # The codes' high bytes are mostly zero, so they compress well when stored contiguously.
            byte_planes = words.codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(batch["doc_id"][chunk], shard_offsets),
                    "lengths": to_list_array(words.counts, shard_offsets),
                    "vocabulary": [words.vocabulary_hashes().tobytes()],
                    "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
                    "n_words": [len(words.codes)],
                }
            )


class _Shard:
    """A decoded shard with each word's hash (`hashes`), document index (`doc`) and position in it (`place`)."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_index: int):
        byte_planes = np.frombuffer(
            zstandard.decompress(rows["codes"][row_index].as_py()), np.uint8
        ).reshape(4, -1)
        codes = sum(
            plane.astype(np.uint32) << 8 * byte_index
            for byte_index, plane in enumerate(byte_planes)
        )
        self.hashes = np.frombuffer(rows["vocabulary"][row_index].as_py(), np.uint64)[
            codes
        ]
        self.lengths = rows["lengths"][row_index].values.to_numpy()
        offsets = lengths_to_offsets(self.lengths)
        self.doc = offsets_to_segment_ids(offsets).astype(np.int32)
        self.place = (np.arange(len(codes)) - offsets[self.doc]).astype(np.int32)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word that has enough preceding context."""
        ngram_hashes = self.hashes
        for shift in range(1, n):
            ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], self.hashes[shift:])
        return ngram_hashes[self.place[n - 1 :] >= n - 1]

    def scores(
        self,
        joined_counts: np.ndarray,
        order: int,
        n_words: int,
        backoff: float,
        leave_out: bool,
    ) -> dict:
        """Compute per-document score columns from the counts of the distinct n-grams, sorted by length, then hash."""
        n_docs = len(self.lengths)
        context_counts = np.maximum(n_words - leave_out * self.lengths, 1)[self.doc]
        ratio = 1 / context_counts
        matched_order = np.zeros_like(self.doc)
        for n in range(1, order + 1):
            ngram_counts, joined_counts = self._counts(n, joined_counts, leave_out)
            is_known = (ngram_counts > 0) & (context_counts > 0)
            np.divide(ngram_counts, context_counts, out=ratio, where=is_known)
            matched_order[is_known] = n
            context_counts = np.roll(ngram_counts, 1)

        log_scores = np.log10(ratio) + (
            np.minimum(self.place + 1, order) - matched_order
        ) * math.log10(backoff)
        n_by_order = np.bincount(
            self.doc * (order + 1) + matched_order, minlength=n_docs * (order + 1)
        )
        return {
            "n_words": self.lengths,
            "log10_score": np.bincount(self.doc, log_scores, n_docs).astype(np.float64),
            "n_by_order": to_list_array(
                n_by_order, np.arange(n_docs + 1) * (order + 1)
            ),
        }

    def _counts(
        self, n: int, joined_counts: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of the n-gram ending at each word, and the rest of `joined_counts` for higher orders."""
        ngrams = self.ngrams(n)
        hash_order = np.argsort(ngrams)
        ngrams.sort()
        ngram_ids = np.zeros(len(ngrams), np.int32)
        np.cumsum(ngrams[1:] != ngrams[:-1], out=ngram_ids[1:])
        n_distinct = int(ngram_ids.max(initial=-1)) + 1
        has_count = (joined_counts[:n_distinct] > 0)[ngram_ids]
        end_positions = np.flatnonzero(self.place >= n - 1)[hash_order[has_count]]
        ngram_ids = ngram_ids[has_count]
        ngram_counts = np.zeros(len(self.doc), np.int64)
        ngram_counts[end_positions] = joined_counts[ngram_ids]
        if leave_out:
            pair_keys = (
                self.doc[end_positions].astype(np.int64) * n_distinct + ngram_ids
            )
            pair_order = np.argsort(pair_keys)
            in_doc_counts = np.diff(
                np.flatnonzero(np.diff(pair_keys[pair_order], prepend=-1)),
                append=len(pair_keys),
            )
            ngram_counts[end_positions[pair_order]] -= np.repeat(
                in_doc_counts, in_doc_counts
            )
        return ngram_counts, joined_counts[n_distinct:]


def _pack_integers(values: np.ndarray, width: int, offsets: np.ndarray) -> pa.Array:
    """Pack the low `width` bytes of each integer into one binary value per segment defined by `offsets`."""
    low_bytes = np.ndarray(len(values), f"V{width}", values.astype("<u8"), strides=8)
    return to_binary_array(low_bytes.tobytes(), offsets * width).cast(pa.binary())


def _unpack_integers(
    values: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into integers and offsets. Inverse of `_pack_integers`."""
    data, offsets = flatten_binary_array(values.combine_chunks())
    overlapping_view = np.ndarray(
        len(data) // width, "<i8", data + bytes(8), strides=width
    )
    return overlapping_view & (2 ** (8 * width) - 1), offsets // width
