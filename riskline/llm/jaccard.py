"""Exact Jaccard similarity join on word shingles, and near-duplicate removal.

A document's shingle set is its distinct n-grams of `shingle_words` words, or its whole word sequence if shorter.
Words are split on ASCII whitespace, with A to Z lower-cased; shingles are compared by 64-bit hashes. Two documents
are linked if their Jaccard similarity is at least `threshold`, compared in integer arithmetic. None of these steps
introduces false negatives:

1. Deduplicate identical sets, and prune sets with too many shingles that occur in no other set.
2. Apply prefix filtering: with shingles ordered by ascending frequency, linked sets must share a prefix token.
3. Group sets on the same long posting list into a family, and split it into blocks of bounded size. Each list holds
   one entry per block, and a block pair is skipped if size and positional filters rule out any link between them.
   When only groups are needed, pairs within a cluster (sets already known to be connected) are skipped too.
4. Join each remaining block pair in a single task, using `set_blocks`.

A null or empty text has an empty set and no links. Rows with the same `doc_id` are treated as one document, with
the links of all its texts. A row with a null id is ignored, except as an exact duplicate of a document with an id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from riskline.llm import set_blocks
from riskline.llm.batches import (
    SMALL_BATCH_CONFIG,
    lengths_to_offsets,
    to_list_array,
    sum_segments,
    to_struct_array,
    make_text_udf,
)
from riskline.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    extend_ngram_hashes,
    count_remaining_words,
)
from riskline.llm.workspace import kept, workspace
from riskline.operators.graph import connected_components
from riskline.operators.skew import (
    fits_broadcast,
    broadcast_or_salted_join,
    skew_aware_join,
)
from riskline.session import default_settings
from riskline.sources.scratch import Scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate limits on the sets and shingles per block. A single large set can exceed the shingle limit.
BLOCK_SETS = 256
BLOCK_SHINGLES = 128_000
# Number of MinHash bucket leaders that each set in a large family is compared with. Affects performance only.
LOTS = 3

_CHUNK_BYTES = 2 << 20
_FINGERPRINT = ["high", "low"]


@dataclass(frozen=True)
class JaccardJoin:
    """The result of a Jaccard join, with exact duplicates collapsed into one representative.

    `members` has a row per input row: `doc_id`, `n_shingles` and `representative_id`, the smallest id with the same
    non-empty set. `links` has each linked pair of representatives: `left_id < right_id`, `n_common`, `n_union`.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents linked to each, including exact duplicates."""
        group_sizes = self.members.groupBy("representative_id").agg(
            count("doc_id").alias("copies")
        )
        directed_edges = self.links.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (own_id, representative_id)"
        )
        counts = (
            skew_aware_join(directed_edges, group_sizes, ["representative_id"])
            .selectExpr("own_id AS representative_id", "copies")
            .union(group_sizes.selectExpr("representative_id", "copies - 1"))
            .groupBy("representative_id")
            .agg(F.sum("copies").alias("n_links"))
        )
        members_with_counts = skew_aware_join(
            self.members, counts, ["representative_id"], "left"
        )
        return members_with_counts.select(
            *self.members.columns, coalesce("n_links", lit(0)).alias("n_links")
        )


def jaccard_join(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> JaccardJoin:
    """Find all document pairs with a Jaccard similarity of at least `threshold`.

    Links grow quadratically with the number of near duplicates; `near_duplicate_groups` is cheaper if groups suffice.
    """
    with workspace(docs.sparkSession) as scratch:
        runner = _JaccardJoinRunner(docs, shingle_words, threshold, scratch)
        blocks = runner.in_blocks(_with_null_cluster(runner.families()))
        links = runner.of_blocks(
            blocks,
            set_blocks.links,
            "left_id long, right_id long, n_common long, n_union long",
        )
        return JaccardJoin(
            kept(runner.members), kept(links.filter("left_id < right_id"))
        )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Comparisons are skipped within a cluster that is already known to be connected, so the cost of a large group of
    near duplicates is linear in its size.
    """
    with workspace(docs.sparkSession) as scratch:
        runner = _JaccardJoinRunner(docs, shingle_words, threshold, scratch)
        blocks = runner.in_blocks(runner.with_clusters(runner.families()))
        cluster_edges = blocks.filter("cluster IS NOT NULL").selectExpr(
            "doc_id AS node", "cluster AS other"
        )
        edges = runner.of_blocks(
            blocks, set_blocks.spanning_edges, "node long, other long"
        ).union(cluster_edges)
        if runner.has_repeated_ids:
            edges = edges.union(runner.edges_of_repeated_ids())
        components = scratch.store(connected_components(edges, scratch))
        min_ids = scratch.store(
            components.groupBy("component").agg(F.min("node").alias("least_id"))
        )
        min_ids = scratch.store(
            skew_aware_join(components, min_ids, ["component"]).drop("component")
        )
        labelled = skew_aware_join(
            runner.members.withColumnRenamed("representative_id", "node"),
            min_ids,
            ["node"],
            "left",
        )
        return kept(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(least_id, node) AS component_id"
            )
        )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and all rows with a null id.

    Rows with the same non-null id and the same text are deduplicated.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    retained_docs = _join_on_doc_id(
        docs, groups.filter("doc_id <> component_id"), "left_anti"
    )
    duplicate_ids = (
        groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if not duplicate_ids.count():
        return retained_docs
    deduplicated_docs = _join_on_doc_id(
        retained_docs, duplicate_ids, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return _join_on_doc_id(retained_docs, duplicate_ids, "left_anti").union(
        deduplicated_docs
    )


def _join_on_doc_id(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    ids = other.select("doc_id")
    return docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids,
        docs["doc_id"] == ids["doc_id"],
        how,
    )


class _JaccardJoinRunner:
    """Runs the steps of one Jaccard join. The returned DataFrames read from `scratch`."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, scratch: Scratch
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )
        self.docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.scratch = scratch
        with default_settings(docs.sparkSession, SMALL_BATCH_CONFIG):
            members = self._members()
            self.has_repeated_ids = members.agg(
                count("doc_id") > count_distinct("doc_id")
            ).first()[0]
            self.members, self.sets = members.drop("is_alone"), self._linkable_sets(
                members
            )

    def _members(self) -> DataFrame:
        """Build `JaccardJoin.members` with an `is_alone` flag for sets that provably link to no different set.

        A set can't link if more than 1 - `threshold` of its shingles are unique to it. Sampling twice that fraction
        of the hash space is enough to prove this for most sets; the rest remain candidates.
        """
        with Scratch(self.docs.sparkSession) as temp_dir:
            sketch = _shingle_set(self.shingle_words, 2 * (1 - self.threshold)).alias(
                "set"
            )
            sketches = temp_dir.store(
                self.docs.select("doc_id", sketch).select("doc_id", "set.*")
            )
            unique_shingle_counts = (
                sketches.select("high", explode("shingles").alias("token"))
                .groupBy("token")
                .agg(F.min("high").alias("high"), F.max("high").alias("highest"))
                .filter("high = highest")
                .groupBy("high")
                .agg(count("*").alias("n_own"))
            )
            is_isolated = (
                count("*").over(Window.partitionBy("high")) == 1
            ) & ~self._reaches("size - n_own", "size")
            distinct_sets = temp_dir.store(
                sketches.filter("size > 0")
                .groupBy(*_FINGERPRINT, "size")
                .agg(F.min("doc_id").alias("least_id"))
                .join(unique_shingle_counts, "high", "left")
                .select(
                    *_FINGERPRINT,
                    "least_id",
                    coalesce(is_isolated, lit(False)).alias("is_alone"),
                )
            )
            return self.scratch.store(
                skew_aware_join(
                    sketches.drop("shingles"), distinct_sets, _FINGERPRINT, "left"
                ).selectExpr(
                    "doc_id",
                    "size AS n_shingles",
                    "coalesce(least_id, doc_id) AS representative_id",
                    "is_alone",
                )
            )

    def _linkable_sets(self, members: DataFrame) -> DataFrame:
        """Return the distinct sets that may have a link: `set_id`, `doc_id`, `size` and `shingles`."""
        candidates = members.filter("doc_id = representative_id AND NOT is_alone")
        texts = _join_on_doc_id(self.docs, candidates, "left_semi")
        if self.has_repeated_ids:
            texts = texts.distinct()
        sets = texts.select(
            "doc_id", _shingle_set(self.shingle_words, Fraction(1)).alias("set")
        )
        sets = sets.select(
            monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "set.size",
            "set.shingles",
        )
        return self.scratch.store(sets)

    def edges_of_repeated_ids(self) -> DataFrame:
        """Return edges from each id with multiple representatives (`node`) to each representative (`other`)."""
        edges = self.members.selectExpr(
            "doc_id AS node", "representative_id AS other"
        ).distinct()
        return edges.join(
            edges.groupBy("node").count().filter("count > 1"), "node", "left_semi"
        )

    def families(self) -> DataFrame:
        """Return the sets that share a prefix token, with `prefix`, `family`, `position` and `lots` but no shingles.

        A set's `family` is the token of its longest posting list, found at `position` in the set. `lots` holds
        MinHashes of its tokens with long posting lists, so near duplicates tend to share them. List and family sizes
        are aggregated and joined back, since a window function would move each list or family into a single task.
        """
        tokens = self.sets.select("set_id", explode("shingles").alias("token"))
        frequencies = (
            tokens.groupBy("token")
            .agg(count("*").alias("frequency"))
            .filter("frequency > 1")
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            desc("frequency"), "token"
        )
        prefixes = self.scratch.store(
            skew_aware_join(tokens, self.scratch.store(frequencies), ["token"])
            .select(
                "set_id",
                "token",
                row_number().over(frequency_window).cast("long").alias("remaining"),
            )
            .join(self.sets.drop("shingles"), "set_id")
            .filter(self._reaches("remaining", "size"))
        )
        posting_counts = (
            prefixes.groupBy("token")
            .agg(count("*").alias("entries"))
            .filter("entries > 1")
        )
        longest_list = F.max(struct("entries", "token", "remaining"))
        is_long_list = col("entries") * _block_fraction() > 1
        minhashes = [
            F.min(when(is_long_list, xxhash64(lit(seed), "token")))
            for seed in range(LOTS)
        ]
        return self.scratch.store(
            skew_aware_join(prefixes, self.scratch.store(posting_counts), ["token"])
            .groupBy("set_id", "doc_id", "size")
            .agg(
                collect_list(struct("token", "remaining")).alias("prefix"),
                longest_list["token"].alias("family"),
                (col("size") - longest_list["remaining"]).alias("position"),
                array(*minhashes).alias("lots"),
            )
        )

    def with_clusters(self, families: DataFrame) -> DataFrame:
        """Add `cluster`, one member's id, to each group of sets that is connected via leaders and spans several blocks."""
        large_families, n_large = self.scratch.store_and_count(
            _find_multi_block_keys(families, "family")
        )
        if not n_large:
            return _with_null_cluster(families)
        followers = self._followers(
            skew_aware_join(families, large_families, ["family"])
        )
        leader_edges = followers.select("node", explode("leaders").alias("other"))
        components = self.scratch.store(
            connected_components(leader_edges, self.scratch)
        )
        clustered = skew_aware_join(followers, components, ["node"], "left").selectExpr(
            "set_id", "size", "coalesce(component, node) AS cluster"
        )
        large_cluster_sets = skew_aware_join(
            clustered,
            self.scratch.store(_find_multi_block_keys(clustered, "cluster")),
            ["cluster"],
        )
        return self.scratch.store(
            families.join(
                large_cluster_sets.select("set_id", "cluster"), "set_id", "left"
            )
        )

    def _followers(self, large_family_sets: DataFrame) -> DataFrame:
        """Return the sets linked to a leader: `set_id`, `size`, the linked `leaders` and the smallest one as `node`.

        Each family's leader is the set with the family token at the earliest position, and so the fewest shingles
        that are rare in the family. A family may contain several clusters, so each MinHash bucket also gets a
        random leader.
        """
        family_bucket = struct(
            col("family").alias("crowd"), col("position").alias("rank")
        )
        minhash_buckets = transform(
            "lots",
            lambda minhash: struct(
                minhash.alias("crowd"), xxhash64(minhash, "doc_id").alias("rank")
            ),
        )
        buckets = array_append(minhash_buckets, family_bucket).alias("crowds")
        sets = self.scratch.store(
            self.sets.join(large_family_sets.select("set_id", buckets), "set_id")
        )
        bucket_members = sets.select(
            "set_id", "doc_id", "size", "shingles", inline("crowds")
        ).filter("crowd IS NOT NULL")
        leader_ids = bucket_members.groupBy("crowd").agg(
            F.min(struct("rank", "doc_id", "set_id"))["set_id"].alias("set_id")
        )
        leaders = sets.join(leader_ids, "set_id").selectExpr(
            "crowd", "doc_id AS leader", "shingles AS leading"
        )
        is_linked = self._reaches("n_common", "size + size(leading) - n_common")
        return self.scratch.store(
            broadcast_or_salted_join(
                bucket_members, self.scratch.store(leaders), ["crowd"]
            )
            .withColumn(
                "n_common", size(array_intersect("shingles", "leading")).cast("long")
            )
            .withColumn("followed", when(is_linked, col("leader")))
            .groupBy("set_id", "size")
            .agg(
                F.min("followed").alias("node"),
                collect_set("followed").alias("leaders"),
            )
            .filter("node IS NOT NULL")
        )

    def in_blocks(self, families: DataFrame) -> DataFrame:
        """Assign each set a `block` within its cluster, or within its family if it is unclustered.

        Also adds `unit`, which identifies the set's cluster, or its block if it is unclustered.
        """
        pooled = families.withColumn(
            "pool", xxhash64(isnull("cluster"), coalesce("cluster", "family"))
        )
        large_pools = self.scratch.store(_find_multi_block_keys(pooled, "pool"))
        block = xxhash64(
            "pool", pmod(xxhash64("doc_id", "size"), coalesce("n_blocks", lit(1)))
        )
        unit = when(isnull("cluster"), block).otherwise(col("pool"))
        return self.scratch.store(
            skew_aware_join(pooled, large_pools, ["pool"], "left").select(
                "set_id",
                "doc_id",
                "size",
                "prefix",
                "cluster",
                block.alias("block"),
                unit.alias("unit"),
            )
        )

    def _block_pairs(self, blocks: DataFrame) -> DataFrame:
        """Return candidate block pairs (`left`, `right`) from different units, where each may link to the other's unit.

        A token's position in a set bounds the size of the sets it can link to through that token (`largest_partner`).
        Postings whose bound is below the smallest set in their list are pruned before entries are compared, which
        empties the posting lists of boilerplate shared by many otherwise different documents.
        """
        num_plus_denom = self.threshold.numerator + self.threshold.denominator
        numerator = self.threshold.numerator
        postings = blocks.select("unit", "block", "size", inline("prefix")).selectExpr(
            "token",
            "unit",
            "block",
            "size AS least_size",
            f"remaining * {num_plus_denom} div {numerator} - size AS largest_partner",
        )
        size_bounds = F.min("least_size").alias("least_size"), F.max(
            "largest_partner"
        ).alias("largest_partner")
        other_side_cols = (
            "token",
            "least_size AS other_size",
            "largest_partner AS other_partner",
        )
        may_link = "largest_partner >= other_size AND other_partner >= least_size"

        token_bounds = (
            postings.groupBy("token")
            .agg(*size_bounds, expr("min(unit) < max(unit) AS is_mixed"))
            .filter("is_mixed")
        )
        block_postings = self.scratch.store(
            skew_aware_join(
                postings,
                self.scratch.store(token_bounds.selectExpr(*other_side_cols)),
                ["token"],
            )
            .filter(may_link)
            .groupBy("token", "unit", "block")
            .agg(*size_bounds)
        )
        unit_bounds = (
            block_postings.groupBy("token", "unit")
            .agg(*size_bounds)
            .selectExpr(*other_side_cols, "unit AS other")
        )
        candidates = (
            block_postings.join(unit_bounds, "token")
            .filter(may_link)
            .select("unit", "other", "block")
            .distinct()
        )
        left_blocks = candidates.filter("unit < other").toDF(
            "left_unit", "right_unit", "left"
        )
        right_blocks = candidates.filter("unit > other").toDF(
            "right_unit", "left_unit", "right"
        )
        return left_blocks.join(right_blocks, ["left_unit", "right_unit"]).select(
            "left", "right"
        )

    def of_blocks(
        self,
        blocks: DataFrame,
        kernel: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `kernel` to each unclustered block and to each candidate block pair."""
        threshold = self.threshold
        unclustered = blocks.filter("cluster IS NULL").select("block").distinct()
        pairs = (
            self._block_pairs(blocks)
            .selectExpr("left", "right", "stack(2, left, right) AS block")
            .union(unclustered.select("block", "block", "block"))
        )
        return (
            blocks.select("set_id", "block", "prefix")
            .join(self.scratch.store(pairs), "block")
            .join(self.sets, "set_id")
            .selectExpr(
                "left",
                "right",
                "block = left AS is_left",
                "doc_id",
                "size",
                "shingles",
                "prefix",
            )
            .groupBy("left", "right")
            .applyInArrow(lambda block_pair: kernel(block_pair, threshold), schema)
        )

    def _reaches(self, numerator_expr: str, denominator_expr: str) -> Column:
        return expr(
            f"({numerator_expr}) * {self.threshold.denominator} >= ({denominator_expr}) * {self.threshold.numerator}"
        )


def _with_null_cluster(families: DataFrame) -> DataFrame:
    return families.withColumn("cluster", lit(None).cast("long"))


def _block_fraction() -> Column:
    return greatest(lit(1 / BLOCK_SETS), col("size") / BLOCK_SHINGLES)


def _find_multi_block_keys(sets: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` whose sets need more than one block, with their `n_blocks`."""
    n_blocks = ceil(F.sum(_block_fraction().cast("decimal(18, 9)"))).cast("long")
    return sets.groupBy(key).agg(n_blocks.alias("n_blocks")).filter("n_blocks > 1")


def _shingle_set(shingle_words: int, sample_fraction: Fraction) -> Column:
    """Compute the shingle set of `text`: its `size`, a 128-bit fingerprint and a sample of its `shingles`.

    The sample keeps the shingles in the lowest `sample_fraction` of the hash space.
    """
    max_hash = np.uint64(min(1, sample_fraction) * (2**64 - 1) // 1)

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.split(texts, WHITESPACE)
        hashes = words.vocabulary_hashes()[words.codes]
        remaining_words = count_remaining_words(words.bounds)
        shingles = hashes.copy()
        for shift in range(1, shingle_words):
            np.copyto(
                shingles[:-shift],
                extend_ngram_hashes(shingles[:-shift], hashes[shift:]),
                where=remaining_words[:-shift] > shift,
            )
        shingles = shingles[
            remaining_words
            >= np.repeat(np.minimum(words.counts, shingle_words), words.counts)
        ]
        offsets = lengths_to_offsets(
            np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        )
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        shingles = shingles[is_first[:-1]]
        offsets = lengths_to_offsets(sum_segments(is_first[:-1], offsets))

        digests = b"".join(
            map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        is_sampled = shingles <= max_hash
        shingles = to_list_array(
            shingles[is_sampled].view(np.int64),
            lengths_to_offsets(sum_segments(is_sampled, offsets)),
        )
        return to_struct_array(
            size=np.diff(offsets), high=high, low=low, shingles=shingles
        )

    return make_text_udf(
        compute_shingles,
        "size long, high long, low long, shingles array<long>",
        _CHUNK_BYTES,
    )("text")
