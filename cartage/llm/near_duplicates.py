"""Detect near-duplicate documents with b-bit MinHash (Li and König, "b-bit minwise hashing", 2010).

1. Compute 128 MinHash values over each text's word shingles. Hash bands of them into locality-sensitive hashing (LSH)
   bucket keys, and pack only the low bits of each value into a 64-byte signature.
2. Deduplicate identical texts.
3. Within each bucket, estimate similarity by comparing signature bits, correcting for accidental collisions in the low
   bits. Texts that might reach the threshold form a candidate group.
4. Within each candidate group, verify pairs on their full shingle sets. The connected components of the verified pairs
   are the near-duplicate groups.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.columns import NON_WHITESPACE_PATTERN, digest, null_to_empty
from cartage.llm.linking import find_components, find_edges_within_groups
from cartage.llm.rows import pack_rows, unpack_rows
from cartage.llm.scratch import Store, working_tables
from cartage.llm.tables import read_corpus_table
from cartage.llm.tokens import (
    GOLDEN_GAMMA,
    Words,
    run_start_mask,
    iter_text_chunks,
    random_numbers,
    concat_ranges,
    scrambled,
)
from cartage.operators.joins import bloom_filter_matches, sparse_left_join
from cartage.runtime import materialize

_NUM_MINHASHES = 128
_BITS_PER_MINHASH = 4
# For a pair exactly at the threshold: the maximum probability of sharing no band, and the standard deviations by which
# its estimate may fall short. Together they miss about three such pairs per million, and far fewer above the threshold.
_LSH_FALSE_NEGATIVE_RATE = 1e-6
_DEVIATIONS = 5

_SIGNATURES_PER_BLOCK = 512
_TEXTS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 2**18
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1."
            )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``n_shingles``, its LSH bucket keys (``bands``) and its packed ``signature``."""
        rows_per_band = self._rows_per_band()
        n_bands = _NUM_MINHASHES // rows_per_band
        band_weights = random_numbers(n_bands * rows_per_band, seed=1).reshape(
            n_bands, rows_per_band
        )
        for batch in batches:
            chunk_results = [
                self._minima(chunk) for _, chunk in iter_text_chunks(batch["text"])
            ]
            shingle_counts, minhashes = (
                np.concatenate(arrays) for arrays in zip(*chunk_results, strict=True)
            )
            band_keys = (
                minhashes[:, : band_weights.size].reshape(-1, n_bands, rows_per_band)
                * band_weights
            ).sum(axis=2)
            bit_planes = np.hstack(
                [
                    np.packbits(minhashes >> bit & 1, axis=1)
                    for bit in range(_BITS_PER_MINHASH)
                ]
            )
            yield (
                batch.drop_columns(["text"])
                .append_column("n_shingles", pa.array(shingle_counts))
                .append_column("bands", pa.array(list(band_keys.view(np.int64))))
                .append_column(
                    "signature", pa.array([row.tobytes() for row in bit_planes])
                )
            )

    def might_link(self, signatures: pa.Array) -> np.ndarray:
        """Return a mask of the pairs whose estimated similarity is not significantly below the threshold."""
        collision_prob = 2.0**-_BITS_PER_MINHASH
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / _NUM_MINHASHES) / (
            1 - collision_prob
        )
        return (
            estimate_similarities(signatures) >= self.threshold - _DEVIATIONS * stddev
        )

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold. Shingles are compared by their words, not by hash."""
        words = Words.of(
            texts.cast(pa.large_binary()).to_pylist(), NON_WHITESPACE_PATTERN
        )
        offsets = pa.py_buffer(np.column_stack([words.starts, words.ends]).ravel())
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            2 * len(words.starts) - 1,
            [None, offsets, pa.py_buffer(words.data)],
        )
        word_ids = _factorize(words_and_separators[::2]) + 1
        text_indices, shingles = self._shingles(
            words, word_ids, lambda acc, word: _factorize((acc << 32) + word)
        )
        shingles, text_indices = np.divmod(
            _distinct(shingles * len(texts) + text_indices), len(texts)
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        intersections = _count_intersections(text_indices, shingles, len(texts))
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersections * threshold.denominator
            >= (sizes[:, None] + sizes - intersections) * threshold.numerator
        )

    def _rows_per_band(self) -> int:
        valid_band_sizes = (
            rows
            for rows in range(1, _NUM_MINHASHES)
            if (1 - self.threshold**rows) ** (_NUM_MINHASHES // rows)
            <= _LSH_FALSE_NEGATIVE_RATE
        )
        return max(valid_band_sizes, default=1)

    def _shingles(
        self, words: Words, values: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and combined word values. Texts shorter than a shingle are zero-padded."""
        counts = np.maximum(words.counts() - self.width + 1, words.counts() > 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(words.firsts[:-1], counts)
        remaining_words = words.firsts[1:][text_indices] - starts
        shingles = values[starts]
        for offset in range(1, self.width):
            shingles = combine(
                shingles,
                values.take(starts + offset, mode="clip") * (offset < remaining_words),
            )
        return text_indices, shingles

    def _minima(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, NON_WHITESPACE_PATTERN)
        text_indices, shingles = self._shingles(
            words, words.hashes, lambda acc, word: acc * GOLDEN_GAMMA + word
        )
        starts = np.flatnonzero(run_start_mask(text_indices))
        shingle_counts = np.zeros(len(texts), np.int64)
        minhashes = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
        if len(starts):
            shingle_counts[text_indices[starts]] = [
                len(_distinct(text_shingles))
                for text_shingles in np.split(shingles, starts[1:])
            ]
            hashes32 = scrambled(shingles).astype(np.uint32)
            multipliers = random_numbers(_NUM_MINHASHES, seed=0).astype(np.uint32) | 1
            minhashes[text_indices[starts]] = np.transpose(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
        # Rehash, since the low bits of a product would otherwise be the same for all multipliers.
        return shingle_counts, scrambled(minhashes)


def estimate_similarities(signatures: pa.Array) -> np.ndarray:
    """Estimate pairwise Jaccard similarity from the fraction of MinHash values whose low bits all match."""
    bit_planes = (
        np.frombuffer(b"".join(signatures.to_pylist()), np.uint64)
        .reshape(len(signatures), _BITS_PER_MINHASH, -1)
        .T
    )
    mismatches = sum(
        np.bitwise_count(np.bitwise_or.reduce(word[:, :, None] ^ word[:, None, :]))
        for word in bit_planes
    )
    collision_prob = 2.0**-_BITS_PER_MINHASH
    return (1 - mismatches / _NUM_MINHASHES - collision_prob) / (1 - collision_prob)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest integer ``doc_id`` in the connected component, and only that document is kept.
    Matching ignores ASCII case and never truncates texts. A text shorter than the shingle width forms one shingle; null
    and empty texts have none and never match. Rows that share an id form one document, with the matches of all their
    texts. Rows with a null id never match and are kept with a null component. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    schema = "node bigint, text_key binary, n_shingles bigint, bands array<bigint>, signature binary"
    with working_tables(docs.sparkSession) as store:
        sketches = store(
            texts.select("node", digest("text").alias("text_key"), "text").mapInArrow(
                config.sketch, schema
            )
        )
        valid_sketches = sketches.where(
            (F.col("n_shingles") > 0) & F.col("node").isNotNull()
        )
        sketch_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
        )
        distinct_sketches = store(
            valid_sketches.groupBy("text_key").agg(
                F.min("node").alias("node"), F.count("*").alias("copies"), *sketch_aggs
            )
        )
        canonical_nodes = distinct_sketches.where(F.col("copies") > 1).select(
            "text_key", F.col("node").alias("b")
        )
        exact_match_edges = store(
            valid_sketches.join(canonical_nodes, "text_key").select(
                F.col("node").alias("a"), "b"
            )
        )
        candidate_groups = store(
            _find_candidate_groups(distinct_sketches, config, store)
        )
        payloads = texts.where(
            F.col("text").rlike(NON_WHITESPACE_PATTERN)
        ).withColumnRenamed("text", "payload")
        components = find_components(
            find_edges_within_groups(
                candidate_groups, payloads, config.links, store
            ).unionByName(exact_match_edges)
        )
        return materialize(
            sketches.join(components, "node", "left").select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                F.coalesce("root", "node").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged. For duplicate ids, keep the text that sorts first."""
    keep_flags = (
        find_near_duplicates(docs, config).dropna().groupBy("doc_id", "kept").count()
    )
    duplicates = materialize(
        keep_flags.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    flagged_docs = sparse_left_join(
        pack_rows(docs, doc_id=F.col("doc_id").cast("bigint")), duplicates, "doc_id"
    )
    deduplicated_docs = (
        flagged_docs.where("kept")
        .groupBy("doc_id")
        .agg(F.min_by("row", null_to_empty("row.text")).alias("row"))
    )
    return unpack_rows(flagged_docs.where(F.col("kept").isNull())).union(
        unpack_rows(deduplicated_docs)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity over three-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.85),
    )


def _find_candidate_groups(
    distinct_sketches: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``group``, ``node`` and ``load`` for each text that has a candidate match."""
    node_buckets = distinct_sketches.select(F.explode("bands").alias("group"), "node")
    member_fingerprint = F.struct(
        F.min("node").alias("least"),
        F.max("node").alias("most"),
        F.bit_xor(F.xxhash64("node")),
    )
    buckets = (
        node_buckets.groupBy("group")
        .agg(member_fingerprint.alias("roster"))
        .where("roster.least < roster.most")
    )
    # Near-duplicates collide in many bands, so keep only one bucket per distinct set of members.
    buckets = store(
        buckets.groupBy("roster").agg(F.min("group").alias("group")).select("group")
    )
    members = (
        bloom_filter_matches(node_buckets, buckets, "group")
        .join(buckets, "group")
        .withColumn("load", F.lit(1 / _SIGNATURES_PER_BLOCK))
    )
    signatures = distinct_sketches.select("node", F.col("signature").alias("payload"))
    components = find_components(
        find_edges_within_groups(store(members), signatures, config.might_link, store)
    )
    candidates = components.union(
        components.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    load = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / _TEXTS_PER_BLOCK)
    )
    return candidates.join(distinct_sketches.select("node", load.alias("load")), "node")


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _count_intersections(
    set_ids: np.ndarray, elements: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute intersection sizes of different sets by multiplying incidence matrices. Input must be sorted by element."""
    is_shared = np.bincount(elements)[elements] > 1
    set_ids = set_ids[is_shared]
    columns = np.cumsum(run_start_mask(elements[is_shared])) - 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_BATCH)):
        batch = slice(
            start, np.searchsorted(columns, columns[start] + _COLUMNS_PER_BATCH)
        )
        incidence = np.zeros(
            (n_sets, columns[batch][-1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[batch], columns[batch] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
