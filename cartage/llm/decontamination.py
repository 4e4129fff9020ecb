"""Benchmark decontamination: detect and remove evaluation data from a training corpus.

A hash index of the benchmark's word n-grams is broadcast, and every n-gram of every document is looked up in it. Hits
are verified against the actual words to rule out hash collisions. The documents are never shuffled.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartage.llm.columns import (
    ALPHANUMERIC_PATTERN,
    SPANS_SCHEMA,
    total_span_length,
    merge_spans,
    empty_spans,
    remove_spans,
)
from cartage.llm.rows import pack_rows, unpack_rows
from cartage.llm.tables import read_corpus_table
from cartage.llm.tokens import Words, iter_text_chunks
from cartage.operators.frames import with_computed_once
from cartage.runtime import materialize

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. Its hash index takes about ten times as much memory.
BENCHMARK_BYTES = 16 * 2**20

_HITS_SCHEMA = f"n_words bigint, hit_words {SPANS_SCHEMA}, hit_bytes {SPANS_SCHEMA}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, the spans ``hit_words`` and ``hit_bytes``, and the matched ``item_ids``, sorted as strings.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case (A-Z) and ASCII punctuation and uses n-grams of
    ``ngram_size`` words; a shorter item is a single n-gram. A benchmark larger than ``benchmark_bytes`` is processed
    in full, in blocks of that size, with one pass over the documents per block. An item may span blocks; only a single
    n-gram that exceeds the limit raises ``ValueError``.

    Null and empty texts have no words in either input. An item with a null id produces hits but is omitted from
    ``item_ids``. Each row is evaluated independently on its full text, so null ids and duplicate rows need no special
    handling. Empty input gives empty output.
    """
    rows = pack_rows(
        docs,
        hit_words=empty_spans(),
        hit_bytes=empty_spans(),
        item_ids=F.array().cast("array<string>"),
    )
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, ngram_size, benchmark_bytes)
    ):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_hash_index(items, ngram_size)
        )
        rows = with_computed_once(
            materialize(rows) if block_idx else rows,
            "hits",
            _find_hits(F.col("row.text"), index),
        )
        rows = rows.select(
            "row",
            "hits.n_words",
            *(
                merge_spans(F.concat(name, f"hits.{name}")).alias(name)
                for name in ("hit_words", "hit_bytes")
            ),
            F.sort_array(F.array_union("item_ids", "hits.item_ids")).alias("item_ids"),
        )
    return unpack_rows(rows, "n_words", "hit_words", "hit_bytes", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows whose text contains no benchmark n-gram, unchanged."""
    hits_df = find_contamination(
        pack_rows(docs, text=F.col("text")), benchmark, ngram_size
    )
    return unpack_rows(hits_df.where(F.size("hit_words") == 0))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with contaminated spans removed from ``text``. A null text stays null."""
    hits_df = find_contamination(
        pack_rows(docs, text=F.col("text")), benchmark, ngram_size
    )
    clean_text = F.when(
        F.col("text").isNotNull(),
        remove_spans(F.col("text"), F.col("hit_bytes")).cast("string"),
    )
    return unpack_rows(
        hits_df.select(F.col("row").withField("text", clean_text).alias("row"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words are covered by benchmark n-grams and which items they match."""
    hits_df = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hit_words")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in blocks of at most ``max_bytes``. Always yields at least one block."""
    block, block_bytes = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.col("text") != ""
    )
    for item_id, text in items.toLocalIterator():
        for chunk in _split_item(text.encode(), ngram_size, max_bytes):
            if len(chunk) > max_bytes:
                raise ValueError(
                    f"A window of benchmark item {item_id} has {len(chunk)} bytes; raise benchmark_bytes."
                )
            if block_bytes + len(chunk) > max_bytes:
                yield block
                block, block_bytes = [], 0
            block.append((item_id, chunk))
            block_bytes += len(chunk)
    yield block


def _split_item(item: bytes, ngram_size: int, max_bytes: int) -> Iterator[bytes]:
    """Split an oversized item on word boundaries. Chunks overlap so that they preserve exactly the item's n-grams."""
    if len(item) <= max_bytes:
        yield item
        return
    words, chunk_bytes = [], 0
    for word in (
        match[0] for match in re.finditer(ALPHANUMERIC_PATTERN.encode(), item.lower())
    ):
        if chunk_bytes + len(word) > max_bytes and len(words) >= ngram_size:
            yield b" ".join(words)
            words = words[len(words) - ngram_size + 1 :]
            chunk_bytes = sum(map(len, words)) + len(words)
        words.append(word)
        chunk_bytes += len(word) + 1
    yield b" ".join(words)


def _build_hash_index(items: list[tuple[str | None, bytes]], ngram_size: int) -> tuple:
    """Return the item ids, their words and, per n-gram size, the sorted hashes, their positions and a prefilter.

    The prefilter is a bitmap indexed by the low bits of each hash. It rejects most lookups without a binary search.
    """
    words = Words.of([text for _, text in items], ALPHANUMERIC_PATTERN)
    ngram_sizes = np.minimum(words.counts(), ngram_size)
    tables = {}
    for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
        positions, hashes = words.windows(size, ngram_sizes == size)
        prefilter = np.zeros(max(2**18, 8 << len(hashes).bit_length()), bool)
        prefilter[hashes & np.uint64(len(prefilter) - 1)] = True
        order = np.argsort(hashes)
        tables[size] = hashes[order], positions[order], prefilter
    return [item_id for item_id, _ in items], tuple(words), tables


def _iter_verified_hits(
    words: Words, hash_index: tuple
) -> Iterator[tuple[int, int, set[str | None]]]:
    """Yield the start position, size and matching item ids of every n-gram that also occurs in the benchmark."""
    item_ids, word_fields, tables = hash_index
    item_words = Words(*word_fields)
    ids_by_phrase: dict[bytes, set[str | None]] = {}
    for size, (item_hashes, item_positions, prefilter) in tables.items():
        positions, hashes = words.windows(size)
        candidates = np.flatnonzero(
            prefilter.take(hashes.view(np.int64) & (len(prefilter) - 1))
        )
        low, high = (
            np.searchsorted(item_hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        for position, start, end in np.column_stack([positions[candidates], low, high])[
            low < high
        ].tolist():
            phrase = words.phrase(position, size)
            if phrase not in ids_by_phrase:
                matches = [
                    pos
                    for pos in item_positions[start:end]
                    if item_words.phrase(pos, size) == phrase
                ]
                ids_by_phrase[phrase] = {
                    item_ids[item_idx] for item_idx in item_words.owners(matches)
                }
            if ids_by_phrase[phrase]:
                yield position, size, ids_by_phrase[phrase]


def _find_hits(text: Column, hash_index: Broadcast) -> Column:
    """Match ``text`` against the index of one benchmark block and return a ``_HITS_SCHEMA`` struct."""
    arrow_type = to_arrow_type(StructType.fromDDL(_HITS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = []
        for _, chunk in iter_text_chunks(texts):
            words = Words.of(chunk, ALPHANUMERIC_PATTERN)
            doc_hits = [(count, [], [], set()) for count in words.counts().tolist()]
            for position, ngram_size, matched_ids in _iter_verified_hits(
                words, hash_index.value
            ):
                doc_idx = words.owners(position)
                _, hit_words, hit_bytes, item_ids = doc_hits[doc_idx]
                start = position - words.firsts[doc_idx]
                hit_words.append((start, start + ngram_size))
                hit_bytes.append(words.byte_span(position, ngram_size))
                item_ids |= matched_ids - {None}
            results.append(pa.array(doc_hits, arrow_type))
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(scan_batch, _HITS_SCHEMA)(text)
