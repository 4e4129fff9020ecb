"""Remove long substrings that occur more than once in a corpus, using sparse suffix arrays.

A full suffix array would shuffle many times the corpus size. Instead, each window of ``length`` bytes gets a
content-defined anchor: its k-gram with the smallest hash (a minimizer). Identical windows have identical anchors at the
same offset. A *piece* is a run of consecutive windows that share an anchor.

1. Discard pieces whose anchor k-gram is unique, since they cannot repeat. This drops most pieces and shuffles only
   hashes.
2. Among the rest, mark identical pieces as fully repeated and deduplicate them.
3. Partition distinct pieces by anchor and sort the suffixes that start at the anchors, forwards and backwards. Two
   windows are identical if and only if their common prefixes are long enough in both directions.
4. Split oversized buckets by anchor offset. Windows with similar offsets overlap in more bytes than the anchor k-gram,
   and those bytes form a more selective bucket key. Repeat until no oversized buckets remain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartage.llm.columns import (
    total_span_length,
    digest,
    slice_bytes,
    merge_spans,
    empty_spans,
    null_to_empty,
    int_div,
    span,
    remove_spans,
)
from cartage.llm.rows import pack_rows, unpack_rows
from cartage.llm.scratch import Store, release_shuffles, working_tables
from cartage.llm.suffix_sort import sort_suffixes
from cartage.llm.tables import read_corpus_table
from cartage.llm.tokens import (
    GOLDEN_GAMMA,
    run_start_mask,
    iter_text_chunks,
    rebatch_by_key,
)
from cartage.operators.frames import union_all
from cartage.operators.joins import bloom_filter_matches, sparse_left_join
from cartage.runtime import materialize

REPEAT_BYTES = 400

# Number of windows processed at a time when scanning a long text for anchors.
_WINDOWS_PER_BATCH = 2**16
# Approximate number of bytes of pieces that a task sorts at a time. Larger buckets are split.
_BUCKET_BYTES = 2**20
_SPLITS_PER_PASS = 4


def find_repeated_strings(
    docs: DataFrame, length: int = REPEAT_BYTES, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Add ``repeated_bytes`` (merged spans of repeated ``length``-byte substrings) and the remaining ``kept_bytes``.

    Texts are processed in full as UTF-8. Matches may occur within one text and may overlap, but never cross a text
    boundary. All occurrences are removed, so no tie-breaking is needed, and duplicate rows count as repeated text.
    ``kept_bytes`` is binary because a span may split a multibyte character. Null texts are treated as empty and ids are
    ignored. Empty input produces empty output. ``bucket_bytes`` bounds task memory and does not affect the result.
    """
    if length < 1:
        raise ValueError("A repeated string needs at least one byte.")
    rows = pack_rows(docs, text_key=digest("text"))
    texts = rows.select(
        "text_key", F.col("row.text").cast("binary").alias("data")
    ).where(F.length("data") >= length)
    schema = "text_key binary, bucket bigint, start int, lead int, end int, run_end int"
    with working_tables(docs.sparkSession) as store:
        piece_metadata = store(
            texts.mapInArrow(partial(_iter_piece_metadata, length=length), schema)
        )
        span_dfs = [
            _find_duplicate_text_spans(piece_metadata),
            piece_metadata.where("run_end > end").select(
                "text_key", "start", F.col("run_end").alias("end")
            ),
        ]
        span_dfs += _find_repeated_spans(
            _pieces_with_shared_anchors(piece_metadata, texts, store),
            length,
            max(bucket_bytes // length, 2),
            store,
        )
        spans = merge_spans(F.collect_set(span(F.col("start"), F.col("end"))))
        spans_by_text = materialize(
            union_all(span_dfs).groupBy("text_key").agg(spans.alias("repeated_bytes"))
        )
    annotated_docs = sparse_left_join(rows, spans_by_text, "text_key").withColumn(
        "repeated_bytes", F.coalesce("repeated_bytes", empty_spans())
    )
    annotated_docs = annotated_docs.withColumn(
        "kept_bytes", remove_spans(F.col("row.text"), F.col("repeated_bytes"))
    )
    return unpack_rows(annotated_docs, "repeated_bytes", "kept_bytes")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    return find_repeated_strings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("repeated_bytes")).alias("n_removed"),
        F.size("repeated_bytes").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _find_duplicate_text_spans(piece_metadata: DataFrame) -> DataFrame:
    texts = piece_metadata.groupBy("text_key").agg(
        F.count_if(F.col("start") == 0).alias("copies"), F.max("run_end").alias("end")
    )
    return texts.where(F.col("copies") > 1).select(
        "text_key", F.lit(0).alias("start"), "end"
    )


def _pieces_with_shared_anchors(
    piece_metadata: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return the pieces whose anchor hash also occurs elsewhere, once per distinct text.

    The columns are ``text_key``, ``bucket``, ``start``, ``lead`` (the anchor's byte offset in the piece) and ``data``.
    """
    location_hash = F.xxhash64("text_key", "start")
    shared_buckets = store(
        piece_metadata.groupBy("bucket")
        .agg((F.min(location_hash) < F.max(location_hash)).alias("is_shared"))
        .where("is_shared")
    )
    candidates = bloom_filter_matches(piece_metadata, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    candidates_by_text = store(
        candidates.groupBy("text_key").agg(
            F.collect_set(F.struct("bucket", "start", "lead", "end")).alias("pieces")
        )
    )
    release_shuffles(texts.sparkSession)
    pieces_with_data = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "data", slice_bytes(F.col("data"), piece["start"], piece["end"])
        ),
    )
    candidate_texts = (
        bloom_filter_matches(texts, candidates_by_text, "text_key")
        .dropDuplicates(["text_key"])
        .join(candidates_by_text, "text_key")
    )
    return candidate_texts.select("text_key", F.inline(pieces_with_data)).drop("end")


def _find_repeated_spans(
    pieces: DataFrame, length: int, max_bucket_rows: int, store: Store
) -> Iterator[DataFrame]:
    """Yield the repeated spans within the pieces, as one DataFrame per pass."""
    offsets_per_band = length
    while True:
        pieces = store(
            pieces.withColumn(
                "piece", digest(F.concat_ws(":", "lead", F.col("data").cast("string")))
            )
        )
        distinct_pieces = store(
            pieces.groupBy("bucket", "piece", "lead", "data").count()
        )
        release_shuffles(pieces.sparkSession)
        bucket_stats = distinct_pieces.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("count").alias("rarest")
        )
        # Single-window pieces share a bucket only through hash collisions and cannot be split further.
        is_oversized = (F.col("size") > max_bucket_rows) & F.lit(offsets_per_band > 1)
        pending_buckets = store(
            bucket_stats.where("size > 1 AND rarest = 1").select(
                "bucket", is_oversized.alias("is_crowded")
            )
        )
        small_buckets = pending_buckets.where("NOT is_crowded")
        oversized_buckets = pending_buckets.where("is_crowded")
        partitioned_pieces = (
            bloom_filter_matches(distinct_pieces, small_buckets, "bucket")
            .join(small_buckets, "bucket")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        partial_matches = partitioned_pieces.mapInArrow(
            partial(_find_repeated_windows, length=length, rows=max_bucket_rows),
            "piece binary, low int, high int",
        )
        full_matches = distinct_pieces.where(F.col("count") > 1).select(
            "piece", F.lit(0).alias("low"), F.length("data").alias("high")
        )
        matched_pieces = pieces.join(
            store(partial_matches.unionByName(full_matches)), "piece"
        )
        yield matched_pieces.selectExpr(
            "text_key", "start + low AS start", "start + high AS end"
        )
        if oversized_buckets.isEmpty():
            return
        offsets_per_band = -(-offsets_per_band // _SPLITS_PER_PASS)
        pieces = _split_by_offset(
            bloom_filter_matches(pieces, oversized_buckets, "bucket").join(
                oversized_buckets, "bucket"
            ),
            length,
            offsets_per_band,
        )


def _split_by_offset(
    pieces: DataFrame, length: int, offsets_per_band: int
) -> DataFrame:
    """Split pieces into bands of anchor offsets, and rebucket each band by the bytes that all its windows cover."""
    data = F.col("data")
    anchor_offset = F.col("lead")
    band = F.col("band")
    last_start = F.length(data) - length
    bands = F.sequence(
        int_div(anchor_offset - last_start, offsets_per_band),
        int_div(anchor_offset, offsets_per_band),
    ).cast("array<int>")
    max_start = anchor_offset - band * offsets_per_band
    min_start = anchor_offset - (band + 1) * offsets_per_band + 1
    slice_start = F.greatest(min_start, F.lit(0))
    return pieces.withColumn("band", F.explode(bands)).select(
        "text_key",
        F.xxhash64(band, slice_bytes(data, max_start, min_start + length)).alias(
            "bucket"
        ),
        (F.col("start") + slice_start).alias("start"),
        (anchor_offset - slice_start).alias("lead"),
        slice_bytes(data, slice_start, F.least(max_start, last_start) + length).alias(
            "data"
        ),
    )


def _iter_piece_metadata(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's pieces without their bytes. Consecutive identical pieces, as in periodic text, form one row."""
    hash_bases = np.array([GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 2**64)], np.uint64)
    powers = np.cumprod(
        np.repeat(hash_bases[:, None], _WINDOWS_PER_BATCH + length, axis=1), axis=1
    )
    for batch in batches:
        for first_row, chunk in iter_text_chunks(batch["data"]):
            parts = [
                (
                    row_index,
                    offset,
                    _split_into_pieces(
                        text[offset : offset + _WINDOWS_PER_BATCH + length - 1],
                        length,
                        powers,
                    ),
                )
                for row_index, text in enumerate(chunk, first_row)
                for offset in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH)
            ]
            row_indices, offsets = np.repeat(
                [part[:2] for part in parts],
                [part[2].shape[1] for part in parts],
                axis=0,
            ).T
            bucket, start, anchor, end, run_end = np.hstack([part[2] for part in parts])
            positions = {
                "start": start + offsets,
                "lead": anchor - start,
                "end": end + offsets,
                "run_end": run_end + offsets,
            }
            positions_int32 = {
                name: values.astype(np.int32) for name, values in positions.items()
            }
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(row_indices),
                    "bucket": bucket,
                    **positions_int32,
                }
            )


def _split_into_pieces(text: bytes, length: int, powers: np.ndarray) -> np.ndarray:
    """Return each piece's anchor hash, start, anchor position, end and run end."""
    kgram_length = max(length // 4, 1)
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(text, np.uint8) * powers[0, 1 : len(text) + 1],
        out=prefix_sums[1:],
    )
    hashes = (prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]) * powers[
        1, : len(prefix_sums) - kgram_length
    ]
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + length).bit_length() - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - kgram_length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = run_start_mask(minimizers).nonzero()[0]
    anchors = (minimizers[starts] & position_mask).view(np.int64)
    ends = np.concatenate([starts[1:], [len(minimizers)]]) + (length - 1)
    pieces = np.array([hashes[anchors].view(np.int64), starts, anchors, ends, ends])
    is_run_start = run_start_mask(pieces[0])
    if is_run_start.all():
        return pieces
    piece_keys = [
        (anchor - start, text[start:end])
        for start, anchor, end in pieces[1:4].T.tolist()
    ]
    is_run_start[1:] = [
        key != prev_key
        for prev_key, key in zip(piece_keys, piece_keys[1:], strict=False)
    ]
    pieces[4, is_run_start] = ends[np.roll(is_run_start, -1)]
    return pieces[:, is_run_start]


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """For each piece that occurs once, yield the span of its windows that also occur in other pieces.

    Every window contains the anchor, so the matches form one contiguous span.
    """
    for pieces, _ in rebatch_by_key(batches, "bucket", rows):
        texts = pieces["data"].to_pylist()
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        anchor_offsets = pieces["lead"].to_numpy()
        anchors = np.cumsum(sizes) - sizes + anchor_offsets
        forward_order, forward_lcp = sort_suffixes(
            data, anchors, sizes - anchor_offsets
        )
        backward_order, backward_lcp = sort_suffixes(
            data[::-1], len(data) - anchors, anchor_offsets
        )
        forward_rank = np.argsort(forward_order)
        backward_rank = np.argsort(backward_order)
        min_offsets = anchor_offsets - (sizes - length)
        low = np.zeros(len(texts), np.int32)
        high = np.zeros(len(texts), np.int32)
        for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
            piece_indices = np.flatnonzero(
                (min_offsets <= offset) & (offset <= anchor_offsets)
            )
            forward_groups = np.cumsum(forward_lcp < length - offset)[
                forward_rank[piece_indices]
            ]
            backward_groups = np.cumsum(backward_lcp < offset)[
                backward_rank[piece_indices]
            ]
            _, window_ids, counts = np.unique(
                forward_groups * (len(texts) + 1) + backward_groups,
                return_inverse=True,
                return_counts=True,
            )
            repeated_indices = piece_indices[counts[window_ids] > 1]
            low[repeated_indices] = anchor_offsets[repeated_indices] - offset
            high[repeated_indices] = np.maximum(
                high[repeated_indices], low[repeated_indices] + length
            )
        spans = pa.record_batch({"piece": pieces["piece"], "low": low, "high": high})
        yield spans.filter((high > 0) & (pieces["count"].to_numpy() == 1))
