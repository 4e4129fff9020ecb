"""Word tokenization and hashing in NumPy, for operators that scan every n-gram of every text."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process texts in chunks of roughly this many bytes so the arrays stay in the CPU cache.
_CHUNK_BYTES = 2**18
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that depend only on the seed, not on the NumPy version."""
    return scrambled(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the start index and UTF-8 texts of each chunk. Nulls are treated as empty; texts are never split."""
    start_index, chunk, chunk_bytes = 0, [], 0
    for text in texts.cast(pa.large_binary()).fill_null(b""):
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES:
            yield start_index, chunk
            start_index = start_index + len(chunk)
            chunk = []
            chunk_bytes = 0
    if chunk:
        yield start_index, chunk


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield whole groups and their boundaries, about ``size`` rows at a time, from input sorted by a numeric key."""
    remainder = None
    for chunk in (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    ):
        rows = chunk if remainder is None else pa.concat_batches([remainder, chunk])
        boundaries = np.flatnonzero(run_start_mask(rows[key].to_numpy()))
        if len(boundaries) > 1:
            yield rows.slice(0, boundaries[-1]), boundaries
        remainder = rows.slice(boundaries[-1])
    if remainder:
        yield remainder, np.array([0, len(remainder)])


class Words(NamedTuple):
    """A batch of tokenized texts, with words indexed consecutively across texts and ASCII letters lowercased."""

    data: bytes
    # Per word: its start and end offsets in ``data``, and its hash.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    # Per text, plus an end sentinel: its start offset in ``data``, and the index of its first word.
    origins: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], pattern: str) -> "Words":
        """Tokenize texts into runs of a character class, which must match either all non-ASCII characters or none."""
        data = b" ".join([b"", *texts, b" " * 8]).lower()
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
        ] = True
        in_word = is_word_byte.take(np.frombuffer(data, np.uint8))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            data,
            starts,
            ends,
            _hash_words(data, starts, ends),
            offsets,
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def joined(cls, batches: Sequence["Words"]) -> "Words":
        """Concatenate one or more batches in order."""
        data, *columns = zip(*batches, strict=True)
        starts, ends, hashes, origins, firsts = columns
        byte_offsets, word_offsets = (
            np.cumsum([0, *map(len, values)]) for values in (data, hashes)
        )

        def rebase(arrays: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    values + offset
                    for values, offset in zip(arrays, offsets[:-1], strict=True)
                ]
            )

        origins = np.append(
            rebase((values[:-1] for values in origins), byte_offsets), byte_offsets[-1]
        )
        firsts = np.append(
            rebase((values[:-1] for values in firsts), word_offsets), word_offsets[-1]
        )
        return cls(
            b"".join(data),
            rebase(starts, byte_offsets),
            rebase(ends, byte_offsets),
            np.concatenate(hashes),
            origins,
            firsts,
        )

    def take(self, text_indices: np.ndarray) -> "Words":
        """Select texts by index. Indices may repeat and be in any order."""
        counts = self.counts()[text_indices]
        indices = concat_ranges(self.firsts[text_indices], counts)
        firsts = np.append(0, np.cumsum(counts))
        origins = self.origins[np.append(text_indices, -1)]
        return Words(
            self.data,
            self.starts[indices],
            self.ends[indices],
            self.hashes[indices],
            origins,
            firsts,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def windows(
        self, width: int, among: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``width``-word n-gram in texts where ``among`` is true."""
        start_indices = concat_ranges(
            self.firsts[:-1], np.maximum(self.counts() - width + 1, 0) * among
        )
        hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[offset:].take(start_indices)
        return start_indices, scrambled(hashes)

    def byte_span(
        self, indices: np.ndarray, width: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the n-grams starting at ``indices``, relative to their texts."""
        text_offsets = self.origins[self.owners(indices)]
        return np.int32(self.starts[indices] - text_offsets), np.int32(
            self.ends[indices + width - 1] - text_offsets
        )

    def phrase(self, index: int, width: int) -> bytes:
        """Return ``width`` consecutive words starting at ``index``, joined by single spaces."""
        spans = zip(
            self.starts[index : index + width].tolist(),
            self.ends[index : index + width].tolist(),
            strict=True,
        )
        return b" ".join([self.data[start:end] for start, end in spans])


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each salted with its distance to the word's end."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    block_counts = (ends - starts + 7) >> 3
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = uint64_view[block_offsets] & _LOW_BYTES.take(remaining_bytes, mode="clip")
    prefix_sums = np.cumsum(
        scrambled(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return np.diff(prefix_sums.take(np.cumsum(block_counts) - 1), prepend=np.uint64(0))
