"""Vectorized word tokenization and shingling of texts into arrays of 64-bit hashes.

Words are delimited by ASCII whitespace unless an operator specifies otherwise. Tasks process
about one megabyte of text at a time. Longer texts are processed whole and are never split.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
SHINGLE_WORDS = 5

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

ODD_MULTIPLIER = 0x9E3779B97F4A7C15

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array with one list per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def lists(self) -> list[np.ndarray]:
        """Return each list as a separate array."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def firsts(self) -> np.ndarray:
        """Return the first value of each list. All lists must be non-empty."""
        return self.values[self.bounds[:-1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices."""
        sizes = self.sizes()[indices]
        return Ragged(
            self.values[spans(self.bounds[indices], sizes)], sizes_to_bounds(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))


def word_count(text: str) -> str:
    """Return a SQL expression that counts the words in a text. Null text yields 0."""
    return f"bigint(coalesce(regexp_count({text}, {WORD_PATTERN}), 0))"


def split_words(text: str) -> str:
    """Return a SQL expression that splits a text into words. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def first_words(text: str, n_words: str) -> str:
    """Return a SQL expression that extracts the prefix of a text containing ``n_words`` words."""
    return rf"regexp_extract({text}, concat(r'\A(?:\s*+\S++){{', {n_words}, '}}+'), 0)"


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps ``separators`` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION = make_translation_table(b"\t\n\v\f\r")


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = run_starts(np.cumsum(sizes + ROW_BYTES) // SLICE_BYTES)
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def iter_large_slices(
    batches: Iterable[pa.RecordBatch], megabytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by concatenating up to ``megabytes`` consecutive slices at a time."""
    return map(pa.concat_batches, batched(iter_slices(batches), megabytes))


def map_slices(texts: pa.Array, func: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Apply ``func`` to each slice of a non-empty text array and concatenate the results."""
    slices = iter_slices([pa.record_batch({"text": texts})])
    return np.concatenate([func(batch["text"]) for batch in slices])


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Ragged:
    """Hash each text's words in order, after applying a ``make_translation_table`` table."""
    encoded = encode_utf8(texts)
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = edges[0::2], edges[1::2]
    bounds = np.searchsorted(
        starts, sizes_to_bounds([len(text) + 1 for text in encoded])
    )
    return Ragged(_hash_spans(data, starts, stops - starts), bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = hash_words(texts)
    sizes = words.sizes()
    # Zero-pad each text to complete short shingles and keep them from spanning two texts.
    padded = np.zeros(len(words.values) + width * (len(sizes) + 1), np.uint64)
    padded[np.arange(len(words.values)) + width * words.owners()] = words.values
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= np.uint64(ODD_MULTIPLIER)
        hashes += padded[offset : offset - width]
    hashes = _splitmix64_mix(hashes)
    starts = words.bounds[:-1] + width * np.arange(len(sizes))
    stops = starts + np.maximum(sizes - width + 1, sizes > 0)
    return [
        distinct(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of every sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per list, without copying the values."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct values of an array of any shape."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_starts(sorted_values)]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values)).astype(
        np.uint32
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks: the first chunk of each span, then any remaining chunks."""
    windows = eight_byte_windows(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return _splitmix64_mix(_splitmix64_mix(chunks) + n_remaining.astype(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    first_chunks = sizes_to_bounds(n_extra_chunks)[:-1]
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * (
        np.arange(len(span_ids)) - np.repeat(first_chunks, n_extra_chunks) + 1
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
        first_chunks,
    )
    return hashes


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
