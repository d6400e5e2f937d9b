"""Compressed bitmaps that record which documents in a block contain a key, and how many times.

A document is identified by its *slot* in the block. Occurrence counts are stored as a bit-sliced
index (O'Neil and Quass, 1997): *plane* ``k`` is the bitmap of the slots whose count has bit ``k``
set. The OR of all planes is the bitmap of the documents that contain the key.

Only the non-zero bytes of that bitmap are stored, with their positions in ``places``. A rare key
therefore takes only a few bytes, and Spark can count set bits without decompressing the bitmap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paireval.llm.texts import (
    Ragged,
    to_binary_array,
    sizes_to_bounds,
    unique_counts,
    run_starts,
    spans,
)

BITMAP_SCHEMA = "places BINARY, documents BINARY, planes ARRAY<BINARY>"

N_DOCUMENTS = "bitmap_count(documents)"
N_OCCURRENCES = (
    "aggregate(reverse(planes), 0L, (above, plane) -> 2 * above + bitmap_count(plane))"
)

_POSITION_DTYPE = np.dtype("<u2")
# 16 bits for the byte position plus 3 for the 8 slots in a byte, leaving 44 bits for the key.
_SLOT_BITS = 19


def build_bitmaps(keys_by_slot: Ragged) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return a block's distinct keys and their ``BITMAP_SCHEMA`` columns, given each slot's keys."""
    entries, counts = unique_counts(
        keys_by_slot.values << _SLOT_BITS | keys_by_slot.owners()
    )
    byte_starts = run_starts(entries >> 3)
    keys, slots = np.divmod(entries[byte_starts], 1 << _SLOT_BITS)
    key_starts = run_starts(keys)
    bounds = np.append(key_starts, len(keys))

    _, bit_depths = np.frexp(np.maximum.reduceat(counts, byte_starts[key_starts]))
    bit_masks = (1 << (entries & 7)).astype(np.uint8)
    planes = [
        np.bitwise_or.reduceat(
            bit_masks * (counts >> plane_index & 1).astype(np.uint8), byte_starts
        )
        for plane_index in range(bit_depths.max(initial=1))
    ]
    # Store only as many planes per key as its maximum count requires.
    plane_indices = Ragged(
        spans(np.zeros_like(bit_depths), bit_depths), sizes_to_bounds(bit_depths)
    )
    bitmaps_by_plane = pa.concat_arrays(
        [to_binary_array(plane, bounds) for plane in planes]
    )
    bitmaps_by_key = bitmaps_by_plane.take(
        plane_indices.values * len(bit_depths) + plane_indices.owners()
    )
    return keys[key_starts], {
        "places": to_binary_array((slots >> 3).astype(_POSITION_DTYPE), bounds),
        "documents": to_binary_array(np.bitwise_or.reduce(planes), bounds),
        "planes": pa.ListArray.from_arrays(plane_indices.bounds, bitmaps_by_key),
    }


def sum_by_slot(bitmaps: pa.Table, weights: np.ndarray, n_slots: int) -> np.ndarray:
    """Sum key weights over all occurrences in each document, once for each row of ``weights``."""
    sums = np.zeros((len(weights), n_slots), np.int64)
    for plane_index, (rows, slots) in enumerate(_iter_set_bits(bitmaps)):
        for total, weight in zip(sums, weights << plane_index):
            np.add.at(total, slots, weight[rows])
    return sums


def count_union_by_group(
    bitmaps: pa.Table, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Union a block's bitmaps by group and return the distinct groups and their document counts."""
    positions = _decode_binary_arrays(bitmaps["places"], _POSITION_DTYPE)
    sort_keys = (
        np.repeat(groups.astype(np.int64), positions.sizes()) << _SLOT_BITS
        | positions.values
    )
    order = np.argsort(sort_keys)
    byte_starts = run_starts(sort_keys[order])
    bitmap_bytes = _decode_binary_arrays(
        bitmaps["documents"], np.dtype(np.uint8)
    ).values[order]
    n_bits = np.bitwise_count(np.bitwise_or.reduceat(bitmap_bytes, byte_starts))
    group_ids = sort_keys[order[byte_starts]] >> _SLOT_BITS
    group_starts = run_starts(group_ids)
    return group_ids[group_starts], np.add.reduceat(
        n_bits, group_starts, dtype=np.int64
    )


def _iter_set_bits(bitmaps: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and slots of the set bits in each plane."""
    bit_depths = pc.list_value_length(bitmaps["planes"]).to_numpy()
    for plane_index in range(bit_depths.max(initial=0)):
        rows = np.flatnonzero(bit_depths > plane_index)
        positions = _decode_binary_arrays(bitmaps["places"].take(rows), _POSITION_DTYPE)
        plane = _decode_binary_arrays(
            pc.list_element(bitmaps["planes"].take(rows), plane_index),
            np.dtype(np.uint8),
        )
        set_bits = np.flatnonzero(
            np.unpackbits(plane.values, bitorder="little").view(bool)
        )
        slots = positions.values[set_bits >> 3].astype(np.int64) << 3 | set_bits & 7
        yield np.repeat(rows, positions.sizes())[set_bits >> 3], slots


def _decode_binary_arrays(column: pa.ChunkedArray, dtype: np.dtype) -> Ragged:
    sizes = pc.binary_length(column).to_numpy() // dtype.itemsize
    return Ragged(
        np.frombuffer(b"".join(column.to_numpy()), dtype), sizes_to_bounds(sizes)
    )
