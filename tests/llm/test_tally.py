"""Test corpus key counts and per-document lookups, from one large cell to one key per cell."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paireval.llm import tally
from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import Ragged, sizes_to_bounds, hash_words
from paireval.operators.basics import project
from tests.llm.corpora import (
    document,
    create_df_with_conflicting_columns,
    generate_text,
    split_words,
)


def count_repeated_words(documents_df, block_bytes):
    def extract_word_keys(batch):
        keys = hash_words(batch["text"]).values
        return keys, np.ones(len(keys), np.uint8)

    def attach_counts(batch, lookup_counts):
        keys, bounds = hash_words(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "counts": Ragged(lookup_counts(keys), bounds).lists(),
        }

    key_counts = tally.BlockKeyCounts.of(documents_df, extract_word_keys, block_bytes)
    repeated_keys_df = project(key_counts.totals(at_least=2), "key", value="n")
    return key_counts.read_with(
        repeated_keys_df, attach_counts, "doc_id BIGINT, counts ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_000])
def test_corpus_word_counts_are_independent_of_block_size(spark, block_bytes):
    rng = random.Random(30)
    texts = [
        None,
        "",
        "unrepeated",
        *(generate_text(rng, rng.randint(1, 12)) for _ in range(40)),
    ]
    documents_df = select_id_and_text(
        create_df_with_conflicting_columns(
            spark, list(map(document, range(len(texts)), texts))
        )
    )
    result_df = count_repeated_words(documents_df, block_bytes)

    totals = Counter(word for text in texts for word in split_words(text))
    expected = [
        [totals[word] * (totals[word] > 1) for word in split_words(text)]
        for text in texts
    ]
    assert dict(result_df.collect()) == dict(enumerate(expected))


@pytest.mark.parametrize("repeated_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_all_blocks(spark, repeated_id):
    unique_rows = [
        document(doc_id, f"only{doc_id} again") for doc_id in range(100, 2_100)
    ]
    documents_df = select_id_and_text(
        create_df_with_conflicting_columns(
            spark, [document(repeated_id, "once again")] * 2_000 + unique_rows
        )
    )
    assigned_df, n_blocks = tally._assign_blocks(documents_df, block_bytes=140_000)
    block_sizes = [
        row["count"] for row in assigned_df.groupBy("block").count().collect()
    ]
    assert len(block_sizes) == n_blocks == 8 and max(block_sizes) < 600

    actual = count_repeated_words(documents_df, block_bytes=140_000).collect()
    expected = {(repeated_id, 2_000, 4_000): 2_000} | {
        (r["doc_id"], 0, 4_000): 1 for r in unique_rows
    }
    assert Counter((doc_id, *counts) for doc_id, counts in actual) == expected


@pytest.mark.parametrize("kind", [np.uint32, np.uint64, np.float64])
@pytest.mark.parametrize("sizes", [[], [0], [1, 1, 1], [3, 0, 1, 700, 0]])
def test_byte_plane_encoding_round_trip(kind, sizes):
    bounds = sizes_to_bounds(sizes)
    values = np.random.default_rng(31).integers(1 << 62, size=bounds[-1]).astype(kind)
    encoded = tally._encode_byte_planes(values, bounds)
    chunks = [chunk for chunk in (encoded[:2], encoded[2:]) if len(chunk)]
    decoded = tally._decode_byte_planes(pa.chunked_array(chunks, pa.binary()), kind)
    assert np.array_equal(decoded.values, values) and np.array_equal(
        decoded.bounds, bounds
    )


def test_sparse_lookup_returns_only_matching_cells_with_more_shards_than_keys():
    keys = np.sort(
        np.random.default_rng(32).integers(1 << 64, size=1_000, dtype=np.uint64)
    )
    cells = tally._cells(7, keys, np.ones(len(keys), np.uint32), n_shards=1 << 30)
    assert cells["shard"].to_pylist() == (keys >> 34).tolist()

    lookup_table = pa.table({"key": keys[[900, 5]].view(np.int64), "value": [2.5, 4.0]})
    matches = tally._lookup_sparse_values(cells, lookup_table)
    assert matches["block"].to_pylist() == [7, 7]
    assert (
        tally._decode_byte_planes(matches["keys"], np.uint64).values.tolist()
        == keys[[5, 900]].tolist()
    )
    assert tally._decode_byte_planes(matches["found"], np.float64).values.tolist() == [
        4.0,
        2.5,
    ]
    assert not len(tally._lookup_sparse_values(cells, lookup_table[:0])) and not len(
        tally._lookup_sparse_values(cells[:0], lookup_table)
    )
