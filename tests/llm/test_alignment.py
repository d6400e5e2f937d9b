"""Tests for token alignment and its bitmap index against a pure-Python reference implementation."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from paireval.llm import jobs, pair_bitmaps
from paireval.llm.alignment import (
    Aligner,
    align_tokens,
    project_token_values,
    build_link_index,
)
from paireval.llm.texts import Ragged, sizes_to_bounds
from paireval.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    get_tokenizer_path,
)
from paireval.operators import joins
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    document,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_tokenizing import (
    make_edge_case_texts,
    load_reference_json_encoder,
    load_reference_sentencepiece_encoder,
)
from tests.odd_tables import read_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def aligner():
    return Aligner(
        JsonTokenizer(
            get_tokenizer_path(BYTE_BPE_FILE), leading_space=True, special_as_text=True
        ),
        SentencePieceTokenizer(get_tokenizer_path("piece_bpe_32k.model")),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [
        *make_edge_case_texts()[:300],
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(60)),
    ]
    return [
        *(document(doc_id, text) for doc_id, text in enumerate(texts)),
        *make_edge_case_documents(),
    ]


def compute_expected_groups(rows, aligner):
    """Yield each row's alignment groups as (A token ids, B token ids) pairs."""
    encoders = (
        load_reference_json_encoder(BYTE_BPE_FILE, " ", special_as_text=True),
        load_reference_sentencepiece_encoder(),
    )
    vocabs = [tokenizer.token_bytes.to_pylist() for tokenizer in (aligner.a, aligner.b)]
    for row in rows:
        ids = [encode(row["text"]) for encode in encoders]
        tokens = [
            [vocab[token_id] for token_id in token_ids]
            for token_ids, vocab in zip(ids, vocabs)
        ]
        if any(b"".join(sequence) != f" {row['text']}".encode() for sequence in tokens):
            yield []
            continue
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, sequence)), 1)}
            for sequence in tokens
        )
        boundaries = [
            (0, 0),
            *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        yield [(ids[0][i:k], ids[1][j:n]) for (i, j), (k, n) in pairwise(boundaries)]


def compute_expected_index(rows, aligner):
    """Compute the expected output of the link index's ``pairs`` and ``scores`` methods."""
    groups = list(compute_expected_groups(rows, aligner))
    links = [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    link_counts = Counter(link for doc_links in links for link in doc_links)
    doc_counts = Counter(link for doc_links in links for link in set(doc_links))
    max_count_by_b = {b: n for (_, b), n in reversed(link_counts.most_common())}
    pairs = [
        dict(
            a_id=a,
            b_id=b,
            n_documents=doc_counts[a, b],
            n_links=n,
            is_best=n == max_count_by_b[b],
        )
        for (a, b), n in link_counts.items()
    ]
    scores = [
        {
            "doc_id": row["doc_id"],
            "n_a": sum(len(a) for a, _ in doc_groups),
            "n_b": sum(len(b) for _, b in doc_groups),
            "n_groups": len(doc_groups),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in doc_groups
            ),
            "n_links": len(doc_links),
            "n_best": sum(
                link_counts[link] == max_count_by_b[link[1]] for link in doc_links
            ),
            "count_sum": sum(link_counts[link] for link in doc_links),
            "n_exclusive": sum(doc_counts[link] == 1 for link in doc_links),
        }
        for row, doc_groups, doc_links in zip(rows, groups, links)
    ]
    return pairs, scores


def test_token_bytes_reconstruct_input_text(aligner):
    a_vocab, b_vocab = (
        tokenizer.token_bytes.to_pylist() for tokenizer in (aligner.a, aligner.b)
    )
    assert (
        sorted(a_vocab[:256])
        == b_vocab[3:259]
        == [bytes([byte]) for byte in range(256)]
    )
    aligned = aligner.align(
        pa.array(["naïve 😀\n\xad<s><|endoftext|>", "a▁b", "", None])
    )
    assert (
        b"".join(a_vocab[token_id] for token_id in aligned.a.values)
        == " naïve 😀\n\xad<s><|endoftext|>".encode()
    )
    assert aligned.a.sizes()[1:].tolist() == aligned.b.sizes()[1:].tolist() == [0, 0, 0]


def test_bitmaps_round_trip_occurrence_counts():
    rng = np.random.default_rng(0)
    counts = rng.geometric(0.4, (6, 50)) - 1
    counts[2, 9], counts[4] = 70_000, 0
    key_lists = [np.repeat(np.arange(6), key_counts) for key_counts in counts.T]
    keys_by_doc = Ragged(
        np.concatenate(key_lists), sizes_to_bounds([*map(len, key_lists)])
    )
    keys, bitmaps = pair_bitmaps.build_bitmaps(keys_by_doc)
    assert keys.tolist() == [0, 1, 2, 3, 5]
    one_hot_weights = np.eye(len(keys), dtype=np.int64)
    assert np.array_equal(
        pair_bitmaps.sum_by_slot(pa.table(bitmaps), one_hot_weights, 50), counts[keys]
    )
    n_bits = [
        int.from_bytes(bitmap).bit_count()
        for bitmap in bitmaps["documents"].to_pylist()
    ]
    assert n_bits == np.count_nonzero(counts[keys], axis=1).tolist()


@pytest.mark.parametrize(("n_partitions", "most_broadcast"), [(1, 500_000), (7, 0)])
def test_pairs_and_scores_match_reference(
    spark, aligner, corpus, monkeypatch, n_partitions, most_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_broadcast)
    index = build_link_index(
        create_df_with_conflicting_columns(spark, corpus).repartition(n_partitions),
        aligner,
    )
    pairs, scores = compute_expected_index(corpus, aligner)
    assert_same_rows(index.pairs(), pairs)
    assert_same_rows(index.scores(), scores)
    assert max(Counter(pair["b_id"] for pair in pairs if pair["is_best"]).values()) > 1


def test_align_tokens_returns_ids_and_group_end_offsets(spark, aligner, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "a_ids": [token_id for a, _ in groups for token_id in a],
            "b_ids": [token_id for _, b in groups for token_id in b],
            "a_ends": list(accumulate(len(a) for a, _ in groups)),
            "b_ends": list(accumulate(len(b) for _, b in groups)),
        }
        for row, groups in zip(corpus, compute_expected_groups(corpus, aligner))
    ]
    assert_same_rows(
        align_tokens(create_df_with_conflicting_columns(spark, corpus), aligner),
        expected,
    )


def test_token_values_are_projected_per_group(spark):
    schema = (
        "a_ids ARRAY<INT>, a_ends ARRAY<INT>, b_ends ARRAY<INT>, a_values ARRAY<DOUBLE>"
    )
    groups = {"a_ids": [5, 6, 7], "a_ends": [2, 3], "b_ends": [1, 3]}
    rows = [
        {**groups, "a_values": values}
        for values in ([-1.0, -2.0, -5.0], [None, 1.0, 1.0], None)
    ]
    rows.append(dict.fromkeys([*groups, "a_values"], []))
    projected_values = [[-3.0, -2.5, -2.5], [None, 0.5, 0.5], None, []]
    expected = [
        {**row, "b_values": values} for row, values in zip(rows, projected_values)
    ]
    assert_same_rows(
        project_token_values(
            create_df_with_conflicting_columns(spark, rows, schema)
        ).select(*expected[0]),
        expected,
    )
    with pytest.raises(Exception, match="needs one number"):
        project_token_values(
            create_df_with_conflicting_columns(
                spark, [{**groups, "a_values": [1.0]}], schema
            )
        ).collect()


def test_job_outputs_sha256_of_groups(spark, aligner, sample_dir):
    _, scores = compute_expected_index(read_rows(sample_dir, "documents"), aligner)
    actual = collect_rows(jobs.align_tokenizers(spark, sample_dir))
    for row in scores:
        row["groups_sha256"] = (
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        )
    assert_same_rows(
        actual, ({column: row[column] for column in actual[0]} for row in scores)
    )


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, "▁")]])
def test_index_handles_corpus_without_tokens(spark, aligner, rows):
    index = build_link_index(create_df_with_conflicting_columns(spark, rows), aligner)
    assert index.pairs().collect() == []
    assert_same_rows(index.scores(), compute_expected_index(rows, aligner)[1])


def test_aligner_rejects_mismatched_leading_space(aligner):
    with pytest.raises(ValueError, match="space"):
        Aligner(JsonTokenizer(get_tokenizer_path(BYTE_BPE_FILE)), aligner.b)


def test_vocabulary_map_and_document_lookup_match_reference(spark, aligner, corpus):
    links = [
        [(a[-1], b[-1]) for a, b in doc_groups]
        for doc_groups in compute_expected_groups(corpus, aligner)
    ]
    link_counts = Counter(link for doc_links in links for link in doc_links)
    b_counts = Counter(b for doc_links in links for _, b in doc_links)
    doc_counts = Counter(b for doc_links in links for b in {b for _, b in doc_links})
    best_a_by_b = {
        b: a
        for a, b in sorted(link_counts, key=lambda link: (link_counts[link], -link[0]))
    }
    index = build_link_index(
        create_df_with_conflicting_columns(spark, corpus).repartition(3), aligner
    )
    expected = [
        (b, a, link_counts[a, b] / b_counts[b], b_counts[b], doc_counts[b])
        for b, a in best_a_by_b.items()
    ]
    assert sorted(map(tuple, index.vocabulary_map().collect())) == sorted(expected)

    (common_pair, _), *_, (rare_pair, _) = link_counts.most_common()
    for query_pairs in ([common_pair, rare_pair, rare_pair, (None, 1)], [rare_pair]):
        matches_df = index.documents_with(
            spark.createDataFrame(query_pairs, "a_id INT, b_id INT")
        )
        counts = (
            (row["doc_id"], sum(p in query_pairs for p in doc_links))
            for row, doc_links in zip(corpus, links)
        )
        assert Counter(map(tuple, matches_df.collect())) == Counter(
            row for row in counts if row[1]
        )
    assert (
        build_link_index(create_df_with_conflicting_columns(spark, []), aligner)
        .vocabulary_map()
        .collect()
        == []
    )
