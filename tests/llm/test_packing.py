"""Test best-fit bin packing with conflict constraints: bin selection and word preservation."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from paireval.llm import jobs
from paireval.llm.packing import (
    assign_best_fit_bins,
    pack_best_fit,
    build_packed_sequences,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    document,
    replace_random_words,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)


@pytest.mark.parametrize("max_per_source", [1, 2, None])
def test_assigns_each_piece_to_fullest_compatible_bin(max_per_source):
    rng = random.Random(15)
    sizes = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    sources = rng.choices(["hot", "hot", "a", "b", "c", None], k=len(sizes))
    clusters = rng.choices([None, 0, 0, 0, *range(20)], k=len(sizes))

    def is_compatible(contents, size, source, cluster):
        bin_sizes, bin_sources, bin_clusters = zip(*contents)
        at_source_limit = (
            source is not None and bin_sources.count(source) == max_per_source
        )
        has_cluster_conflict = cluster is not None and cluster in bin_clusters
        return (
            sum(bin_sizes) + size <= 50
            and not at_source_limit
            and not has_cluster_conflict
        )

    bins = defaultdict(list)
    placements = assign_best_fit_bins(sizes, sources, clusters, 50, max_per_source)
    for piece, placement in zip(zip(sizes, sources, clusters), placements, strict=True):
        loads = {
            bin_id: sum(p[0] for p in contents)
            for bin_id, contents in bins.items()
            if is_compatible(contents, *piece)
        }
        assert placement == max(
            loads.items(), key=lambda load: load[1], default=(len(bins), 0)
        )
        bins[placement[0]].append(piece)


def test_bins_satisfy_constraints_and_contain_every_word_once(spark):
    rng = random.Random(16)
    texts = [
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(300)),
        *[generate_text(rng, 20)] * 100,
    ]
    rows = [document(n, text, rng.choice("hhabcd")) for n, text in enumerate(texts)]
    rows += make_edge_case_documents()
    documents_df = create_df_with_conflicting_columns(spark, rows)
    placements_df = pack_best_fit(
        documents_df, capacity=256, max_per_source=2, pool_pieces=300
    )

    bins = defaultdict(list)
    for piece in sorted(
        collect_rows(placements_df), key=lambda piece: piece["bin_offset"]
    ):
        bins[piece["bin_id"]].append(piece)
    parts_by_document = defaultdict(dict)
    for sequence in collect_rows(build_packed_sequences(documents_df, placements_df)):
        pieces = bins[sequence["bin_id"]]
        *offsets, n_words = accumulate(
            (piece["n_words"] for piece in pieces), initial=0
        )
        assert offsets == [piece["bin_offset"] for piece in pieces]
        assert sequence["n_words"] == n_words <= 256
        assert len({piece["cluster_id"] for piece in pieces}) == len(pieces)
        assert max(Counter(piece["source"] for piece in pieces).values()) <= 2
        for piece, text in zip(pieces, sequence["texts"], strict=True):
            parts_by_document[piece["doc_id"], piece["copy"]][
                piece["first_word"]
            ] = text

    def reassemble_words(parts):
        assert sorted(parts) == list(range(0, 256 * len(parts), 256))
        return tuple(split_words(" ".join(parts[start] for start in sorted(parts))))

    expected = Counter(
        (r["doc_id"], words) for r in rows if (words := tuple(split_words(r["text"])))
    )
    assert (
        Counter(
            (doc_id, reassemble_words(parts))
            for (doc_id, _), parts in parts_by_document.items()
        )
        == expected
    )
    assert sum(len(words) for _, words in expected.elements()) > 0.95 * 256 * len(bins)


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="room"):
        pack_best_fit(create_df_with_conflicting_columns(spark, []), capacity=0)


def test_near_duplicates_go_to_separate_bins_when_enabled(spark, tmp_path):
    rng = random.Random(17)
    texts = [
        replace_random_words(rng, text, 1)
        for text in (generate_text(rng, 200), generate_text(rng, 200))
        for _ in range(3)
    ]
    rows = [document(doc_id, text, None) for doc_id, text in enumerate(texts)]
    create_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def count_by_bin_and_cluster(**options):
        pieces = jobs.pack_documents(spark, tmp_path, **options).collect()
        return sorted(
            Counter((piece.bin_id, piece.doc_id // 3) for piece in pieces).values()
        )

    assert (
        count_by_bin_and_cluster() == [3, 3]
        and count_by_bin_and_cluster(near_copies=True) == [1] * 6
    )
